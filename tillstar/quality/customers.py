"""Entity resolution: find customer rows and accounts that likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillstar.functions.text import normalize_text, full_name
from tillstar.jobs import job
from tillstar.operators.cleansing import typed
from tillstar.operators.components import with_component
from tillstar.operators.joins import lookup_join
from tillstar.operators.similarity import find_near_duplicates
from tillstar.schema import CUSTOMERS, RAW_TABLE
from tillstar.session import materialize
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, read_table

# An email address shared by more accounts than this is treated as a placeholder and does not link them.
MAX_ACCOUNTS_PER_EMAIL = 20


@job
def customer_near_duplicates(spark: SparkSession, source: Location) -> DataFrame:
    """Return pairs of customer rows with the same country and postal code and names within edit distance 2."""
    customers = (
        Star(spark, source)
        .dimension(CUSTOMERS)
        .withColumn("name", normalize_text(full_name("customer")))
    )
    return find_near_duplicates(
        customers, CUSTOMERS.key, ["customer_country", "customer_postal_code"], "name"
    )


@job
def customer_identity_clusters(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster accounts into connected components, linked transitively by shared email addresses."""
    id_col = "sale_customer_id"
    raw_emails = (
        read_table(spark, source, RAW_TABLE).select(id_col, "customer_email").distinct()
    )
    email = when(col("customer_email").contains("@"), normalize_text("customer_email"))
    normalized_emails = typed(raw_emails, id_col, "customer_email").select(
        id_col, email.alias("email")
    )
    account_emails = materialize(normalized_emails.distinct()).filter(col(id_col) > 0)

    shared_emails = (
        account_emails.dropna()
        .groupBy("email")
        .agg(F.min(id_col).alias("first_account"), count("*").alias("accounts"))
        .filter(col("accounts").between(2, MAX_ACCOUNTS_PER_EMAIL))
    )
    edges = lookup_join(
        account_emails.dropna(), shared_emails, ["email"], "inner"
    ).select(id_col, "first_account")
    clustered = materialize(
        with_component(
            account_emails.select(id_col).distinct(), id_col, edges, "cluster_id"
        )
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return lookup_join(clustered, cluster_sizes, ["cluster_id"])
