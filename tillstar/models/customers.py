"""Customer segmentation and repeat purchase prediction with Spark ML."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
)

from tillstar.analytics.customers import (
    CUSTOMER_ID_COLUMN,
    get_customer_sales,
    compute_rfm_metrics,
)
from tillstar.jobs import job
from tillstar.session import materialize
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

NUM_SEGMENTS = 5
HORIZON_DAYS = 90

# Training snapshot offsets in days before the cutoff: one horizon, and one year (the same season).
_TRAINING_LAGS = (HORIZON_DAYS, 365)


def _log_transform(*columns: str) -> Column:
    """Build a vector of ln(1 + x) features, clipping negatives to 0, so heavy buyers do not dominate the scale."""
    return array_to_vector(array(*(log1p(greatest(name, lit(0))) for name in columns)))


@job
def customer_segments(
    spark: SparkSession, source: Location, seed: int = 1
) -> DataFrame:
    """Assign each customer to one of five k-means segments by recency, frequency and monetary value (RFM)."""
    customers = compute_rfm_metrics(Star(spark, source))
    log_features = materialize(
        customers.withColumn(
            "logs", _log_transform("recency_days", "sale_days", "total_spent")
        )
    )
    if log_features.isEmpty():
        return customers.withColumn("segment", lit(0))
    standardized = (
        StandardScaler(withMean=True, inputCol="logs", outputCol="features")
        .fit(log_features)
        .transform(log_features)
    )
    model = KMeans(
        k=NUM_SEGMENTS, seed=seed, maxIter=40, tol=0.02, predictionCol="segment"
    ).fit(standardized)
    return model.transform(standardized).select(*customers.columns, "segment")


def _build_snapshots(visits: DataFrame) -> DataFrame:
    """Build point-in-time features and labels per customer at the cutoff (`lag` 0) and at each training lag."""
    cutoff = date_sub(visits.agg(F.max("sale_date")).scalar(), HORIZON_DAYS)
    feature_exprs = {
        "recency_days": "min(age) FILTER (WHERE age >= 0)",
        "tenure_days": "max(age)",
        "visits": "count_if(age >= 0)",
        "visits_last_year": "count_if(age BETWEEN 0 AND 364)",
        "visits_last_horizon": f"count_if(age BETWEEN 0 AND {HORIZON_DAYS - 1})",
    }
    # Expected number of visits since the customer's last one, at their historical visit rate.
    missed_visits = F.expr(
        f"recency_days * visits / (tenure_days - recency_days + {HORIZON_DAYS})"
    )
    features = _log_transform(*feature_exprs, "missed_visits")
    return (
        visits.withColumn("lag", explode(lit([0, *_TRAINING_LAGS])))
        .withColumn("age", datediff(cutoff, "sale_date") - col("lag"))
        .groupBy(CUSTOMER_ID_COLUMN, "lag")
        .agg(
            *(F.expr(expr).alias(name) for name, expr in feature_exprs.items()),
            F.expr(f"any(age BETWEEN -{HORIZON_DAYS} AND -1) AS bought_again"),
        )
        .filter("visits > 0")
        .withColumn("missed_visits", missed_visits)
        .select(
            CUSTOMER_ID_COLUMN,
            "lag",
            "recency_days",
            "bought_again",
            features.alias("features"),
        )
    )


@job
def repeat_purchase_model(spark: SparkSession, source: Location) -> DataFrame:
    """Return each customer's 90-day repeat purchase probability and the actual outcome in the latest 90 days.

    A logistic regression is trained on earlier snapshots whose label windows all end by the cutoff.
    """
    visits = materialize(
        get_customer_sales(Star(spark, source))
        .select(CUSTOMER_ID_COLUMN, "sale_date")
        .distinct()
    )
    snapshots = materialize(_build_snapshots(visits))
    training = snapshots.filter("lag > 0").selectExpr(
        "features", "double(bought_again) AS label"
    )
    current = snapshots.filter("lag = 0")

    if training.agg(F.min("label") < F.max("label")).first()[0]:
        current = (
            LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4)
            .fit(training)
            .transform(current)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # The history is too short to contain both classes, so fall back to a recency heuristic.
        probability = HORIZON_DAYS / (col("recency_days") + 2 * HORIZON_DAYS)
    return current.select(
        CUSTOMER_ID_COLUMN,
        "recency_days",
        "bought_again",
        probability.alias("probability"),
    )
