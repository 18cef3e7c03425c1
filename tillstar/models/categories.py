"""Predict product categories from names and descriptions with naive Bayes.

The model is a table of word counts per category. Subtracting a document's own counts gives the exact
leave-one-out model, so one training pass is enough to classify every document without label leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, max_by, struct

from tillstar.functions.text import normalize_text
from tillstar.jobs import job
from tillstar.operators.joins import lookup_join
from tillstar.schema import PRODUCTS
from tillstar.session import run_concurrently, materialize, stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

SMOOTHING = 0.5

_TEXT_COLUMNS = ["product_name", "product_description"]

# Add an empty token to each document so that every category is a candidate for every document.
_WORDS_EXPR = r"""array_union(array(''), split(lower(concat_ws(' ', product_name, product_description)),
                                          r'[^\p{L}\p{M}\p{N}]+'))"""


def predict_leave_one_out(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a `predicted_category` for each `text_id`, based on its `words` and the other documents' `labels`."""
    word = explode("words").alias("word")
    word_counts, vocabulary_size = run_concurrently(
        documents.sparkSession,
        lambda: stage(
            documents.join(labels, "text_id")
            .select(word, "category")
            .groupBy("word", "category")
            .count()
        ),
        documents.select(word).distinct().count,
    )
    category_totals = word_counts.groupBy("category").agg(
        expr("sum(count) AS category_words"),
        expr("sum(count) FILTER (WHERE word = '') AS category_texts"),
    )
    document_labels = labels.groupBy("text_id").agg(
        collect_set("category").alias("own_labels")
    )

    # All words unseen in a category contribute the same smoothed term to its score, so only
    # observed (word, category) pairs need a row.
    word_scores = (
        documents.join(document_labels, "text_id", "left")
        .selectExpr(
            "text_id", "own_labels", "size(words) AS length", "explode(words) AS word"
        )
        .join(word_counts, "word")
        .withColumn("own", expr("if(array_contains(own_labels, category), 1, 0)"))
        .groupBy("text_id", "length", "category", "own")
        .agg(expr(f"sum(log1p((count - own) / {SMOOTHING}D)) AS shared_words"))
    )
    score = expr(
        f"""
        ln(category_texts - own) + shared_words
        - length * ln(category_words - own * length + {SMOOTHING * vocabulary_size}D)"""
    )
    return (
        lookup_join(word_scores, category_totals, ["category"])
        .filter("category_texts > own")
        .groupBy("text_id")
        .agg(max_by("category", struct(score, "category")).alias("predicted_category"))
    )


@job
def fill_product_category(spark: SparkSession, source: Location) -> DataFrame:
    """Return each product's known and predicted category, for imputing missing labels and auditing existing ones."""
    products = (
        Star(spark, source)
        .dimension(PRODUCTS)
        .select(
            PRODUCTS.key,
            *_TEXT_COLUMNS,
            normalize_text("product_category").alias("known_category"),
        )
        .fillna("", _TEXT_COLUMNS)
    )
    distinct_texts = products.groupBy(*_TEXT_COLUMNS).agg(
        F.min(PRODUCTS.key).alias("text_id")
    )
    documents = materialize(distinct_texts.withColumn("words", expr(_WORDS_EXPR)))
    products = materialize(
        lookup_join(products, documents, _TEXT_COLUMNS).select(
            PRODUCTS.key, "text_id", "known_category"
        )
    )
    labels = (
        products.selectExpr("text_id", "known_category AS category").dropna().distinct()
    )
    return lookup_join(
        products,
        predict_leave_one_out(documents.drop(*_TEXT_COLUMNS), labels),
        ["text_id"],
    ).drop("text_id")
