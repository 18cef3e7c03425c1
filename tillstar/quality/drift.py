"""Detect per-column drift between a landing batch and historical sales, such as shifted columns or changed units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, explode, expr, lit

from tillstar.jobs import job
from tillstar.operators.cleansing import typed
from tillstar.operators.joins import union_all
from tillstar.operators.ordering import with_running_totals
from tillstar.plans.landing import read_landing
from tillstar.plans.star import ATTRIBUTES
from tillstar.schema import ATTRIBUTE_DIMENSIONS, MEASURES, RAW_TYPES
from tillstar.session import stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

DRIFT_COLUMNS = (*ATTRIBUTES, *MEASURES)

_DATASETS = ("history", "batch")

# SQL templates that convert each data type to a (text, number) pair, of which at most one is non-null.
_UNPIVOT_EXPRS = {
    "string": "{0}, double(NULL)",
    "int": "string(NULL), double({0})",
    "double": "string(NULL), if(abs({0}) < double('Infinity'), {0}, NULL)",
    "date": "string(NULL), double(unix_date({0}))",
}


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], history: str = "0L", batch: str = "0L"
) -> DataFrame:
    """Unpivot `columns` to long format. The `history` and `batch` expressions give each row's sales counts."""
    stack_args = ", ".join(
        f"'{name}', {_UNPIVOT_EXPRS[RAW_TYPES[name]].format(name)}" for name in columns
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, text, number)"
    return df.selectExpr(stack_expr, f"{history} AS history", f"{batch} AS batch")


def _count_values(star: Star, raw: DataFrame) -> DataFrame:
    """Count historical and batch sales per column and value.

    Historical sales are pre-aggregated by key before joining the dimension attributes.
    """
    dfs = [
        _unpivot_columns(star.sales, MEASURES, history="1L"),
        _unpivot_columns(typed(raw, *MEASURES), MEASURES, batch="1L"),
    ]
    for dimension in ATTRIBUTE_DIMENSIONS:
        columns = dimension.attributes
        sales_counts = star.describe(
            star.sales.groupBy(dimension.key).count(), dimension, *columns
        )
        dfs += _unpivot_columns(
            sales_counts, columns, history="count"
        ), _unpivot_columns(typed(raw, *columns), columns, batch="1L")
    return (
        union_all(dfs)
        .groupBy("column_name", "text", "number")
        .agg(*(F.sum(dataset).alias(dataset) for dataset in _DATASETS))
    )


@job
def landing_drift_check(spark: SparkSession, source: Location) -> DataFrame:
    """Return missing rates, the share of unseen values and the distribution distance per attribute and measure.

    The `distance` is the total variation distance for strings, and the Kolmogorov-Smirnov statistic for numbers
    and dates. Nulls, NaN and infinities count as missing and are excluded from it.
    """
    counts = stage(_count_values(Star(spark, source), read_landing(spark, source)))
    has_value = "text IS NOT NULL OR number IS NOT NULL"
    totals = counts.groupBy("column_name").agg(
        *(
            expr(
                f"try_divide(sum(if({has_value}, 0, {dataset})), sum({dataset})) AS {dataset}_missing"
            )
            for dataset in _DATASETS
        ),
        *(
            expr(f"sum(if({has_value}, {dataset}, 0)) AS known_{dataset}")
            for dataset in _DATASETS
        ),
    )
    cumulative_counts = with_running_totals(
        counts.filter("number IS NOT NULL"), ["column_name"], ["number"], _DATASETS
    )
    nonzero_totals = broadcast(totals.filter("known_history > 0 AND known_batch > 0"))
    drift_metrics = (
        union_all([cumulative_counts, counts.filter("text IS NOT NULL")])
        .join(nonzero_totals, "column_name")
        .groupBy("column_name", "known_batch")
        .agg(
            expr("sum(if(history = 0, batch, 0)) / known_batch AS unseen_share"),
            expr(
                "max(abs(running_history / known_history - running_batch / known_batch)) AS widest_gap"
            ),
            expr(
                "sum(abs(history / known_history - batch / known_batch)) / 2 AS variation"
            ),
        )
    )
    column_names = spark.range(1).select(
        explode(lit(list(DRIFT_COLUMNS))).alias("column_name")
    )
    return (
        column_names.join(totals, "column_name", "left")
        .join(drift_metrics, "column_name", "left")
        .withColumn("distance", coalesce("widest_gap", "variation"))
        .select(
            "column_name",
            "history_missing",
            "batch_missing",
            "unseen_share",
            "distance",
        )
    )
