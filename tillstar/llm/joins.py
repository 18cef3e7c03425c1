"""Joins for skewed corpora, where a single line, host or duplicate cluster may account for a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from tillstar.llm.columns import temp_column_name
from tillstar.operators import joins
from tillstar.session import stage

NUM_SALTS = 256


def salt(*columns: Column | str) -> Column:
    """Hash `columns` to a salt below `NUM_SALTS`. It is deterministic, so retried tasks partition rows identically."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int")


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a narrow `lookup` table with one row per join key `on`, tolerating any amount of key skew.

    The lookup table is counted, and broadcast if it is small. Otherwise the join keys are salted and each
    lookup row is replicated to the salts that occur for its key; `df` is then read twice.
    """
    lookup = stage(lookup)
    if lookup.count() <= joins.BROADCAST_ROWS:
        return joins.lookup_join(df, broadcast(lookup), on, how)
    salted = df.withColumn("_salt", salt(*df.columns))
    replicated = joins.lookup_join(
        salted.select(*on, "_salt").distinct(), lookup, on, "inner"
    )
    return joins.lookup_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def with_findings(
    docs: DataFrame, version: Column, findings: DataFrame, name: str
) -> DataFrame:
    """Add the struct column `name` with the `findings` row matching on `doc_id` and `version`, or null if none does.

    The version is a content hash that distinguishes rows with duplicate or null ids.
    """
    version_col = temp_column_name()
    finding_structs = findings.select(struct("*").alias(name))
    condition = col("doc_id").eqNullSafe(col(name)["doc_id"]) & (
        col(version_col) == col(name)["version"]
    )
    return (
        docs.withColumn(version_col, version)
        .join(finding_structs, condition, "left")
        .drop(version_col)
    )
