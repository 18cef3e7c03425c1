"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def random_text(seed: int, num_words: int = 60) -> str:
    """Generate a text of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling missing trailing columns with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return make_dataframe(spark, "documents", enumerate(texts))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> Path:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    corpus_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            corpus_dir / f"{table_name}.parquet",
        )
    return corpus_dir


def read_document_texts(corpus_dir: Path) -> dict[int, str]:
    """Return document texts keyed by `doc_id`, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }


def in_order(df: DataFrame, col_name: str, sort_key: str = "doc_id") -> list:
    """Collect one column's values, ordered by `sort_key`."""
    return (
        df.select(df[sort_key].alias("_key"), col_name)
        .toArrow()
        .sort_by("_key")[col_name]
        .to_pylist()
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "a\xa0b\u2003c\x85d\x1ce \x00",
    "İstanbul ſ \u212a STRASSE Straße é e\u0301",
    "日本語のテキスト、句読点。🐾🐾 ١٢٣ ½",
    "it's 'twas I'LL they're''d <|endoftext|><|endoftext|> x",
    "same line\nsame line\n\n\n \n \nsame line\r\nother",
    "go " * 9,
    f"{random_text(1, 12)} {random_text(2, 5)} {random_text(1, 12)} {random_text(3, 40)} {random_text(1, 8)}",
    "x" * 5_000,
]
