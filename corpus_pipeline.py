"""From raw documents to token ids that are fit to train on.

    python corpus_pipeline.py CORPUS TARGET

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
Its output is materialized to Parquet, so losing an executor only requires recomputing part of one stage.

All stages accept nulls in any column and texts of any length, pass through extra columns regardless of name,
and return no rows for empty input. Duplicate rows are processed identically until deduplication keeps one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.jobs import toxicity_model, with_round_trip
from tillstar.llm.secret_scan import fit_formats, labelled_credentials, redact_secrets
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.toxicity import drop_toxic
from tillstar.session import build_session, stage
from tillstar.sources.stores import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the corpus's toxicity classifier. Nothing is dropped if there are no labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a match for a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`. No rows are dropped, and clean rows are unchanged."""
    return redact_secrets(docs, fit_formats(labelled_credentials(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and the decoded text. Null texts have no ids."""
    return with_round_trip(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", remove_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output in the session's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args()
    with build_session("tillstar corpus") as spark:
        run(spark, args.corpus).write.parquet(args.target)


if __name__ == "__main__":
    main()
