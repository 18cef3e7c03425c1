"""Quality rules: per-document text metrics and removal of boilerplate lines repeated across a host's documents.

Uses only built-in Spark expressions. Lines are shuffled as hashes; full texts are shuffled only if
the caller selects them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstar.llm.columns import temp_column_name
from tillstar.llm.joins import salted_lookup_join, with_findings
from tillstar.operators.joins import lookup_join
from tillstar.session import stage

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and the fraction of text that may be removed.

    A line is boilerplate if it appears in more than `line_share` of its host's documents. Regardless of
    host size, this limit is at least `always_allowed` and at most `most_allowed` documents.
    Only short lines recur by chance as a host grows, so for lines with at least `long_line_bytes` of letters
    and digits (about four words) the limit is capped at `max(long_line_allowed, always_allowed)` documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    line_share: float = 0.005
    always_allowed: int = 5
    most_allowed: int = 1_000
    max_removed_share: float = 0.5
    long_line_bytes: int = 20
    long_line_allowed: int = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. A direct reference in a lambda is re-evaluated per element."""
    return transform(array(value), body)[0]


def _sliding_windows(
    words: Column,
    combine: Callable[[Column, Column], Column],
    width: int = WINDOW_WORDS,
) -> Column:
    """Compute a value for each window of `width` words (a power of two) by recursively combining its halves."""
    if width == 1:
        return words
    half_width = width // 2

    def combine_halves(halves: Column) -> Column:
        count = size(halves) - half_width
        return zip_with(
            F.slice(halves, 1, count), F.slice(halves, half_width + 1, count), combine
        )

    return _let(_sliding_windows(words, combine, half_width), combine_halves)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. A hash check rules out most texts before comparing strings."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    hashes = _sliding_windows(words, lambda left, right: xxhash64(left, right))
    ngrams = _sliding_windows(words, lambda left, right: concat_ws(" ", left, right))
    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("words"), start.alias("start"))
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(
            _let(
                _let(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`; all are 0 for a null text."""
    text = coalesce("text", lit(""))
    words_col = temp_column_name()
    lines_col = temp_column_name()
    temp_columns = {
        words_col: regexp_extract_all(text, lit(WORD), 0),
        lines_col: F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
    }
    metrics = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(col(words_col)),
    }
    metric_columns = {name: metric.cast("long") for name, metric in metrics.items()}
    return (
        docs.withColumns(temp_columns).withColumns(metric_columns).drop(*temp_columns)
    )


def _hash_lines(docs: DataFrame, host_col: str, version: Column) -> DataFrame:
    """Return one narrow, hashed row per line with a letter or digit, ignoring case, whitespace and punctuation."""
    normalized = regexp_replace(lower("text"), r"[^\p{L}\p{M}\p{N}\n]+", "")
    return (
        docs.select(
            "doc_id",
            version.alias("version"),
            xxhash64(host_col).alias("host"),
            normalized.alias("bare"),
        )
        .withColumn("text_size", octet_length(replace("bare", lit("\n"))))
        .select("*", posexplode(split("bare", "\n")).alias("position", "line"))
        .filter("line != ''")
        .withColumns({"line": xxhash64("line"), "line_size": octet_length("line")})
        .drop("bare")
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the (host, line) pairs above the limits. Distinct counts shuffle by document first, avoiding skew."""
    doc_count = count_distinct(coalesce("doc_id", "version"))
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line", "line_size").agg(
        doc_count.alias("documents")
    )
    long_line_limit = when(
        col("line_size") >= limits.long_line_bytes, limits.long_line_allowed
    )
    max_docs = least(
        col("host_documents") * limits.line_share,
        lit(limits.most_allowed),
        long_line_limit,
    )
    return (
        lookup_join(
            line_counts.filter(col("documents") > limits.always_allowed),
            host_counts,
            ["host"],
            "inner",
        )
        .filter(col("documents") > max_docs)
        .select("host", "line")
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Run quality checks on every row and strip boilerplate lines, detected per host in `host_col`.

    Adds the columns from `with_text_metrics` and:

    - `base_failed`: the text is too short or too repetitive.
    - `removed_lines`: the zero-based positions of boilerplate lines; `clean_text` is the text without them.
    - `removed_share`: the fraction of the text's letters and digits that was removed.
    - `kept`: the row passed the base checks and `removed_share` is at most `limits.max_removed_share`.

    Null and empty texts fail as too short. Rows with a null host are grouped as one host. Rows that share
    an id count as one document, as do identical rows with a null id, but each row gets its own result.
    Lines exactly at a threshold and lines without letters or digits are retained.
    """
    version = xxhash64(host_col, "text")
    removal_col = temp_column_name()
    lines = stage(_hash_lines(docs, host_col, version))
    removals = (
        salted_lookup_join(
            lines, _find_boilerplate_lines(lines, limits), ["host", "line"], "inner"
        )
        .select("doc_id", "version", "text_size", "position", "line_size")
        .distinct()
        .groupBy("doc_id", "version")
        .agg(
            sort_array(collect_list("position")).alias("positions"),
            (F.sum("line_size") / F.max("text_size")).alias("share"),
        )
    )
    too_short = col("n_words") < limits.min_words
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    checked_docs = with_findings(
        with_text_metrics(docs), version, removals, removal_col
    ).withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "removed_lines": coalesce(col(removal_col)["positions"], array()),
            "removed_share": coalesce(col(removal_col)["share"], lit(0.0)),
        }
    )

    def remove_boilerplate(all_lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(all_lines) - 1), "removed_lines")
        return array_join(
            transform(positions, lambda position: all_lines[position]), "\n"
        )

    result_columns = {
        "clean_text": _let(split(coalesce("text", lit("")), "\n"), remove_boilerplate),
        "kept": ~col("base_failed")
        & (col("removed_share") <= limits.max_removed_share),
    }
    return checked_docs.withColumns(result_columns).drop(removal_col)
