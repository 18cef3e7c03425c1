"""Jobs that run each operator on a full corpus table with production settings and return a compact report.

A corpus is a store with the tables `documents`, `labels` (`doc_id`, `toxic`), `benchmark` (`item_id`,
`text`) and `pages` (`page_id`, `url`, `html`). Each job reads only the tables it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tillstar.llm.byte_bpe import encode_texts
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.html_extraction import extract_main_text, fit_extractor
from tillstar.llm.licenses import BASE_PHRASES, scan_licenses
from tillstar.llm.prefix_table import Vocabulary
from tillstar.llm.quality import apply_quality_rules
from tillstar.llm.secret_scan import (
    RULES,
    find_secrets,
    fit_formats,
    labelled_credentials,
)
from tillstar.llm.sharding import assign_shards
from tillstar.llm.simhash import find_near_duplicates
from tillstar.llm.token_counts import count_tokens
from tillstar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillstar.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tillstar.sources.stores import Location, read_table

CONTEXT_TOKENS = 1_024
NUM_SHARDS = 16

# DuckDB SQL reference implementation of `document_quality`, used by the tests.
QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS wording
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS words_covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), bare AS (
    SELECT * FROM (
        SELECT doc_id, source,
               unnest(string_split(regexp_replace(lower(body), '[^\pL\pM\pN\n]+', '', 'g'), chr(10))) AS line
        FROM texts
    ) WHERE line != ''
), removals AS (
    SELECT doc_id, sum(if(in_docs > 5 AND in_docs > least(0.005 * of_host, at_most), strlen(line), 0))
                   / sum(strlen(line)) AS removed
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS in_docs,
               count(DISTINCT doc_id) OVER (PARTITION BY source) AS of_host,
               if(strlen(line) >= 20, 5, 1000) AS at_most
        FROM bare
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(words_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(removed, 0) <= 0.5 AS kept, coalesce(removed, 0) AS removed_share
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN removals USING (doc_id)
"""


def document_quality(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each document's quality metrics and flag whether enough remains after removing per-host boilerplate."""
    evaluated = apply_quality_rules(read_table(spark, source, "documents"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "removed_share"
    )


def document_licenses(spark: SparkSession, source: Location) -> DataFrame:
    """Return the licences each document declares, with their restrictiveness as `score`.

    The three most common phrases, `BASE_PHRASES`, are also reported separately, with their word offsets.
    """
    scanned = scan_licenses(read_table(spark, source, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(
            sort_array(array_distinct(flatten(base_notices["labels"]))), ","
        ).alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def document_secrets(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the rule matches.

    The rule matches also serve as the labelled credentials from which corpus-specific formats are inferred.
    """
    docs = read_table(spark, source, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(docs, fit_formats(labelled_credentials(docs))).select(
        "doc_id",
        *(
            size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        sha2(format_spans(filter_by_kind(*(rule.kind for rule in RULES))), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, source: Location, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counted = count_tokens(
        read_table(spark, source, "documents"),
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizers),
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def with_round_trip(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode each text, adding digests of the token ids (`ids_sha256`) and result (`decoded_sha256`)."""
    vocabulary = Vocabulary(
        read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizers))
    )
    return encode_texts(docs, vocabulary, round_trip=True).withColumn(
        "ids_sha256", sha2("token_ids", 256)
    )


def document_encodings(
    spark: SparkSession, source: Location, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = with_round_trip(read_table(spark, source, "documents"), tokenizers)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_shards(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so `grown_shard` is undefined (null)."""
    assigned = assign_shards(read_table(spark, source, "documents"), NUM_SHARDS)
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, source: Location) -> ToxicityModel:
    """Train a toxicity classifier on the corpus, holding out the labels of one in five documents for evaluation."""
    labels = read_table(spark, source, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, source, "documents"), labels)


def document_toxicity(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), toxicity_model(spark, source)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_near_duplicates(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clustered = find_near_duplicates(read_table(spark, source, "documents"))
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_quotations(spark: SparkSession, source: Location) -> DataFrame:
    """Find benchmark contamination, returning one row per document and quoted benchmark item."""
    return find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def page_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, source, "pages"), fit_extractor())
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


JOBS = (
    document_quality,
    document_licenses,
    document_secrets,
    document_token_counts,
    document_encodings,
    document_shards,
    document_toxicity,
    document_near_duplicates,
    benchmark_quotations,
    page_texts,
)
