"""Identify duplicate customer records and merge them into one master record per person.

Uses frequency-weighted record linkage, with match weights estimated from the table. Agreement on a
value found in one of every 2^b rows is worth b bits, so a rare surname weighs more than a placeholder
email. Two rows match if their total weight exceeds what chance would explain in a table of this size.

Each row emits a signature for every minimal combination of values that reaches the threshold, and rows
are joined on these signatures. Near-duplicate names, found by an exact search of the distinct names,
are joined on the more frequent spelling. No match is missed, regardless of which fields are null or
how many rows share a value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    struct,
    when,
)

from tillstar.jobs import job
from tillstar.operators.components import with_component
from tillstar.operators.joins import lookup_join, tiled_join, prefilter_by_batch_keys
from tillstar.operators.similarity import find_near_duplicates
from tillstar.quality.customers import MAX_ACCOUNTS_PER_EMAIL
from tillstar.schema import CUSTOMERS, RAW_TYPES
from tillstar.session import stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_target

MASTERS_TABLE = "customer_masters"
MASTER_KEYS_TABLE = "customer_master_keys"

# Acceptable probability that any unrelated customer in the table shares a given combination of values.
FALSE_MATCH_PROBABILITY = 1e-5

# Bonus for an email shared by few rows: it is unique by design, so frequency alone understates its weight.
PERSONAL_EMAIL_BITS = 10

# Household members share all other fields, so a match must include at least one of these.
PERSONAL_FIELDS = ("customer_first_name", "customer_age", "customer_email")

# Fuzzy name match penalty, subtracted from the more frequent spelling's weight. The result is floored at zero.
MISSPELLING_BITS = 2

# Allow one edit per this many characters, up to the near-duplicate search's limit of two edits.
CHARS_PER_EDIT = 3

_FIELDS = CUSTOMERS.attributes
_NAME_FIELDS = ("customer_first_name", "customer_last_name")
_NULL_VALUES_SQL = "('', 'null')"

# Sets of fields are encoded as bitmasks.
_FIELD_MASKS = {name: 1 << index for index, name in enumerate(_FIELDS)}

# Prevents floating-point error from making a required field look redundant.
_BITS_TOLERANCE = 1e-9


def _normalize_fields(customers: DataFrame) -> DataFrame:
    """Lowercase the fields and strip whitespace and punctuation. Empty and "null" strings become null."""

    def normalize(name: str) -> Column:
        text = regexp_replace(lower(col(name).cast("string")), r"[^\p{L}\p{N}@]", "")
        return when(~text.isin("", "null"), text).alias(name)

    return customers.select(CUSTOMERS.key, *map(normalize, _FIELDS))


def _compute_match_weights(field_values: DataFrame, row_count: int) -> DataFrame:
    """Compute the row `count` and the match weight in `bits` for each (`field`, `text`) pair."""
    is_personal_email = (
        f"field = 'customer_email' AND count <= {MAX_ACCOUNTS_PER_EMAIL}"
    )
    bits = expr(
        f"log2({row_count} / count) + if({is_personal_email}, {PERSONAL_EMAIL_BITS}, 0)"
    )
    return field_values.groupBy("field", "text").count().withColumn("bits", bits)


def _with_match_weights(
    normalized: DataFrame, field_values: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add a `<field>_bits` weight for each field; it is null where the value is missing or unique to the row."""
    shared_values = lookup_join(
        field_values,
        weights.filter("count > 1").hint("shuffle_hash"),
        ["field", "text"],
        "inner",
    )
    weight_columns = (
        expr(f"max(bits) FILTER (WHERE field = '{name}') AS {name}_bits")
        for name in _FIELDS
    )
    return normalized.join(
        shared_values.groupBy(CUSTOMERS.key).agg(*weight_columns), CUSTOMERS.key, "left"
    )


def _find_spelling_variants(weights: DataFrame) -> DataFrame:
    """For each name with near duplicates, collect each pair's more frequent spelling and weight into `spellings`."""
    names = weights.filter(
        col("field").isin(*_NAME_FIELDS) & (length("text") >= CHARS_PER_EDIT)
    )
    # The key sorts by count first, so `name_b` is the more frequent spelling in each pair.
    names = names.withColumn("name", struct("count", "field", "text", "bits"))
    bits = greatest(col("name_b.bits") - MISSPELLING_BITS, lit(0.0))
    return (
        find_near_duplicates(names, "name", ["field"], "text")
        .filter(
            f"distance <= least(length(name_a.text), length(name_b.text)) DIV {CHARS_PER_EDIT}"
        )
        .withColumn("text", explode(array("name_a.text", "name_b.text")))
        .groupBy("name_b.field", "text")
        .agg(collect_set(struct("name_b.text", bits.alias("bits"))).alias("spellings"))
    )


def _expand_name_variants(weighted: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return each original row plus one row per combination of its names' spelling variants.

    `near` is a bitmask of the name fields using a variant; `respelt` is the subset that differs from `own_names`.
    """
    variants = weighted.withColumns(
        {"near": lit(0), "respelt": lit(0), "own_names": struct(*_NAME_FIELDS)}
    )
    for name in _NAME_FIELDS:
        field_spellings = spellings.filter(col("field") == name).select(
            col("text").alias(name), "spellings"
        )
        variant_columns = {
            name: coalesce("spelling.text", name),
            f"{name}_bits": coalesce("spelling.bits", f"{name}_bits"),
            "near": expr(f"near + if(spelling IS NULL, 0, {_FIELD_MASKS[name]})"),
            "respelt": expr(
                f"respelt + if(spelling.text != own_names.{name}, {_FIELD_MASKS[name]}, 0)"
            ),
        }
        variants = (
            lookup_join(variants, field_spellings, [name])
            .withColumn(
                "spelling",
                expr("explode(concat(array(NULL), coalesce(spellings, array())))"),
            )
            .withColumns(variant_columns)
            .drop("spellings", "spelling")
        )
    return variants


def _with_match_signatures(variants: DataFrame, threshold_bits: float) -> DataFrame:
    """Explode each variant into one row per minimal set of fields sufficient for a match, hashed as `signature`."""

    def if_selected(name: str, value: str, otherwise: str = "NULL") -> str:
        return f"if(fields & {_FIELD_MASKS[name]} != 0, {value}, {otherwise})"

    personal_mask = f"fields & {sum(_FIELD_MASKS[name] for name in PERSONAL_FIELDS)}"
    total_bits = " + ".join(if_selected(name, f"{name}_bits", "0") for name in _FIELDS)
    # A set's only personal field is never removable, however low its weight.
    removable_bits = ", ".join(
        if_selected(
            name, f"if({personal_mask} = {_FIELD_MASKS[name]}, NULL, {name}_bits)"
        )
        for name in _FIELDS
    )
    hash_inputs = ", ".join(
        ["fields", "near", *(if_selected(name, name) for name in _FIELDS)]
    )
    return (
        variants.filter(
            sum(coalesce(f"{name}_bits", lit(0)) for name in _FIELDS) >= threshold_bits
        )
        .withColumn(
            "fields", explode(sequence(lit(1), lit(sum(_FIELD_MASKS.values()))))
        )
        .filter(
            f"fields & near = near AND {personal_mask} != 0 AND {total_bits} >= {threshold_bits}D"
        )
        .filter(
            f"({total_bits} - least({removable_bits}) >= {threshold_bits + _BITS_TOLERANCE}D) IS NOT TRUE"
        )
        .withColumn(
            "signature",
            expr(f"struct(xxhash64(1, {hash_inputs}), xxhash64(2, {hash_inputs}))"),
        )
    )


def _find_exact_matches(signatures: DataFrame) -> DataFrame:
    """Link each row to the lowest customer key with the same exact-match signature."""
    exact_signatures = stage(
        signatures.filter("near = 0").select(CUSTOMERS.key, "signature")
    )
    signature_groups = exact_signatures.groupBy("signature").agg(
        F.min(CUSTOMERS.key).alias("first_key"), count("*").alias("rows")
    )
    return lookup_join(
        exact_signatures, signature_groups.filter("rows > 1"), ["signature"], "inner"
    ).select(CUSTOMERS.key, "first_key")


def _find_fuzzy_matches(signatures: DataFrame) -> DataFrame:
    """Link rows by fuzzy name match, excluding likely relatives with conflicting ages or emails."""

    def deduplicate(df: DataFrame) -> DataFrame:
        """Keep the lowest key per group; its rows match each other exactly, so one representative is enough."""
        grouped = df.groupBy(
            "signature", "respelt", "customer_age", "customer_email", "own_names"
        )
        return stage(
            grouped.agg(F.min(CUSTOMERS.key).alias(CUSTOMERS.key)).drop("own_names")
        )

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *join_keys,
            struct(CUSTOMERS.key, "customer_age", "customer_email").alias(alias),
        )

    join_keys = ["signature", "respelt"]
    corrected = deduplicate(signatures.filter("respelt != 0"))
    unchanged = deduplicate(
        prefilter_by_batch_keys(
            signatures.filter("near != 0 AND respelt = 0"), corrected, ["signature"]
        )
    )
    # Two misspellings of a name may not be similar to each other, so only join rows with disjoint `respelt` masks.
    disjoint_masks = expr(
        "explode(filter(sequence(0, respelt - 1), other -> other & respelt = 0))"
    )
    has_age_conflict = (
        "abs(try_cast(a.customer_age AS int) - try_cast(b.customer_age AS int)) > 3"
    )
    return (
        tiled_join(
            build_join_side(corrected.withColumn("respelt", disjoint_masks), "a"),
            build_join_side(unchanged.union(corrected), "b"),
            join_keys,
        )
        .filter(
            f"({has_age_conflict} OR a.customer_email != b.customer_email) IS NOT TRUE"
        )
        .selectExpr(f"a.{CUSTOMERS.key} AS a_key", f"b.{CUSTOMERS.key} AS b_key")
    )


def assign_master_keys(customers: DataFrame) -> DataFrame:
    """Map each `customer_key` to its `master_key`, the lowest key among the same person's records."""
    row_count = max(customers.count(), 1)
    normalized = _normalize_fields(customers)
    field_values = normalized.unpivot(
        CUSTOMERS.key, list(_FIELDS), "field", "text"
    ).filter("text IS NOT NULL")
    weights = stage(_compute_match_weights(field_values, row_count))
    variants = stage(
        _expand_name_variants(
            _with_match_weights(normalized, field_values, weights),
            stage(_find_spelling_variants(weights)),
        )
    )
    signatures = _with_match_signatures(
        variants, math.log2(row_count / FALSE_MATCH_PROBABILITY)
    )
    matches = _find_exact_matches(signatures).union(_find_fuzzy_matches(signatures))
    return with_component(
        customers.select(CUSTOMERS.key), CUSTOMERS.key, matches, "master_key"
    )


def build_master_records(matched: DataFrame) -> DataFrame:
    """Build one cleaned record per `master_key` from the earliest known names and the latest known other values."""

    def build_survivorship_expr(name: str) -> str:
        agg_function = "min_by" if name in _NAME_FIELDS else "max_by"
        value = f"trim({name})" if RAW_TYPES[name] == "string" else name
        return f"{agg_function}({value}, {CUSTOMERS.key}) FILTER (WHERE lower(trim({name})) NOT IN {_NULL_VALUES_SQL}) AS {name}"

    survivorship_exprs = (expr(build_survivorship_expr(name)) for name in _FIELDS)
    masters = matched.groupBy("master_key").agg(
        count("*").alias("merged_rows"), *survivorship_exprs
    )
    return masters.withColumn("customer_email", lower("customer_email"))


@job
def customer_record_matching(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write one master record per person and return every customer key joined to its master record."""
    customers = Star(spark, source).dimension(CUSTOMERS)
    store = open_target(spark, target)
    with store.load() as load:
        master_keys = load.replace(MASTER_KEYS_TABLE, assign_master_keys(customers))
        load.replace(
            MASTERS_TABLE,
            build_master_records(customers.join(master_keys, CUSTOMERS.key)),
        )
    return lookup_join(
        store.read(MASTER_KEYS_TABLE), store.read(MASTERS_TABLE), ["master_key"]
    )
