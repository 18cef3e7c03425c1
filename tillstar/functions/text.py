"""Name formatting, text normalization and row hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit, lower, nullif, trim


def full_name(entity: str) -> Column:
    """Join a customer's or seller's non-null names with a space. Return an empty string if both are null."""
    return concat_ws(" ", f"{entity}_first_name", f"{entity}_last_name")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def digest(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of `columns` that, unlike plain `xxhash64`, is sensitive to the position of nulls."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return expr(f"xxhash64({seed}, {hash_args})")


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate all rows in a group, including duplicates, into an order-independent checksum string."""
    return concat_ws(":", count("*"), F.sum(digest(columns).cast("decimal(28,0)")))
