"""Exact integer sets stored as bitmaps, one 64-bit word per row. Merge with `bit_or` and count with `bit_count`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def word_index(column: str) -> Column:
    """Return the index of the 64-bit word that holds the integer's bit."""
    return shiftright(column, 6)


def bitmap_agg(column: str) -> Column:
    """Aggregate integers into a 64-bit bitmap. All values in a group must share the same word index."""
    return expr(f"bit_or(shiftleft(1L, int(`{column}` & 63)))")
