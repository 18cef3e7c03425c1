"""Parse raw string columns as numbers and dates. Malformed values become null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_to_date, when

from tillstar.schema import RAW_TYPES

DATE_FORMAT = "M/d/yyyy"

_PADDING = r"[\x00-\x20]*"
_INT = rf"\A{_PADDING}([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?{_PADDING}\z"
_SIGN_AND_WHOLE_PART = r"$1\0$2"
_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_int(column: str) -> Column:
    """Parse a signed 32-bit integer, ignoring padding and truncating any fractional part (`12.7` becomes 12).

    Spark's cast differs only in rejecting fractions and treating U+007F as padding. It is ten times faster
    than the regex, so values that start with a digit and contain no decimal point or U+007F are cast directly.
    """
    col = f"`{column}`"
    return expr(rf"""
        try_cast(CASE
            WHEN {col} >= '0' AND {col} < ':' AND NOT contains({col}, '.') AND NOT contains({col}, '\u007F')
                THEN {col}
            WHEN {col} RLIKE r'{_INT}' THEN regexp_replace({col}, r'{_INT}', r'{_SIGN_AND_WHOLE_PART}')
        END AS int)""")


def parse_double(column: str) -> Column:
    """Parse a double, accepting scientific notation, NaN and infinity and ignoring padding."""
    return F.col(column).try_cast("double")


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in strict month/day/year format with a four-digit year."""
    return when(F.col(column).rlike(_DATE), try_to_date(column, DATE_FORMAT))


PARSERS = {"int": parse_int, "double": parse_double, "date": parse_date}
PARSED_COLUMNS = tuple(name for name, dtype in RAW_TYPES.items() if dtype in PARSERS)


def parse_column(column: str) -> Column:
    """Parse a raw numeric or date column according to its type in `RAW_TYPES`."""
    return PARSERS[RAW_TYPES[column]](column)
