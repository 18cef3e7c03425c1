"""Parse the header, records and fields from a column containing the contents of a CSV file.

Fields are comma-delimited and may be double-quoted. Within a quoted field, quotes are escaped by doubling,
and commas and line breaks are literal. Records end in LF or CRLF. Empty lines and a byte-order mark are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    when,
)

# Possessive quantifiers keep matching to linear time and constant stack space on any input.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf"""(?x)
    (?!\A\uFEFF)
    (?: [^"\r\n]++                          # plain text
      | (?<=\A|\A\uFEFF|[,\n]) {_QUOTED}    # a quoted field
      | " | \r(?!\n)                        # a stray quote or carriage return
    )++"""
_FIELD = rf"((?:{_QUOTED})?+[^,]*+),"
_QUOTED_CONTENT = r'(?s)\A"(.*)"\z'
_SURROUNDING_SPACE = r"(?U)\A\s+|\s+\z"


def extract_data_records(content: Column) -> Column:
    """Extract the records after the header, without line terminators."""
    return F.slice(
        regexp_extract_all(content, lit(_RECORD), 0), 2, octet_length(content)
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)


def unquote_field(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    unquoted = replace(
        regexp_replace(field, _QUOTED_CONTENT, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def stripped(name: Column) -> Column:
    """Strip leading and trailing whitespace from a header name."""
    return regexp_replace(name, _SURROUNDING_SPACE, "")


def parse_header(content: Column) -> Column:
    """Return the unquoted, trimmed column names from the first record, or an empty array if there are no records."""
    fields = split_raw_fields(regexp_substr(content, lit(_RECORD)))
    return coalesce(
        transform(fields, lambda field: stripped(unquote_field(field))), array()
    )
