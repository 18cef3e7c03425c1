"""Shared DuckDB SQL fragments for the reference queries in the `crosscheck` modules.

Each query is a simple, unoptimized implementation of a job, and the tests compare the two results.
Amounts are integers in units of 10^-18, which keeps the arithmetic independent of Spark's.
"""

from __future__ import annotations

from collections.abc import Iterable

from tillstar.schema import RAW_COLUMNS, RAW_TYPES, Dimension

_UNITS_PER_CENT = f"{10**16}::HUGEINT"


def listed(columns: Iterable[str], template: str = "{0}", separator: str = ", ") -> str:
    """Format each column name with `template` and join the results with `separator`."""
    return separator.join(template.format(name) for name in columns)


def parse_sql(text: str, data_type: str) -> str:
    """Build SQL that parses a raw string as an int, double or date."""
    trimmed = rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
    return {
        "int": rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?\.[0-9]*') THEN 0
            WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(split_part({trimmed}, '.', 1) AS INTEGER) END""",
        "double": f"""CASE WHEN regexp_full_match({trimmed}, '{number_pattern}') THEN rtrim({trimmed}, 'dDfF')::DOUBLE
            WHEN regexp_full_match({trimmed}, '(?i)nan|[+-]?inf(inity)?') THEN {trimmed}::DOUBLE END""",
        "date": f"""CASE WHEN regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
            THEN try_strptime({text}, '%m/%d/%Y')::DATE END""",
    }[data_type]


def typed(table: str) -> str:
    """Build a subquery over `raw_sales` or `sales_feed` that parses numbers and dates and adds `source_id`."""
    casts = (
        f"{parse_sql(c, dtype)} AS {c}"
        for c, dtype in RAW_TYPES.items()
        if dtype != "string" and c != "id"
    )
    return f"(SELECT * REPLACE ({', '.join(casts)}), {parse_sql('id', 'int')} AS source_id FROM {table})"


def units(amount: str) -> str:
    """Build SQL that converts a double's shortest decimal representation to units of 10^-18, or null if invalid."""
    digits = (
        f"replace(TRY_CAST({amount}::VARCHAR AS DECIMAL(38, 18))::VARCHAR, '.', '')"
    )
    return f"CASE WHEN abs({amount}) <= 1e15 THEN {digits}::HUGEINT END"


def cents(total: str, count: str = "1") -> str:
    """Build SQL that divides `total` units by `count` and rounds to whole cents, half away from zero."""
    return f"(sign({total}) * ((2 * abs({total}) + {count} * {_UNITS_PER_CENT}) // (2 * {count} * {_UNITS_PER_CENT})))"


def money_sql(total: str, count: str = "1") -> str:
    """Build SQL that converts `cents(total, count)` to a report amount of type double."""
    return f"({cents(total, count)}::DOUBLE / 100)"


def attribute_order(dimension: Dimension) -> str:
    return listed(dimension.attributes, "{0} NULLS LAST")


def attributes_equal(dimension: Dimension, left_alias: str, right_alias: str) -> str:
    return listed(
        dimension.attributes,
        f"{left_alias}.{{0}} IS NOT DISTINCT FROM {right_alias}.{{0}}",
        " AND ",
    )


def with_amount(table: str) -> str:
    """Build a subquery over typed sales that adds `amount` in units of 10^-18, or null if invalid."""
    return f"(SELECT *, {units('sale_total_price')} AS amount FROM {table})"


SALES = with_amount("mart_sales")
DATED_SALES = f"(SELECT * FROM {SALES} JOIN mart_dates USING (date_key) WHERE sale_date IS NOT NULL)"
TYPED_RAW_SALES = typed("raw_sales")
MESSAGES = with_amount(typed("(SELECT DISTINCT * FROM sales_feed)"))

TOTAL_QUANTITY = "sum(sale_quantity)::BIGINT"
TOTAL_AMOUNT = money_sql("sum(amount)")
TOTAL_AMOUNT_OR_ZERO = money_sql("coalesce(sum(amount), 0)")
MEAN_AMOUNT = money_sql("sum(amount)", "count(amount)")
DATE_KEY = (
    "(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date))::INTEGER"
)
MONTH_OF_SALE = "year(sale_date)::INT AS year, quarter(sale_date)::INT AS quarter, month(sale_date)::INT AS month"
MONTHLY_METRICS = f"""count(*) AS orders_count, {TOTAL_QUANTITY} AS total_quantity,
    {TOTAL_AMOUNT} AS total_sales_amount, {MEAN_AMOUNT} AS avg_check"""

# One row per CSV export, with its `records` as lists of fields (header first) and its trimmed header `names`.
EXPORTS = r"""(
    SELECT *, [regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR name IN coalesce(records[1], [])] AS names
    FROM (
        SELECT file_name, [
            [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR record IN regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''), '((?:[^"\n]|"[^"]*")*?)(?:\r?\n|$)', 1
            ) IF record != ''
        ] AS records
        FROM csv_files WHERE file_name LIKE '%.csv'))"""

# Rows from the exports whose header contains every raw column exactly once.
ACCEPTED_ROWS = f"""(
    SELECT file_name, {listed(RAW_COLUMNS, "nullif(fields[list_position(names, '{0}')], '') AS {0}")}
    FROM (
        SELECT file_name, names, unnest(records[2:]) AS fields FROM {EXPORTS}
        WHERE list_sort([name FOR name IN names IF name IN {RAW_COLUMNS}]) = {sorted(RAW_COLUMNS)}))"""
