"""DuckDB SQL reference implementations of the quality checks, used by the tests."""

from __future__ import annotations

from tillstar.functions.crosscheck import (
    ACCEPTED_ROWS,
    DATED_SALES,
    EXPORTS,
    TYPED_RAW_SALES,
    SALES,
    cents,
    listed,
    parse_sql,
    units,
)
from tillstar.functions.parsing import PARSED_COLUMNS
from tillstar.schema import (
    ATTRIBUTE_DIMENSIONS,
    CUSTOMERS,
    DIMENSIONS,
    PRODUCTS,
    RAW_COLUMNS,
    RAW_TYPES,
    SELLERS,
    Dimension,
)


def _is_unparseable_sql(column: str) -> str:
    if column not in PARSED_COLUMNS:
        return "false"
    return f"{column} IS NOT NULL AND {parse_sql(column, RAW_TYPES[column])} IS NULL"


def _integrity_sql(dimension: Dimension) -> str:
    table = f"mart_{dimension.entity}s"
    key = dimension.key
    dangling_sales = f"mart_sales ANTI JOIN {table} USING ({key})"
    return f"""
SELECT '{table}' AS dimension, count(*) AS dimension_rows,
    (SELECT count(*) FROM mart_sales WHERE {key} IS NULL) AS null_key_sales,
    (SELECT count({key}) FROM {dangling_sales}) AS dangling_sales,
    (SELECT count(DISTINCT {key}) FROM {dangling_sales}) AS dangling_keys,
    (SELECT count(*) FROM {table} ANTI JOIN mart_sales USING ({key})) AS unused_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({key}) FROM {table})) AS repeated_tuples
FROM {table}"""


def _id_conflicts_sql(dimension: Dimension) -> str:
    return f"""
SELECT '{dimension.entity}' AS entity, sale_{dimension.entity}_id AS business_id,
    count(DISTINCT ({listed(dimension.attributes)})) AS tuple_count, count(*) AS orders_count,
    concat_ws(',', {listed(dimension.attributes, "if(count(DISTINCT [{0}]) > 1, '{0}', NULL)")}) AS changed_columns
FROM {TYPED_RAW_SALES} WHERE business_id IS NOT NULL
GROUP BY business_id HAVING tuple_count > 1"""


HEADER_AUDIT = f"""
SELECT file_name, len(names)::INT AS header_fields,
    coalesce(array_to_string([name FOR name IN required IF name NOT IN names], ','), '') AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF name NOT IN required], ','), '') AS extra_columns,
    missing_columns = '' AND len([name FOR name IN names IF name IN required]) = len(required) AS accepted,
    [name FOR name IN names IF name IN required] = required AS in_order
FROM (SELECT *, [{listed(RAW_COLUMNS, "'{0}'")}] AS required FROM {EXPORTS})"""

RAGGED_RECORDS = f"""
SELECT * FROM (
    SELECT file_name, generate_subscripts(records, 1) - 1 AS record_no,
        len(names)::INT AS expected_fields, len(unnest(records))::INT AS found_fields
    FROM {EXPORTS})
WHERE found_fields != expected_fields"""

TABLE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, true AS present, count(*) AS row_count,
    (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count
FROM {table}"""
    for table in (
        "raw_sales",
        "mart_sales",
        *(f"mart_{dim.entity}s" for dim in DIMENSIONS),
    )
)

STAR_INTEGRITY = " UNION ALL ".join(map(_integrity_sql, DIMENSIONS))

COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
    count(*) FILTER (regexp_full_match({name}, ' *')) AS blank_count, count(DISTINCT {name}) AS distinct_count,
    max(length({name}))::INT AS max_length, count(*) FILTER ({_is_unparseable_sql(name)}) AS unreadable_count
FROM raw_sales""" for name in RAW_COLUMNS)

QUARANTINED_SALES = f"""
SELECT *, concat_ws(',', {", ".join(f"if({_is_unparseable_sql(n)}, '{n}', NULL)" for n in PARSED_COLUMNS)}) AS bad_columns
FROM raw_sales WHERE bad_columns != ''"""

DISTINCT_SALES = (
    f"SELECT {listed(RAW_COLUMNS)}, count(*) AS copies FROM raw_sales GROUP BY ALL"
)

ID_CONFLICTS = " UNION ALL ".join(
    map(_id_conflicts_sql, (CUSTOMERS, SELLERS, PRODUCTS))
)

PRICE_MISMATCHES = f"""
SELECT sale_key, product_key, store_key,
    listed::DOUBLE / 100 AS list_amount, paid::DOUBLE / 100 AS paid_amount, (paid - listed)::DOUBLE / 100 AS difference
FROM (
    SELECT *, {cents("amount")} AS paid, {cents("list_units")} AS listed
    FROM (
        SELECT *, CASE WHEN abs(product_price * sale_quantity) <= 1e15
            THEN coalesce({units("product_price")}, 0) * sale_quantity END AS list_units
        FROM {SALES} JOIN mart_products USING (product_key)))
WHERE paid != listed"""

OUT_OF_DATE_SALES = f"""
SELECT sale_key, store_key, supplier_key, product_key, sale_date,
    if(sale_date > product_expiry_date, 'expired', 'unreleased') AS problem,
    if(problem = 'expired', sale_date - product_expiry_date, product_release_date - sale_date)::INT AS days_off
FROM {DATED_SALES} JOIN mart_products USING (product_key)
WHERE sale_quantity > 0 AND (sale_date > product_expiry_date OR sale_date < product_release_date)"""

AMOUNT_OUTLIERS = f"""
WITH amounts AS (
    SELECT sale_key, sale_product_id, {cents("amount")} AS paid FROM {SALES} WHERE amount IS NOT NULL
), quartiles AS (
    SELECT sale_product_id,
        list(paid ORDER BY paid)[(count(*) + 3) // 4] AS low, list(paid ORDER BY paid)[(3 * count(*) + 3) // 4] AS high
    FROM amounts GROUP BY ALL HAVING count(*) >= 20
)
SELECT sale_key, sale_product_id, paid::DOUBLE / 100 AS amount, low::DOUBLE / 100 AS q1, high::DOUBLE / 100 AS q3,
    if(paid > high, 'high', 'low') AS side
FROM amounts JOIN quartiles USING (sale_product_id)
WHERE paid > high + 3 * (high - low) OR paid < low - 3 * (high - low)"""

# DuckDB computes Levenshtein distance on bytes, so first map each pair's characters to single bytes.
NEAR_DUPLICATE_CUSTOMERS = """
WITH named AS (
    SELECT *, lower(trim(concat_ws(' ', customer_first_name, customer_last_name), ' ')) AS name
    FROM mart_customers WHERE name != ''
), pairs AS (
    SELECT a.customer_key AS customer_key_a, b.customer_key AS customer_key_b, a.name AS one, b.name AS other,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM named a JOIN named b USING (customer_country, customer_postal_code)
    WHERE a.customer_key < b.customer_key
)
SELECT customer_key_a, customer_key_b,
    levenshtein(translate(one, letters, bytes), translate(other, letters, bytes))::INT AS distance
FROM pairs WHERE distance <= 2"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT sale_customer_id, lower(trim(customer_email, ' ')) AS email FROM {TYPED_RAW_SALES} WHERE sale_customer_id > 0
), personal AS (
    SELECT * FROM uses WHERE email LIKE '%@%' QUALIFY count(*) OVER (PARTITION BY email) <= 20
), reach AS (
    SELECT sale_customer_id, sale_customer_id AS reached FROM uses
    UNION
    SELECT reach.sale_customer_id, other.sale_customer_id
    FROM reach JOIN personal one ON one.sale_customer_id = reached JOIN personal other USING (email)
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT sale_customer_id, min(reached) AS cluster_id FROM reach GROUP BY ALL)"""

RESENT_EXPORTS = f"""
SELECT file_name, min(file_name) OVER (PARTITION BY contents) AS original_file, len(contents) AS records_count
FROM (SELECT file_name, list_sort(list([{listed(RAW_COLUMNS)}])) AS contents FROM {ACCEPTED_ROWS} GROUP BY ALL)
QUALIFY file_name != original_file"""


def _drift_sql(name: str) -> str:
    value = (
        f"CASE WHEN isfinite({name}) THEN {name} END"
        if RAW_TYPES[name] == "double"
        else name
    )
    count_sql = (
        "{0}" if RAW_TYPES[name] == "string" else "sum({0}) OVER (ORDER BY value)"
    )
    abs_diff = f"abs({count_sql.format('old')} / sum(old) OVER () - {count_sql.format('new')} / sum(new) OVER ())"
    return f"""
SELECT '{name}' AS column_name,
    (SELECT avg(({value} IS NULL)::INT) FROM history) AS history_missing,
    (SELECT avg(({value} IS NULL)::INT) FROM batch) AS batch_missing,
    if(sum(old) * sum(new) > 0, sum(if(old = 0, new, 0)) / sum(new), NULL) AS unseen_share,
    if(sum(old) * sum(new) > 0, {"sum(gap) / 2" if RAW_TYPES[name] == "string" else "max(gap)"}, NULL) AS distance
FROM (
    SELECT *, {abs_diff} AS gap FROM (
        SELECT value, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
        FROM (SELECT {value}, false FROM history UNION ALL SELECT {value}, true FROM batch) sides(value, is_new)
        WHERE value IS NOT NULL GROUP BY value))"""


COLUMN_DRIFT = f"""
WITH batch AS MATERIALIZED {TYPED_RAW_SALES}, history AS MATERIALIZED (
    FROM mart_sales {" ".join(f"LEFT JOIN mart_{dim.entity}s USING ({dim.key})" for dim in ATTRIBUTE_DIMENSIONS)})
{" UNION ALL ".join(_drift_sql(name) for dim in ATTRIBUTE_DIMENSIONS for name in dim.attributes)}
UNION ALL {_drift_sql("sale_quantity")} UNION ALL {_drift_sql("sale_total_price")}"""

DELIVERY_DELAYS = """
WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY message_id) AS deliveries,
        epoch_us(received_at) - epoch_us(sent_at) AS delay, delay BETWEEN -300e6 AND 30 * 86400e6 AS credible,
        if(credible, greatest(delay, 0) // 1000000, NULL) AS whole_seconds,
        make_timestamp(epoch_us(received_at)) >= make_timestamp(epoch_us(sent_at))::DATE + 2 AS closed
    FROM till_deliveries QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) = 1
)
SELECT store_name, store_city, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (NOT credible) AS wrong_clock, count(*) FILTER (credible AND closed) AS after_grace,
    avg(whole_seconds) AS mean_delay_seconds, max(whole_seconds) AS longest_delay_seconds
FROM firsts GROUP BY ALL"""
