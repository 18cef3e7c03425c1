"""DuckDB reference queries for testing the maintenance jobs. Columns with arbitrary values are excluded."""

from __future__ import annotations

from tillstar.functions.crosscheck import (
    DATE_KEY,
    TYPED_RAW_SALES,
    MESSAGES,
    MONTHLY_METRICS,
    MONTH_OF_SALE,
    SALES,
    TOTAL_AMOUNT,
    attribute_order,
    listed,
    attributes_equal,
    with_amount,
)
from tillstar.schema import (
    ATTRIBUTE_DIMENSIONS,
    CUSTOMERS,
    DIMENSIONS,
    PRODUCTS,
    Dimension,
)


def _merged(dimension: Dimension) -> str:
    table = f"mart_{dimension.entity}s"
    attributes = listed(dimension.attributes)
    return f"""
SELECT *, false AS is_new FROM {table}
UNION ALL
SELECT (SELECT coalesce(max({dimension.key}), 0) FROM {table})
    + row_number() OVER (ORDER BY {attribute_order(dimension)}), *, true
FROM (SELECT {attributes} FROM {TYPED_RAW_SALES} EXCEPT SELECT {attributes} FROM {table})"""


def _merged_key_sql(dimension: Dimension) -> str:
    join_condition = attributes_equal(dimension, "stored", "sale")
    return f"(SELECT min({dimension.key}) FROM ({_merged(dimension)}) stored WHERE {join_condition})"


def _dangling_keys_sql(dimension: Dimension) -> str:
    return f"""
SELECT '{dimension.table}' AS table_name, {dimension.key} AS added_key, count(*) AS orders_count
FROM mart_sales ANTI JOIN mart_{dimension.entity}s USING ({dimension.key})
WHERE {dimension.key} IS NOT NULL GROUP BY ALL"""


DANGLING_KEYS = f"""
SELECT table_name, added_key,
    CASE WHEN table_name = 'dim_dates' AND added_key BETWEEN 10000101 AND 99991231
        THEN try_strptime(added_key::VARCHAR, '%Y%m%d')::DATE END AS sale_date,
    orders_count
FROM ({" UNION ALL ".join(map(_dangling_keys_sql, DIMENSIONS))})"""

MERGED_CUSTOMERS = _merged(CUSTOMERS)

FACT_ROWS_AFTER_APPEND = f"""
SELECT * EXCLUDE (sale_key), false AS is_new FROM mart_sales
UNION ALL
SELECT source_id, {", ".join(map(_merged_key_sql, ATTRIBUTE_DIMENSIONS))},
    coalesce((SELECT min(date_key) FROM mart_dates WHERE mart_dates.sale_date = sale.sale_date), {DATE_KEY}),
    sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, sale_total_price, true
FROM {TYPED_RAW_SALES} sale"""

REFRESHED_MONTHS = f"""
SELECT year, quarter, month, {MONTHLY_METRICS},
    CASE WHEN bool_and(in_batch) THEN 'inserted' WHEN bool_or(in_batch) THEN 'updated' ELSE 'kept' END AS action
FROM (
    SELECT year, quarter, month, sale_quantity, amount, false AS in_batch
    FROM {SALES} LEFT JOIN mart_dates USING (date_key)
    UNION ALL
    SELECT {MONTH_OF_SALE}, sale_quantity, amount, true FROM {with_amount(TYPED_RAW_SALES)})
GROUP BY ALL"""

CURRENT_PRODUCTS = f"""
SELECT sale_product_id, product_name, product_price, product_quantity, sale_date AS as_of,
    CASE WHEN bool_and(from_feed) OVER (PARTITION BY sale_product_id) THEN 'inserted'
        WHEN from_feed THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, false AS from_feed FROM {TYPED_RAW_SALES} UNION ALL BY NAME SELECT *, true AS from_feed FROM {MESSAGES})
WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_product_id ORDER BY sale_date DESC, from_feed DESC, message_id DESC,
    product_price DESC NULLS LAST, product_quantity DESC NULLS LAST, product_name DESC NULLS LAST) = 1"""

CUSTOMER_VERSIONS = f"""
WITH sightings AS (
    SELECT sale_customer_id, sale_date, {listed(CUSTOMERS.attributes)}, count(*) AS seen
    FROM {TYPED_RAW_SALES} WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
), states AS (
    SELECT *, dense_rank() OVER (PARTITION BY sale_customer_id ORDER BY sale_date) AS day_no FROM sightings
    QUALIFY row_number() OVER (
        PARTITION BY sale_customer_id, sale_date ORDER BY seen DESC, {attribute_order(CUSTOMERS)}) = 1
)
SELECT sale_customer_id, (row_number() OVER by_date)::INT AS version, sale_date AS valid_from,
    lead(sale_date) OVER by_date AS valid_to, {listed(CUSTOMERS.attributes)}
FROM states today
WHERE NOT EXISTS (
    FROM states earlier WHERE earlier.sale_customer_id = today.sale_customer_id AND earlier.day_no = today.day_no - 1
        AND {attributes_equal(CUSTOMERS, "earlier", "today")})
WINDOW by_date AS (PARTITION BY sale_customer_id ORDER BY sale_date)"""

PRIOR_PRICES = f"""
WITH observed AS (
    SELECT sale_product_id AS product, sale_date AS prior_date, product_price AS prior_price
    FROM (FROM {TYPED_RAW_SALES} UNION ALL BY NAME FROM {MESSAGES}) WHERE isfinite(product_price) GROUP BY ALL
)
SELECT message_id, sale_product_id, sale_date, product_price, prior_date, prior_price
FROM {MESSAGES} LEFT JOIN observed ON product = sale_product_id AND prior_date < sale_date
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY prior_date DESC, prior_price) = 1"""

RENUMBERED_SALES = f"""
SELECT sale_key, product_key AS old_product_key, new_product_key
FROM mart_sales LEFT JOIN (
    SELECT product_key, dense_rank() OVER (ORDER BY {attribute_order(PRODUCTS)}) AS new_product_key FROM mart_products
) USING (product_key)"""

MONTH_FOLDERS = f"""
SELECT coalesce(strftime(sale_date, '%Y-%m'), 'undated') AS sale_month, count(*) AS orders_count,
    min(sale_key) AS min_sale_key, max(sale_key) AS max_sale_key, {TOTAL_AMOUNT} AS total_sales_amount
FROM {SALES} LEFT JOIN mart_dates USING (date_key)
GROUP BY ALL"""

_ERASED_ATTRIBUTES = [
    name
    for name in CUSTOMERS.attributes
    if name not in ("customer_country", "customer_pet_type")
]

CUSTOMERS_AFTER_ERASURE = f"""
WITH sales AS (
    SELECT *, max(sale_date) OVER () - sale_date < 365 AS recent FROM mart_sales LEFT JOIN mart_dates USING (date_key)
), orders AS (
    SELECT customer_key, count(*) AS lines, count(sale_customer_id) AS identified,
        bool_or(recent OR sale_customer_id IN (SELECT sale_customer_id FROM sales WHERE recent)) AS active
    FROM sales GROUP BY ALL
)
SELECT * EXCLUDE (lines, identified, active) REPLACE ({listed(_ERASED_ATTRIBUTES, "if(erased, NULL, {0}) AS {0}")}),
    coalesce(lines, 0) AS orders_count, if(erased, 0, coalesce(identified, 0)) AS identified_orders
FROM (
    SELECT *, active IS NOT TRUE AND EXISTS (FROM sales WHERE recent) AS erased
    FROM mart_customers LEFT JOIN orders USING (customer_key))"""
