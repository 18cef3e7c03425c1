"""DuckDB reference queries for the tests: each stream's expected output after processing the whole feed.

Columns with nondeterministic values are omitted.
"""

from __future__ import annotations

from tillstar.functions.crosscheck import (
    DATE_KEY,
    MESSAGES,
    MONTHLY_METRICS,
    MONTH_OF_SALE,
    TOTAL_QUANTITY,
    TOTAL_AMOUNT,
    attributes_equal,
)
from tillstar.schema import CUSTOMERS, PRODUCTS

_MESSAGES_SUBQUERY = (
    f"(SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM {MESSAGES})"
)

TYPED_MESSAGES_SQL = f"""
SELECT message_id, sent_at, sale_date, sale_customer_id, sale_seller_id, sale_product_id,
    sale_quantity, sale_total_price, (sent_at::DATE - sale_date)::INT AS days_late
FROM {_MESSAGES_SUBQUERY}"""

FEED_FACTS_SQL = f"""
SELECT message_id, stored_customer_key IS NULL AS new_customer, stored_product_key IS NULL AS new_product,
    stored_customer_key, stored_product_key, {DATE_KEY} AS date_key, sale_quantity, sale_total_price
FROM (
    SELECT *,
        (SELECT min(customer_key) FROM mart_customers c WHERE {attributes_equal(CUSTOMERS, "c", "m")}) AS stored_customer_key,
        (SELECT min(product_key) FROM mart_products p WHERE {attributes_equal(PRODUCTS, "p", "m")}) AS stored_product_key
    FROM {_MESSAGES_SUBQUERY} m)"""

FEED_MONTHLY_SALES_SQL = (
    f"SELECT {MONTH_OF_SALE}, {MONTHLY_METRICS} FROM {_MESSAGES_SUBQUERY} GROUP BY ALL"
)

FEED_TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_sales_amount DESC NULLS LAST, sale_product_id)::INT AS position, *
FROM (
    SELECT sale_product_id, count(*) AS orders_count, {TOTAL_QUANTITY} AS total_quantity_sold, {TOTAL_AMOUNT} AS total_sales_amount
    FROM {_MESSAGES_SUBQUERY} WHERE sale_product_id IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10"""

HOURLY_STORE_SALES_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(back) AS period_start, store_name, store_city,
    count(*) AS orders_count, {TOTAL_AMOUNT} AS total_sales_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {_MESSAGES_SUBQUERY})
GROUP BY ALL"""

CUSTOMER_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY sale_customer_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM {_MESSAGES_SUBQUERY} WHERE sale_customer_id IS NOT NULL
)
SELECT sale_customer_id, min(sent_at) AS visit_start, max(sent_at) AS visit_end,
    count(*) AS lines_count, {TOTAL_AMOUNT} AS total_spent
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sale_customer_id ORDER BY sent_at) AS visit FROM marked)
GROUP BY sale_customer_id, visit"""

RETURN_MATCHES_SQL = f"""
WITH lines AS (FROM {_MESSAGES_SUBQUERY})
SELECT r.message_id AS return_message_id, p.message_id AS purchase_message_id, r.sale_customer_id, r.sale_product_id,
    r.sent_at AS returned_at, p.sent_at AS purchased_at
FROM lines r LEFT JOIN lines p ON p.sale_quantity > 0 AND p.sale_customer_id = r.sale_customer_id
    AND p.sale_product_id = r.sale_product_id AND p.store_name = r.store_name
    AND p.sent_at BETWEEN r.sent_at - INTERVAL 336 HOUR AND r.sent_at
WHERE r.sale_quantity < 0"""

# Assumes the feed arrives in a single batch, so no message arrives after its day has closed.
SALES_DAYS_SQL = f"""
WITH vouched AS (
    SELECT sent_at FROM {_MESSAGES_SUBQUERY} QUALIFY count(*) OVER (ORDER BY sent_at DESC) >= greatest(2, count(*) OVER () / 50)
), booked AS (
    SELECT * REPLACE (coalesce(sale_date, sent_at::DATE) AS sale_date), (SELECT max(sent_at) FROM vouched) AS clock
    FROM {_MESSAGES_SUBQUERY}
)
SELECT sale_date, store_name, store_city,
    CASE WHEN sent_at >= sale_date + 2 THEN 'correction'
        WHEN clock >= sale_date + 2 THEN 'final' ELSE 'open' END AS status,
    count(*) AS orders_count, {TOTAL_QUANTITY} AS total_quantity, {TOTAL_AMOUNT} AS total_sales_amount
FROM booked GROUP BY ALL"""
