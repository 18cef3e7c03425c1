"""DuckDB reference queries used to verify the analytics jobs in tests."""

from __future__ import annotations

from tillstar.functions.calendar import WEEKDAYS
from tillstar.functions.crosscheck import (
    DATED_SALES,
    TYPED_RAW_SALES,
    MEAN_AMOUNT,
    TOTAL_QUANTITY,
    SALES,
    TOTAL_AMOUNT,
    TOTAL_AMOUNT_OR_ZERO,
    cents,
    money_sql,
)

SELLER_RANKING = f"""
SELECT *, rank() OVER (ORDER BY total_sales_amount DESC NULLS LAST) AS sales_rank
FROM (
    SELECT seller_key, concat_ws(' ', seller_first_name, seller_last_name) AS seller_name, seller_country,
        count(*) AS orders_count, count(DISTINCT sale_customer_id) AS customers_count,
        {TOTAL_AMOUNT} AS total_sales_amount, {MEAN_AMOUNT} AS avg_check
    FROM {SALES} LEFT JOIN mart_sellers USING (seller_key) GROUP BY ALL)"""

CATEGORY_CUBE = f"""
SELECT grouping(year, pet_category, product_category)::INT AS rolled_up, year, pet_category, product_category,
    count(*) AS orders_count, count(DISTINCT sale_customer_id) AS customers_count,
    {TOTAL_QUANTITY} AS total_quantity, {TOTAL_AMOUNT} AS total_sales_amount
FROM {SALES} LEFT JOIN mart_dates USING (date_key) LEFT JOIN mart_products USING (product_key)
GROUP BY CUBE (year, pet_category, product_category) HAVING count(*) > 0"""

GEOGRAPHY_ROLLUP = f"""
WITH nodes AS (
    SELECT 3 - bit_count(grouping(store_country, store_city, store_key)) AS depth, store_country, store_city, store_key,
        count(*) AS orders_count, {TOTAL_AMOUNT} AS total_sales_amount, {MEAN_AMOUNT} AS avg_check
    FROM {SALES} LEFT JOIN mart_stores USING (store_key)
    GROUP BY ROLLUP (store_country, store_city, store_key) HAVING count(*) > 0
)
SELECT ['all', 'country', 'city', 'store'][depth + 1] AS level, * EXCLUDE (depth), total_sales_amount / (
    SELECT nullif(parent.total_sales_amount, 0) FROM nodes parent
    WHERE parent.depth = node.depth - 1
        AND (parent.depth < 1 OR parent.store_country IS NOT DISTINCT FROM node.store_country)
        AND (parent.depth < 2 OR parent.store_city IS NOT DISTINCT FROM node.store_city)) AS share_of_parent
FROM nodes node"""

CUSTOMER_COUNTRIES = f"""
SELECT customer_country, count(DISTINCT customer_key) AS customers_count,
    count(DISTINCT customer_key) / (SELECT count(DISTINCT customer_key) FROM mart_sales) AS customer_share,
    count(*) AS orders_count, count(*) FILTER (customer_country != store_country) AS abroad_orders,
    {TOTAL_AMOUNT} AS total_spent, {MEAN_AMOUNT} AS avg_check
FROM {SALES} LEFT JOIN mart_customers USING (customer_key) LEFT JOIN mart_stores USING (store_key)
GROUP BY customer_country"""

SUPPLIER_PRICES = f"""
WITH prices AS (
    SELECT supplier_key, count(*) AS products_count,
        min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
    FROM (
        SELECT DISTINCT supplier_key, product_key, if(abs(product_price) <= 1e15, product_price, NULL) AS price
        FROM mart_sales LEFT JOIN mart_products USING (product_key))
    GROUP BY ALL
), revenue AS (
    SELECT supplier_key, {cents("sum(amount)")} AS total FROM {SALES} GROUP BY ALL
)
SELECT supplier_key, supplier_country, products_count, min_price, avg_price, max_price,
    total::DOUBLE / 100 AS total_sales_amount,
    total / nullif(sum(total) OVER (PARTITION BY supplier_country), 0) AS country_share
FROM prices JOIN revenue USING (supplier_key) LEFT JOIN mart_suppliers USING (supplier_key)"""

CATEGORY_LEADERS = f"""
SELECT year, product_category,
    row_number() OVER (PARTITION BY year, product_category ORDER BY units DESC, product_key)::INT AS position,
    product_key, product_name, units AS total_quantity_sold
FROM (
    SELECT year, product_category, product_key, product_name, {TOTAL_QUANTITY} AS units
    FROM mart_sales LEFT JOIN mart_dates USING (date_key) LEFT JOIN mart_products USING (product_key)
    WHERE sale_quantity IS NOT NULL GROUP BY ALL)
QUALIFY position <= 3"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT product_category, date_trunc('month', sale_date)::DATE AS month_start,
        {cents("coalesce(sum(amount), 0)")} AS total
    FROM {DATED_SALES} LEFT JOIN mart_products USING (product_key) GROUP BY ALL
)
SELECT this.product_category, this.month_start, this.total::DOUBLE / 100 AS total_sales_amount,
    month_ago.total::DOUBLE / 100 AS previous_month_amount, year_ago.total::DOUBLE / 100 AS previous_year_amount,
    (this.total - month_ago.total) / nullif(month_ago.total, 0) AS month_growth,
    (this.total - year_ago.total) / nullif(year_ago.total, 0) AS year_growth,
    sum(this.total) OVER (PARTITION BY this.product_category, year(this.month_start) ORDER BY this.month_start)::DOUBLE
        / 100 AS year_to_date
FROM months this
LEFT JOIN months month_ago ON month_ago.product_category IS NOT DISTINCT FROM this.product_category
    AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.product_category IS NOT DISTINCT FROM this.product_category
    AND year_ago.month_start = this.month_start - INTERVAL 12 MONTH"""

MOVING_STORE_SALES = f"""
WITH calendar AS (
    SELECT store_key, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM {DATED_SALES} GROUP BY store_key
), days AS (
    SELECT store_key, sale_date, count(sale_key) AS orders_count, coalesce(sum(amount), 0) AS total
    FROM calendar LEFT JOIN {DATED_SALES} USING (store_key, sale_date) GROUP BY ALL
)
SELECT store_key, sale_date, orders_count, {money_sql("total")} AS day_amount,
    {money_sql("sum(total) OVER (by_day ROWS 6 PRECEDING)")} AS amount_7d,
    {money_sql("sum(total) OVER (by_day ROWS 27 PRECEDING)")} AS amount_28d
FROM days WINDOW by_day AS (PARTITION BY store_key ORDER BY sale_date)"""


def _total_where(condition: str) -> str:
    return money_sql(f"coalesce(sum(amount) FILTER ({condition}), 0)")


WEEKDAY_PIVOT = f"""
SELECT store_key, {", ".join(_total_where(f"day_of_week = '{day}'") + f" AS {day.lower()}" for day in WEEKDAYS)},
    {_total_where(f"coalesce(day_of_week, '') NOT IN {WEEKDAYS}")} AS undated
FROM {SALES} LEFT JOIN mart_dates USING (date_key)
GROUP BY store_key"""

RATING_CORRELATIONS = """
WITH products AS (
    SELECT product_key, product_category, product_rating AS rating, product_reviews AS reviews,
        coalesce(sum(sale_quantity), 0) AS units
    FROM mart_products LEFT JOIN mart_sales USING (product_key)
    WHERE isfinite(product_rating) AND product_reviews IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER by_rating + count(*) OVER by_rating) / 2 AS rating_rank,
        (rank() OVER by_units + count(*) OVER by_units) / 2 AS units_rank
    FROM products
    WINDOW by_rating AS (PARTITION BY product_category ORDER BY rating),
        by_units AS (PARTITION BY product_category ORDER BY units)
)
SELECT product_category, count(*) AS products_count, nullif(corr(rating, units), 'NaN') AS rating_pearson,
    nullif(corr(reviews, units), 'NaN') AS reviews_pearson,
    nullif(corr(rating_rank, units_rank), 'NaN') AS rating_spearman
FROM ranked GROUP BY ALL"""

ABC_CLASSES = f"""
WITH products AS (
    SELECT product_key, {cents("sum(amount)")} AS total FROM {SALES} GROUP BY ALL HAVING total > 0
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(total) OVER best AS running, sum(total) OVER () AS overall
    FROM products WINDOW best AS (ORDER BY total DESC, product_key)
)
SELECT product_key, total::DOUBLE / 100 AS total_sales_amount, position, running / overall AS cumulative_share,
    CASE WHEN (running - total) * 100 < overall * 80 THEN 'A'
        WHEN (running - total) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

RFM_METRICS = f"""
SELECT sale_customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
    count(DISTINCT sale_date) AS sale_days, {TOTAL_AMOUNT_OR_ZERO} AS total_spent
FROM {DATED_SALES} WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY sale_days) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score
FROM ({RFM_METRICS})"""

COHORT_RETENTION = f"""
WITH activity AS (
    SELECT DISTINCT sale_customer_id, date_trunc('month', sale_date)::DATE AS active_month,
        date_trunc('month', min(sale_date) OVER (PARTITION BY sale_customer_id))::DATE AS cohort_month
    FROM {DATED_SALES} WHERE sale_customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT sale_customer_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
    count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month) GROUP BY cohort_month, active_month, cohort_size"""

RUNNING_SPEND = f"""
SELECT sale_key, sale_customer_id, sale_date, row_number() OVER history AS purchase_no,
    {money_sql("sum(coalesce(amount, 0)) OVER history")} AS running_spent,
    (sale_date - max(sale_date) OVER earlier_days)::INT AS days_since_previous
FROM {DATED_SALES} WHERE sale_customer_id IS NOT NULL
WINDOW history AS (PARTITION BY sale_customer_id ORDER BY sale_date, sale_key),
    earlier_days AS (
        PARTITION BY sale_customer_id ORDER BY sale_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

CHECK_PERCENTILES = """
SELECT store_key, count(*) AS amounts_count,
    quantile_cont(sale_total_price, 0.25) AS p25, quantile_cont(sale_total_price, 0.5) AS p50,
    quantile_cont(sale_total_price, 0.75) AS p75, quantile_cont(sale_total_price, 0.99) AS p99
FROM mart_sales WHERE abs(sale_total_price) <= 1e15 GROUP BY ALL"""

_BASKETS = """members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY sale_customer_id, store_key, date_key) AS basket,
        sale_product_id AS item
    FROM mart_sales WHERE sale_customer_id IS NOT NULL AND date_key IS NOT NULL AND sale_product_id IS NOT NULL
), links AS (
    SELECT a.item AS product_a, b.item AS product_b, count(*) AS baskets_together
    FROM members a JOIN members b USING (basket) WHERE a.item != b.item GROUP BY ALL
)"""
_BASKET_COUNT = "(SELECT max(basket) FROM members)"

PRODUCT_PAIRS = f"""
WITH {_BASKETS}, products AS (SELECT item, count(*) AS baskets FROM members GROUP BY ALL)
SELECT links.*, a.baskets AS baskets_a, b.baskets AS baskets_b, baskets_together / a.baskets AS confidence,
    baskets_together * {_BASKET_COUNT} / (a.baskets * b.baskets) AS lift
FROM links JOIN products a ON a.item = product_a JOIN products b ON b.item = product_b
WHERE product_a < product_b AND baskets_together >= 3"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKETS}, subsets AS (
    SELECT basket, [item] AS items FROM members
    UNION ALL
    SELECT basket, list_append(items, item) FROM subsets JOIN members USING (basket)
    WHERE item > items[-1] AND len(items) < 4
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
    count(*) AS baskets_count, count(*) / {_BASKET_COUNT} AS support
FROM subsets WHERE len(items) > 1 GROUP BY items HAVING count(*) >= 5 AND count(*) * 5000 >= {_BASKET_COUNT}"""

COPURCHASE_RANK = f"""
WITH RECURSIVE {_BASKETS}, products AS (
    SELECT product_a, count(*) AS neighbours, sum(baskets_together) AS weight, 1 / count(*) OVER () AS even_share
    FROM links GROUP BY product_a
), scores AS (
    SELECT 0 AS iteration, product_a, even_share AS score FROM products
    UNION ALL
    SELECT iteration + 1, product_b, 0.15 * even_share + 0.85 * sum(score * baskets_together / weight)
    FROM scores JOIN links USING (product_a) JOIN products USING (product_a)
    WHERE iteration < 20 GROUP BY iteration, product_b, even_share
)
SELECT product_a AS sale_product_id, neighbours, score
FROM scores JOIN products USING (product_a) WHERE iteration = 20"""

RETURN_RATES = f"""
SELECT sale_product_id,
    coalesce(sum(sale_quantity) FILTER (sale_quantity > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(sale_quantity) FILTER (sale_quantity < 0), 0)::BIGINT AS units_returned,
    {money_sql("coalesce(-sum(amount) FILTER (sale_quantity < 0), 0)")} AS refunded,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM {SALES} WHERE sale_product_id IS NOT NULL AND sale_quantity != 0
GROUP BY sale_product_id"""

STOCK_COVER = f"""
WITH sales AS (
    SELECT *, max(sale_date) OVER () AS latest,
        max(sale_date) FILTER (product_quantity >= 0) OVER (PARTITION BY sale_product_id) AS stock_date
    FROM {TYPED_RAW_SALES} WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT sale_product_id, stock_date,
    min(product_quantity) FILTER (product_quantity >= 0 AND sale_date = stock_date) AS stock_units,
    coalesce(sum(sale_quantity) FILTER (latest - sale_date < 28), 0)::BIGINT AS units_28d,
    CASE WHEN units_28d > 0 THEN 28 * stock_units::DOUBLE / units_28d END AS days_of_cover,
    CASE WHEN stock_units IS NOT NULL THEN greatest(units_28d - stock_units, 0) END AS reorder_units
FROM sales GROUP BY sale_product_id, stock_date"""
