"""DuckDB SQL equivalents of the batch jobs, used by the tests. Non-deterministic columns are excluded."""

from __future__ import annotations

from tillstar.functions.crosscheck import (
    DATE_KEY,
    TYPED_RAW_SALES,
    MEAN_AMOUNT,
    MONTHLY_METRICS,
    MONTH_OF_SALE,
    TOTAL_QUANTITY,
    SALES,
    TOTAL_AMOUNT,
    attribute_order,
    listed,
    money_sql,
    attributes_equal,
    units,
)
from tillstar.schema import (
    ATTRIBUTE_DIMENSIONS,
    CUSTOMERS,
    DATES,
    DIMENSIONS,
    PRODUCTS,
    RAW_COLUMNS,
    SELLERS,
    STORES,
    SUPPLIERS,
    Dimension,
)


def _dimension_sql(dimension: Dimension) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {attribute_order(dimension)}) AS {dimension.key}, *
FROM (SELECT DISTINCT {listed(dimension.attributes)} FROM {TYPED_RAW_SALES})"""


def _stored_key_sql(dimension: Dimension) -> str:
    table = f"mart_{dimension.entity}s"
    key = dimension.key
    return f"(SELECT min({key}) FROM {table} stored WHERE {attributes_equal(dimension, 'stored', 'sale')}) AS {key}"


def _summary_sql(table: str, query: str, key: str, linked: str = "*") -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
    min({key})::BIGINT AS min_key, max({key})::BIGINT AS max_key,
    (SELECT count({linked}) FROM {TYPED_RAW_SALES}) AS linked_sales
FROM ({query})"""


def _report_metrics_sql(
    table: str, query: str, key: str, quantity_col: str, amount_col: str
) -> str:
    return f"""
SELECT '{table}' AS report_name, ({key})::BIGINT AS group_key, orders_count,
    coalesce({quantity_col}, 0) AS total_quantity, coalesce({amount_col}, 0) AS total_amount
FROM ({query})"""


TYPED_SALES = f"SELECT * FROM {TYPED_RAW_SALES}"

EXPORTED_SALES = (
    f"""SELECT {listed(RAW_COLUMNS, "nullif({0}, '') AS {0}")} FROM raw_sales"""
)

CUSTOMER_DIMENSION = _dimension_sql(CUSTOMERS)
SELLER_DIMENSION = _dimension_sql(SELLERS)
PRODUCT_DIMENSION = _dimension_sql(PRODUCTS)
STORE_DIMENSION = _dimension_sql(STORES)
SUPPLIER_DIMENSION = _dimension_sql(SUPPLIERS)

DATE_DIMENSION = f"""
SELECT DISTINCT {DATE_KEY} AS date_key, sale_date, {MONTH_OF_SALE},
    day(sale_date)::INT AS day, strftime(sale_date, '%a') AS day_of_week
FROM {TYPED_RAW_SALES}"""

FACT_ROWS = f"""
SELECT source_id,
    {", ".join(f"dense_rank() OVER (ORDER BY {attribute_order(dim)}) AS {dim.key}" for dim in ATTRIBUTE_DIMENSIONS)},
    {DATE_KEY} AS date_key, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, sale_total_price
FROM {TYPED_RAW_SALES}"""

STAR_SUMMARY = " UNION ALL ".join(
    [
        *(
            _summary_sql(dim.table, _dimension_sql(dim), dim.key)
            for dim in ATTRIBUTE_DIMENSIONS
        ),
        _summary_sql("dim_dates", DATE_DIMENSION, "date_key", linked="sale_date"),
        _summary_sql(
            "fact_sales",
            "SELECT row_number() OVER () AS sale_key FROM raw_sales",
            "sale_key",
        ),
    ]
)

STORED_KEYS_OF_LANDED_SALES = f"""
SELECT source_id, sale_date, sale_customer_id, sale_product_id, {", ".join(map(_stored_key_sql, ATTRIBUTE_DIMENSIONS))},
    (SELECT min(date_key) FROM mart_dates WHERE mart_dates.sale_date = sale.sale_date) AS date_key
FROM {TYPED_RAW_SALES} sale"""

WIDE_SALES = f"""
SELECT sale_key, sale_quantity, sale_total_price,
    {", ".join(listed(dim.attributes) for dim in (DATES, *ATTRIBUTE_DIMENSIONS))}
FROM mart_sales {" ".join(f"LEFT JOIN mart_{dim.entity}s USING ({dim.key})" for dim in DIMENSIONS)}"""

TOP_PRODUCTS = f"""
SELECT product_key, product_name, product_category, product_brand, count(*) AS orders_count,
    {TOTAL_QUANTITY} AS total_quantity_sold, {TOTAL_AMOUNT} AS total_sales_amount, {MEAN_AMOUNT} AS avg_sale_amount
FROM {SALES} LEFT JOIN mart_products USING (product_key)
GROUP BY ALL ORDER BY total_sales_amount DESC NULLS LAST, product_key LIMIT 10"""

_CUSTOMER_SALES = f"""
SELECT customer_key, concat_ws(' ', customer_first_name, customer_last_name) AS customer_name,
    customer_email, customer_country, count(*) AS orders_count,
    {TOTAL_QUANTITY} AS total_quantity, {TOTAL_AMOUNT} AS total_spent, {MEAN_AMOUNT} AS avg_check
FROM {SALES} LEFT JOIN mart_customers USING (customer_key)
GROUP BY ALL"""

TOP_CUSTOMERS = (
    f"{_CUSTOMER_SALES} ORDER BY total_spent DESC NULLS LAST, customer_key LIMIT 10"
)

ALL_CUSTOMERS_AS_STORED = f"""
SELECT * REPLACE ({listed(["total_quantity", "total_spent", "avg_check"], "coalesce({0}, 0) AS {0}")})
FROM ({_CUSTOMER_SALES})"""

SALES_BY_MONTH = f"""
SELECT year, quarter, month, {MONTHLY_METRICS}
FROM {SALES} LEFT JOIN mart_dates USING (date_key)
GROUP BY ALL ORDER BY year NULLS FIRST, quarter NULLS FIRST, month NULLS FIRST"""

TOP_STORES = f"""
SELECT store_key, store_name, store_city, store_country, count(*) AS orders_count,
    {TOTAL_QUANTITY} AS total_quantity, {TOTAL_AMOUNT} AS total_sales_amount, {MEAN_AMOUNT} AS avg_check
FROM {SALES} LEFT JOIN mart_stores USING (store_key)
GROUP BY ALL ORDER BY total_sales_amount DESC NULLS LAST, store_key LIMIT 5"""

TOP_SUPPLIERS = f"""
SELECT supplier_key, supplier_name, supplier_city, supplier_country, count(DISTINCT product_key) AS products_count,
    count(*) AS orders_count, {TOTAL_QUANTITY} AS total_quantity, {TOTAL_AMOUNT} AS total_sales_amount
FROM {SALES} LEFT JOIN mart_suppliers USING (supplier_key)
GROUP BY ALL ORDER BY total_sales_amount DESC NULLS LAST, supplier_key LIMIT 5"""

PRODUCT_QUALITY = f"""
SELECT product_key, product_name, product_category, product_brand,
    coalesce({money_sql(units("product_rating"))}, product_rating) AS avg_rating, avg(product_reviews) AS avg_reviews,
    count(*) AS orders_count, {TOTAL_QUANTITY} AS total_quantity_sold, {TOTAL_AMOUNT} AS total_sales_amount
FROM {SALES} LEFT JOIN mart_products USING (product_key)
GROUP BY ALL ORDER BY avg_rating DESC NULLS LAST, avg_reviews DESC NULLS LAST, product_key"""

_STORED_MONTH = "coalesce(year, 0) * 100 + coalesce(month, 0)"

PUBLISHED_METRICS = " UNION ALL ".join(
    [
        _report_metrics_sql(
            "report_product_sales",
            TOP_PRODUCTS,
            "product_key",
            "total_quantity_sold",
            "total_sales_amount",
        ),
        _report_metrics_sql(
            "report_customer_sales",
            TOP_CUSTOMERS,
            "customer_key",
            "total_quantity",
            "total_spent",
        ),
        _report_metrics_sql(
            "report_time_sales",
            SALES_BY_MONTH,
            _STORED_MONTH,
            "total_quantity",
            "total_sales_amount",
        ),
        _report_metrics_sql(
            "report_store_sales",
            TOP_STORES,
            "store_key",
            "total_quantity",
            "total_sales_amount",
        ),
        _report_metrics_sql(
            "report_supplier_sales",
            TOP_SUPPLIERS,
            "supplier_key",
            "total_quantity",
            "total_sales_amount",
        ),
        _report_metrics_sql(
            "report_product_quality",
            PRODUCT_QUALITY,
            "product_key",
            "total_quantity_sold",
            "total_sales_amount",
        ),
    ]
)

_REPORTS = {
    "report_product_sales": TOP_PRODUCTS,
    "report_customer_sales": TOP_CUSTOMERS,
    "report_time_sales": SALES_BY_MONTH,
    "report_store_sales": TOP_STORES,
    "report_supplier_sales": TOP_SUPPLIERS,
    "report_product_quality": PRODUCT_QUALITY,
}

REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{table}' AS report_name, count(*) AS row_count FROM ({query})"
    for table, query in _REPORTS.items()
)

PRODUCT_CATALOGUE = """
SELECT product_key, product_name, product_description, product_rating, count(*) AS orders_count
FROM mart_sales LEFT JOIN mart_products USING (product_key)
GROUP BY ALL"""

STORED_CUSTOMERS = "SELECT * FROM mart_customers"


def _lookup_table_sql(key: str, columns: str, *sources: str) -> str:
    union_sql = " UNION ALL ".join(f"SELECT {source}" for source in sources)
    order_by = listed(columns.split(", "), "{0} NULLS LAST")
    return f"""(
        SELECT DISTINCT dense_rank() OVER (ORDER BY {order_by}) AS {key}, [{columns}] AS tuple
        FROM ({union_sql}) tuples({columns}))"""


def _lookup_keys_sql(entity: str, **lookup_columns: str) -> str:
    key_exprs = (
        (
            f"(SELECT {name}_key FROM {name} WHERE tuple IS NOT DISTINCT FROM [{lookup_columns[name]}])"
            if name in lookup_columns
            else "NULL"
        )
        for name in ("country", "city", "breed", "category", "brand")
    )
    return f"SELECT 'mart_{entity}s', {entity}_key, {', '.join(key_exprs)} FROM mart_{entity}s"


_COUNTRY_SOURCES = [
    f"{entity}_country FROM mart_{entity}s"
    for entity in ("customer", "seller", "store", "supplier")
]
_CITY_SOURCES = [
    f"{entity}_country, {entity}_city FROM mart_{entity}s"
    for entity in ("store", "supplier")
]

SNOWFLAKE_KEYS = f"""
WITH country AS {_lookup_table_sql("country_key", "a", *_COUNTRY_SOURCES)},
    city AS {_lookup_table_sql("city_key", "a, b", *_CITY_SOURCES)},
    breed AS {_lookup_table_sql("breed_key", "a, b", "customer_pet_type, customer_pet_breed FROM mart_customers")},
    category AS {_lookup_table_sql("category_key", "a, b", "pet_category, product_category FROM mart_products")},
    brand AS {_lookup_table_sql("brand_key", "a", "product_brand FROM mart_products")}
FROM (
    {_lookup_keys_sql("customer", country="customer_country", breed="customer_pet_type, customer_pet_breed")}
    UNION ALL {_lookup_keys_sql("seller", country="seller_country")}
    UNION ALL {_lookup_keys_sql("product", category="pet_category, product_category", brand="product_brand")}
    UNION ALL {_lookup_keys_sql("store", country="store_country", city="store_country, store_city")}
    UNION ALL {_lookup_keys_sql("supplier", country="supplier_country", city="supplier_country, supplier_city")}
) keys(dimension, row_key, country_key, city_key, breed_key, category_key, brand_key)"""


def _copied_table_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
    (
        SELECT 'CREATE TABLE {table} (' || string_agg(column_name || ' ' || if(
            column_name LIKE '%_key' AND column_name != 'date_key', kind, 'Nullable(' || kind || ')'
        ), ', ') || ') ENGINE = MergeTree ORDER BY tuple()'
        FROM (
            SELECT column_name, CASE column_type WHEN 'BIGINT' THEN 'Int64' WHEN 'INTEGER' THEN 'Int32'
                WHEN 'DOUBLE' THEN 'Float64' WHEN 'VARCHAR' THEN 'String' WHEN 'DATE' THEN 'Date32' END AS kind
            FROM (DESCRIBE {table}))
    ) AS create_statement,
    count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
    (SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*))) AS field_count
FROM {table}"""


COPIED_STAR = " UNION ALL ".join(
    _copied_table_sql(f"mart_{entity}s", f"{entity}_key")
    for entity in ("sale", *(dim.entity for dim in DIMENSIONS))
)
