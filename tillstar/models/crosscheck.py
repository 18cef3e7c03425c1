"""DuckDB SQL reference implementations of the closed-form models, used by the tests."""

PRICE_ELASTICITY = """
SELECT product_category, count(*) AS lines_count,
    if(var_pop(x) >= 1e-9, regr_slope(y, x), NULL) AS elasticity,
    if(var_pop(x) >= 1e-9, regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT product_category, TRY(ln(sale_quantity)) AS y,
        TRY(ln(sale_total_price / (sale_quantity * product_price))) AS x
    FROM mart_sales JOIN mart_products USING (product_key)
    WHERE sale_quantity > 0 AND sale_total_price > 0 AND product_price > 0
        AND isfinite(sale_total_price) AND isfinite(product_price))
WHERE x BETWEEN -1 AND 1
GROUP BY ALL"""
