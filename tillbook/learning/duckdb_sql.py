"""DuckDB reference query for testing the only learning job that can be expressed in SQL."""

from tillbook.functions.duckdb_sql import COMMON_CTES

DISCOUNT_RESPONSE_BY_CATEGORY = f"""
WITH {COMMON_CTES},
points AS (
    SELECT category_id, discount_pct::DOUBLE AS x, quantity::DOUBLE AS y
    FROM completed JOIN all_lines USING (order_id) JOIN products USING (product_id)
    WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 100 AND category_id IS NOT NULL
),
fits AS (
    SELECT category_id, count(*) AS line_count,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM points GROUP BY 1
)
SELECT category_id, line_count, if(abs(slope) <= 1e-9, 0, slope) AS slope,
       if(abs(intercept) <= 1e-9, 0, intercept) AS intercept,
       if(abs(r_squared) <= 1e-9, 0, r_squared) AS r_squared
FROM fits
"""
