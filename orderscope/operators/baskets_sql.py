"""Independent SQL (DuckDB dialect) for products that are bought together."""

from orderscope.operators.star_sql import STAR_CTES

PRODUCT_BUNDLES = STAR_CTES + """, b AS (SELECT DISTINCT order_id, product_id FROM sales_line),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together, any_value(sx.n) AS orders_a, any_value(sy.n) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) / (any_value(sx.n) * any_value(sy.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN s sx ON sx.product_id = x.product_id JOIN s sy ON sy.product_id = y.product_id
GROUP BY 1, 2"""
