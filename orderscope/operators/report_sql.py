"""Independent SQL (DuckDB dialect) for the report analyses, written from their
definitions over the star schema CTEs; the tests compare each report query
with its constant here."""

from __future__ import annotations

from orderscope.operators.star_sql import STAR_CTES


def _histogram(values_sql: str, bins: int, count_name: str) -> str:
    """Brute-force equal-width histogram: every bin tests every value against
    its interval, so it shares nothing with the bucketing arithmetic."""
    return f"""
, v AS ({values_sql}),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin,
         CASE WHEN lo = hi THEN lo ELSE lo + (i - 1) * ((hi - lo) / {float(bins)}) END AS bin_start,
         CASE WHEN lo = hi THEN hi ELSE lo + i * ((hi - lo) / {float(bins)}) END AS bin_end,
         lo, hi
  FROM b, range(1, {bins} + 1) r(i)
  WHERE n > 0 AND (lo <> hi OR i = 1)
)
SELECT bins.bin, bins.bin_start, bins.bin_end,
       CAST((SELECT count(*) FROM v
             WHERE v.x >= bins.bin_start
               AND (v.x < bins.bin_end OR bins.bin = {bins} OR bins.lo = bins.hi)) AS BIGINT) AS {count_name}
FROM bins
"""


EXECUTIVE_KPIS = STAR_CTES + """
SELECT sum(net_sales) AS net_revenue, sum(gross_sales) AS gross_revenue,
       count(DISTINCT order_id) AS orders,
       CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0 ELSE sum(net_sales) / count(DISTINCT order_id) END
         AS avg_order_value,
       count(DISTINCT customer_id) AS customers
FROM fact_sales
"""

MONTHLY_REVENUE = STAR_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_sales) AS revenue,
       count(DISTINCT order_id) AS orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

REVENUE_BY_CATEGORY = STAR_CTES + """
SELECT p.category_name, sum(f.net_sales) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE p.category_name IS NOT NULL GROUP BY 1
"""

PRODUCT_MIX_KPIS = STAR_CTES + """
SELECT CAST(sum(quantity) AS BIGINT) AS items_sold, sum(discount_value) AS total_discount,
       sum(net_sales) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
FROM fact_sales
"""

_PROFILE = """, profile AS (
  SELECT order_id, sum(net_sales) AS net_sales, avg(discount) AS discount FROM fact_sales GROUP BY order_id
)
"""

ORDER_DISCOUNT_PROFILE = STAR_CTES + _PROFILE + "SELECT * FROM profile"

ORDER_AVERAGES = STAR_CTES + _PROFILE + """
SELECT avg(net_sales) AS avg_order_ticket, avg(discount) AS avg_discount FROM profile
"""

_RECENCY = """, recency AS (
  SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
         CAST((SELECT max(order_date) FROM fact_sales) - max(order_date) AS INTEGER) AS days_inactive
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""

CUSTOMER_RECENCY = STAR_CTES + _RECENCY + "SELECT * FROM recency"

_CHURN = """, churn AS (
  SELECT count(*) AS customers,
         count(*) FILTER (WHERE days_inactive >= 90) AS at_risk_customers,
         CASE WHEN count(*) = 0 THEN NULL
              ELSE (count(*) - count(*) FILTER (WHERE days_inactive >= 90)) * 100.0 / count(*) END
           AS retention_rate_pct,
         count(*) FILTER (WHERE first_order = (SELECT max(first_order) FROM recency)) AS new_customers
  FROM recency
)
"""

CHURN_KPIS = STAR_CTES + _RECENCY + _CHURN + "SELECT * FROM churn"

INACTIVITY_SUMMARY = STAR_CTES + _RECENCY + """
SELECT CAST(quantile_cont(days_inactive, 0.5) AS DOUBLE) AS median_days_inactive,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE days_inactive > 90) * 100.0 / count(*) END AS at_risk_pct
FROM recency
"""

INACTIVITY_HISTOGRAM = STAR_CTES + _RECENCY + _histogram(
    "SELECT CAST(days_inactive AS DOUBLE) AS x FROM recency WHERE days_inactive IS NOT NULL", 40, "customers"
)

_PERFORMANCE = """, performance AS (
  SELECT coalesce(employee_first_name, '') || ' ' || coalesce(employee_last_name, '') AS salesperson,
         sum(net_sales) AS revenue, count(DISTINCT order_id) AS orders
  FROM fact_sales GROUP BY 1
)
"""

SALESPERSON_PERFORMANCE = STAR_CTES + _PERFORMANCE + "SELECT * FROM performance"

_LOGISTICS = """, logistics AS (
  SELECT count(*) FILTER (WHERE shipped_on_time_flag) AS on_time_lines,
         CASE WHEN count(*) = 0 THEN 0.0
              ELSE count(*) FILTER (WHERE shipped_on_time_flag) * 100.0 / count(*) END AS on_time_pct,
         avg(shipping_delay_days) AS avg_delay,
         coalesce(sum(net_sales) FILTER (WHERE shipping_delay_days > 0), 0.0) AS delayed_revenue
  FROM fact_sales
)
"""

LOGISTICS_LINE_KPIS = STAR_CTES + _LOGISTICS + "SELECT * FROM logistics"

EARLY_LATE_AVERAGES = STAR_CTES + """
SELECT coalesce(avg(shipping_delay_days) FILTER (WHERE shipping_delay_days < 0), 0.0) AS avg_early_delay,
       coalesce(avg(shipping_delay_days) FILTER (WHERE shipping_delay_days > 0), 0.0) AS avg_late_delay
FROM fact_sales
"""

DELAY_HISTOGRAM = STAR_CTES + _histogram(
    "SELECT CAST(shipping_delay_days AS DOUBLE) AS x FROM fact_sales WHERE shipping_delay_days IS NOT NULL",
    40,
    "lines",
)

SLA_STATUS = STAR_CTES + _LOGISTICS + """
SELECT on_time_pct, 95.0 AS target, on_time_pct - 95.0 AS gap, on_time_pct >= 95.0 AS meets_target
FROM logistics
"""

EXECUTIVE_SUMMARY = STAR_CTES + _RECENCY + _CHURN + _PERFORMANCE + _LOGISTICS + """
, kpis AS (
  SELECT sum(net_sales) AS net_revenue, count(DISTINCT order_id) AS orders,
         CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0 ELSE sum(net_sales) / count(DISTINCT order_id) END
           AS avg_order_value,
         count(DISTINCT customer_id) AS customers,
         CAST(sum(quantity) AS BIGINT) AS items_sold, sum(discount_value) AS total_discount,
         sum(net_sales) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
  FROM fact_sales
)
SELECT k.net_revenue, k.orders, k.avg_order_value, k.customers, k.items_sold, k.total_discount,
       k.revenue_per_customer, c.retention_rate_pct, c.at_risk_customers, c.new_customers,
       (SELECT salesperson FROM performance ORDER BY revenue DESC, salesperson LIMIT 1) AS top_salesperson,
       (SELECT count(*) FROM performance) AS active_salespersons,
       l.on_time_pct, l.avg_delay, l.delayed_revenue
FROM kpis k, churn c, logistics l
"""

_BY_NAME = """, by_name AS (
  SELECT p.product_name, sum(f.net_sales) AS revenue
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1
)
"""

TOP_PRODUCTS = STAR_CTES + _BY_NAME + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS position,
       product_name, revenue
FROM by_name QUALIFY position <= 15
"""

TOP_SALESPERSONS = STAR_CTES + _PERFORMANCE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, salesperson) AS INTEGER) AS position,
       salesperson, revenue
FROM performance QUALIFY position <= 10
"""

REVENUE_LEADERS = STAR_CTES + _BY_NAME + _PERFORMANCE + """
, cat AS (
  SELECT p.category_name AS name, sum(f.net_sales) AS revenue
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.category_name IS NOT NULL GROUP BY 1
), total AS (SELECT sum(net_sales) AS t FROM fact_sales)
SELECT * FROM (
  SELECT 'category' AS leader, name, revenue,
         CASE WHEN (SELECT t FROM total) = 0 THEN 0.0 ELSE revenue * 100.0 / (SELECT t FROM total) END AS share_pct
  FROM cat ORDER BY revenue DESC, name LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'product', product_name, revenue, CAST(NULL AS DOUBLE) FROM by_name
               ORDER BY revenue DESC, product_name LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'salesperson', salesperson, revenue, CAST(NULL AS DOUBLE) FROM performance
               ORDER BY revenue DESC, salesperson LIMIT 1)
"""

_MONTHLY = """, monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_sales) AS revenue,
         count(DISTINCT order_id) AS orders
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
"""

LATEST_MONTH_REVENUE = STAR_CTES + _MONTHLY + "SELECT * FROM monthly ORDER BY month DESC LIMIT 1"

REVENUE_LABELS = STAR_CTES + _MONTHLY + """
SELECT month, revenue,
       'R$ ' || CASE WHEN abs(revenue) >= 1000000 THEN format('{:.1f}', revenue / 1000000.0) || 'M'
                     WHEN abs(revenue) >= 1000 THEN format('{:.1f}', revenue / 1000.0) || 'K'
                     ELSE format('{:,.0f}', revenue) END AS label
FROM monthly
"""
