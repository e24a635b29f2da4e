"""Independent SQL (DuckDB dialect) for the dashboard measures, lifecycle series,
territory attribution and slicers.

Lifecycle queries are the literal set definitions: a correlated count of
distinct buyers inside each month's date window, and an explicit "bought
before but not in" test, with no activity table. Slicer queries use the
default selections of the slicer queries."""

from __future__ import annotations

from orderscope.operators.star_sql import STAR_CTES

_BUYS = """, buys AS (
  SELECT lower(rtrim(customer_id)) AS customer, order_date, order_id FROM fact_sales WHERE customer_id IS NOT NULL
), anchor AS (SELECT max(order_date) AS d FROM fact_sales),
months AS (
  SELECT strftime(date, '%Y-%m') AS ym, min(date) AS first_day, max(date) AS last_day,
         CAST(date_trunc('month', min(date)) AS DATE) AS month_start
  FROM dim_calendar GROUP BY 1
), dated_months AS (
  SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM fact_sales WHERE order_date IS NOT NULL
)
"""

_CARD = _BUYS + """, card AS (
  SELECT
    (SELECT count(DISTINCT customer) FROM buys, anchor
      WHERE order_date > anchor.d - INTERVAL 6 MONTH AND order_date <= anchor.d) AS active_customers,
    (SELECT count(*) FROM (SELECT customer, min(order_date) AS f FROM buys GROUP BY 1) x, anchor
      WHERE f >= date_trunc('month', anchor.d - INTERVAL 12 MONTH) AND f <= anchor.d) AS new_customers,
    (SELECT count(*) FROM (SELECT customer, max(order_date) AS l FROM buys GROUP BY 1) x, anchor
      WHERE anchor.d - l > 90 AND anchor.d - l <= 180) AS at_risk_customers,
    (SELECT CASE WHEN count(*) FILTER (WHERE prior) = 0 THEN 0.0
                 ELSE count(*) FILTER (WHERE prior AND cur) * 1.0 / count(*) FILTER (WHERE prior) END
     FROM (SELECT customer,
                  bool_or(order_date >= date_trunc('month', anchor.d) - INTERVAL 1 MONTH
                          AND order_date < date_trunc('month', anchor.d)) AS prior,
                  bool_or(order_date >= date_trunc('month', anchor.d)
                          AND order_date < date_trunc('month', anchor.d) + INTERVAL 1 MONTH) AS cur
           FROM buys, anchor GROUP BY customer)) AS retention_rate
)
"""

CUSTOMER_CARD = STAR_CTES + _CARD + "SELECT active_customers, new_customers, at_risk_customers, retention_rate FROM card"

CUSTOMER_METRIC_SELECTOR = STAR_CTES + _CARD + """
SELECT 'active_customers' AS metric, 1 AS position, active_customers AS value FROM card
UNION ALL SELECT 'at_risk_customers', 2, at_risk_customers FROM card
UNION ALL SELECT 'new_customers', 3, new_customers FROM card
"""

OVERVIEW_CARD = STAR_CTES + _CARD + """
SELECT sum(gross_sales) AS gross_revenue, sum(net_sales) AS net_revenue,
       count(DISTINCT order_id) AS orders, sum(net_sales) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       (SELECT active_customers FROM card) AS active_customers
FROM fact_sales
"""

ACTIVE_CUSTOMER_TREND = STAR_CTES + _BUYS + """
SELECT m.ym AS year_month,
       (SELECT count(DISTINCT b.customer) FROM buys b
         WHERE b.order_date > m.last_day - INTERVAL 6 MONTH AND b.order_date <= m.last_day) AS active_customers
FROM months m
"""

CHURN_TREND = STAR_CTES + _BUYS + """
, lost AS (
  SELECT m.ym, count(DISTINCT p.customer) AS n
  FROM months m JOIN buys p
    ON p.order_date >= m.first_day - INTERVAL 6 MONTH AND p.order_date < date_trunc('month', m.first_day)
  WHERE NOT EXISTS (SELECT 1 FROM buys c WHERE c.customer = p.customer
                      AND c.order_date >= m.first_day AND c.order_date <= last_day(m.first_day))
  GROUP BY m.ym
)
SELECT m.ym AS year_month, coalesce(lost.n, 0) AS lost_customers FROM months m LEFT JOIN lost ON lost.ym = m.ym
"""

_MONTHLY_SETS = """, prior_n AS (
  SELECT m.ym, count(DISTINCT b.customer) AS n FROM months m JOIN buys b
    ON b.order_date >= m.month_start - INTERVAL 1 MONTH AND b.order_date < m.month_start
  WHERE m.month_start IN (SELECT month_start FROM dated_months) GROUP BY m.ym
), retained_n AS (
  SELECT m.ym, count(*) AS n FROM months m, (SELECT DISTINCT customer FROM buys) c
  WHERE m.month_start IN (SELECT month_start FROM dated_months)
    AND EXISTS (SELECT 1 FROM buys b WHERE b.customer = c.customer
                  AND b.order_date >= m.month_start AND b.order_date < m.month_start + INTERVAL 1 MONTH)
    AND EXISTS (SELECT 1 FROM buys b WHERE b.customer = c.customer
                  AND b.order_date >= m.month_start - INTERVAL 1 MONTH AND b.order_date < m.month_start)
  GROUP BY m.ym
)
"""

PRIOR_MONTH_ACTIVE_CUSTOMERS = STAR_CTES + _BUYS + _MONTHLY_SETS + """
SELECT m.ym AS year_month, coalesce(p.n, 0) AS prior_active FROM months m LEFT JOIN prior_n p ON p.ym = m.ym
"""

RETAINED_CUSTOMERS = STAR_CTES + _BUYS + _MONTHLY_SETS + """
SELECT m.ym AS year_month, coalesce(r.n, 0) AS retained FROM months m LEFT JOIN retained_n r ON r.ym = m.ym
"""

RETENTION_RATE = STAR_CTES + _BUYS + _MONTHLY_SETS + """
SELECT m.ym AS year_month,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 0.0 ELSE coalesce(r.n, 0) * 1.0 / p.n END AS retention_rate
FROM months m LEFT JOIN prior_n p ON p.ym = m.ym LEFT JOIN retained_n r ON r.ym = m.ym
"""

NEW_CUSTOMERS_BY_MONTH = STAR_CTES + _BUYS + """
, firsts AS (SELECT customer, min(order_date) AS f FROM buys GROUP BY 1 HAVING min(order_date) IS NOT NULL)
SELECT m.ym AS year_month, count(firsts.customer) AS new_customers
FROM months m LEFT JOIN firsts ON strftime(firsts.f, '%Y-%m') = m.ym GROUP BY m.ym
"""

CUSTOMERS_BY_INACTIVITY_BAND = STAR_CTES + _BUYS + """
, per AS (
  SELECT customer, coalesce((SELECT d FROM anchor) - max(order_date), 999) AS days FROM buys GROUP BY customer
), labelled AS (
  SELECT CASE WHEN days <= 30 THEN '1) 0-30 days' WHEN days <= 60 THEN '2) 31-60 days'
              WHEN days <= 90 THEN '3) 61-90 days' WHEN days <= 180 THEN '4) 91-180 days'
              ELSE '5) 180+ days' END AS band FROM per
)
SELECT l.band, count(labelled.band) AS customers
FROM (VALUES ('1) 0-30 days'), ('2) 31-60 days'), ('3) 61-90 days'), ('4) 91-180 days'), ('5) 180+ days')) l(band)
LEFT JOIN labelled ON labelled.band = l.band GROUP BY l.band
"""

CUSTOMERS_BY_ORDER_BAND = STAR_CTES + _BUYS + """
, per AS (SELECT customer, count(DISTINCT order_id) AS n FROM buys GROUP BY customer),
labelled AS (
  SELECT CASE WHEN n = 1 THEN '1) 1 order' WHEN n <= 3 THEN '2) 2-3 orders' WHEN n <= 6 THEN '3) 4-6 orders'
              WHEN n <= 10 THEN '4) 7-10 orders' ELSE '5) 11+ orders' END AS band FROM per
)
SELECT l.band, count(labelled.band) AS customers
FROM (VALUES ('1) 1 order'), ('2) 2-3 orders'), ('3) 4-6 orders'), ('4) 7-10 orders'), ('5) 11+ orders')) l(band)
LEFT JOIN labelled ON labelled.band = l.band GROUP BY l.band
"""

DATE_SLICED_CUSTOMER_CARD = STAR_CTES + _CARD + """
, sliced AS (SELECT * FROM buys WHERE order_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'),
r AS (SELECT max(order_date) AS d FROM fact_sales WHERE order_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30')
SELECT (SELECT active_customers FROM card) AS active_customers,
       (SELECT new_customers FROM card) AS new_customers,
       (SELECT count(*) FROM (SELECT customer, max(order_date) AS l FROM buys GROUP BY 1) x, anchor
         WHERE anchor.d - l > 90 AND anchor.d - l <= 180 AND customer IN (SELECT customer FROM sliced)) AS at_risk_customers,
       (SELECT CASE WHEN count(*) FILTER (WHERE prior) = 0 THEN 0.0
                    ELSE count(*) FILTER (WHERE prior AND cur) * 1.0 / count(*) FILTER (WHERE prior) END
        FROM (SELECT customer,
                     coalesce(bool_or(order_date >= date_trunc('month', r.d) - INTERVAL 1 MONTH
                                      AND order_date < date_trunc('month', r.d)), false) AS prior,
                     coalesce(bool_or(order_date >= date_trunc('month', r.d)
                                      AND order_date < date_trunc('month', r.d) + INTERVAL 1 MONTH), false) AS cur
              FROM buys, r GROUP BY customer)) AS retention_rate
"""

METRIC_BY_PERIOD = STAR_CTES + """
SELECT 'year' AS level, CAST(year(order_date) AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS year_month,
       'net_revenue' AS metric, CAST(sum(net_sales) AS DOUBLE) AS value
FROM fact_sales GROUP BY 2
UNION ALL
SELECT 'year_month', CAST(year(order_date) AS INTEGER), strftime(order_date, '%Y-%m'), 'net_revenue', sum(net_sales)
FROM fact_sales GROUP BY 2, 3
"""

AOV_BY_PERIOD = STAR_CTES + """
SELECT 'year' AS level, CAST(year(order_date) AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS year_month,
       sum(net_sales) / count(DISTINCT order_id) AS avg_order_value
FROM fact_sales GROUP BY 2
UNION ALL
SELECT 'year_month', CAST(year(order_date) AS INTEGER), strftime(order_date, '%Y-%m'),
       sum(net_sales) / count(DISTINCT order_id)
FROM fact_sales GROUP BY 2, 3
"""

_WITH_CUSTOMER = """, cust AS (
  SELECT lower(rtrim(customer_id)) AS k, arg_min(country, customer_id) AS country,
         arg_min(company_name, customer_id) AS company_name
  FROM dim_customer GROUP BY 1
), crows AS (
  SELECT f.*, c.country, c.company_name FROM fact_sales f LEFT JOIN cust c ON lower(rtrim(f.customer_id)) = c.k
)
"""

METRIC_BY_COUNTRY = STAR_CTES + _WITH_CUSTOMER + """
SELECT 'country' AS level, min(country) AS country, CAST(NULL AS VARCHAR) AS company_name,
       'net_revenue' AS metric, sum(net_sales) AS value
FROM crows GROUP BY lower(rtrim(country))
UNION ALL
SELECT 'company', min(country), min(company_name), 'net_revenue', sum(net_sales)
FROM crows GROUP BY lower(rtrim(country)), lower(rtrim(company_name))
"""

_WITH_PRODUCT = """, prows AS (
  SELECT f.*, p.category_name, p.product_name FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
)
"""


def _by_category(select_cat: str, select_prod: str) -> str:
    return STAR_CTES + _WITH_PRODUCT + f"""
SELECT 'category' AS level, min(category_name) AS category_name, CAST(NULL AS VARCHAR) AS product_name, {select_cat}
FROM prows GROUP BY lower(rtrim(category_name))
UNION ALL
SELECT 'product', min(category_name), min(product_name), {select_prod}
FROM prows GROUP BY lower(rtrim(category_name)), lower(rtrim(product_name))
"""


METRIC_BY_CATEGORY = _by_category(
    "'net_revenue' AS metric, sum(net_sales) AS value", "'net_revenue', sum(net_sales)"
)
AOV_BY_CATEGORY = _by_category(
    "sum(net_sales) / count(DISTINCT order_id) AS avg_order_value", "sum(net_sales) / count(DISTINCT order_id)"
)
PRODUCT_MIX = _by_category(
    "count(DISTINCT order_id) AS orders, sum(net_sales) / count(DISTINCT order_id) AS avg_order_value, "
    "sum(net_sales) AS net_revenue",
    "count(DISTINCT order_id), sum(net_sales) / count(DISTINCT order_id), sum(net_sales)",
)

SALES_METRIC_SELECTOR = STAR_CTES + """
SELECT strftime(order_date, '%Y-%m') AS year_month, 'net_revenue' AS metric, 1 AS position, sum(net_sales) AS value
FROM fact_sales GROUP BY 1
"""

_LOGISTICS = """
count(DISTINCT CASE WHEN shipped_on_time_flag THEN order_id END) AS on_time_orders,
count(DISTINCT CASE WHEN NOT shipped_on_time_flag THEN order_id END) AS late_orders,
count(DISTINCT CASE WHEN shipped_on_time_flag THEN order_id END) * 1.0
  / nullif(count(DISTINCT CASE WHEN shipped_on_time_flag THEN order_id END)
           + count(DISTINCT CASE WHEN NOT shipped_on_time_flag THEN order_id END), 0) AS on_time_rate,
avg(CASE WHEN NOT shipped_on_time_flag THEN shipping_delay_days END) AS avg_late_delay,
sum(CASE WHEN NOT shipped_on_time_flag THEN net_sales END) AS revenue_impacted
"""

LOGISTICS_CARD = STAR_CTES + f"""
SELECT on_time_rate, avg_late_delay, late_orders, revenue_impacted, on_time_orders
FROM (SELECT {_LOGISTICS} FROM fact_sales)
"""

ON_TIME_VS_TARGET = STAR_CTES + f"SELECT on_time_rate, CAST(0.95 AS DOUBLE) AS target FROM (SELECT {_LOGISTICS} FROM fact_sales)"

DELAY_BY_MONTH = STAR_CTES + f"""
SELECT year_month, on_time_orders, late_orders, avg_late_delay, on_time_rate
FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, {_LOGISTICS} FROM fact_sales GROUP BY 1)
"""

DELAY_BY_SHIPPER = STAR_CTES + f"""
SELECT shipper_name, avg_late_delay, late_orders FROM (SELECT shipper_name, {_LOGISTICS} FROM fact_sales GROUP BY 1)
"""

REVENUE_BY_DELAY_DAYS = STAR_CTES + """
SELECT shipping_delay_days, sum(CASE WHEN NOT shipped_on_time_flag THEN net_sales END) AS revenue_impacted
FROM fact_sales WHERE shipping_delay_days IS NOT NULL GROUP BY 1
"""

SELLER_REVENUE_HISTORY = STAR_CTES + """
SELECT strftime(order_date, '%Y-%m') AS year_month, min(employee_last_name) AS employee_last_name,
       sum(net_sales) AS net_revenue
FROM fact_sales GROUP BY 1, lower(rtrim(employee_last_name))
"""

REVENUE_BY_SELLER = STAR_CTES + """
SELECT 'title' AS level, min(employee_title) AS employee_title, CAST(NULL AS VARCHAR) AS employee_last_name,
       sum(net_sales) AS net_revenue
FROM fact_sales GROUP BY lower(rtrim(employee_title))
UNION ALL
SELECT 'last_name', min(employee_title), min(employee_last_name), sum(net_sales)
FROM fact_sales GROUP BY lower(rtrim(employee_title)), lower(rtrim(employee_last_name))
"""

_TERRITORY_GROUPS = """, groups AS (
  SELECT 'territory' AS level, region_id, territory_id FROM territories
  UNION ALL SELECT DISTINCT 'region', region_id, CAST(NULL AS VARCHAR) FROM territories
  UNION ALL SELECT 'total', CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
), members AS (
  SELECT 'territory' AS level, t.region_id, t.territory_id, b.employee_id
  FROM bridge_employee_territory b JOIN territories t ON b.territory_id = t.territory_id
  UNION ALL
  SELECT 'region', t.region_id, NULL, b.employee_id
  FROM bridge_employee_territory b JOIN territories t ON b.territory_id = t.territory_id
  UNION ALL
  SELECT 'total', NULL, NULL, employee_id FROM bridge_employee_territory
)
"""


def _territory(measure: str, name: str) -> str:
    return STAR_CTES + _TERRITORY_GROUPS + f"""
SELECT g.level, g.region_id, g.territory_id,
       (SELECT {measure} FROM fact_sales f WHERE f.employee_id IN (
          SELECT m.employee_id FROM members m WHERE m.level = g.level
            AND m.region_id IS NOT DISTINCT FROM g.region_id
            AND m.territory_id IS NOT DISTINCT FROM g.territory_id)) AS {name}
FROM groups g
"""


REVENUE_BY_TERRITORY = _territory("sum(f.net_sales)", "net_revenue")
ORDERS_BY_TERRITORY = _territory("count(DISTINCT f.order_id)", "orders")

TERRITORY_PERFORMANCE = STAR_CTES + """
, shown AS (SELECT lower(rtrim(territory_description)) AS k, min(territory_description) AS d FROM territories GROUP BY 1)
SELECT s.d AS territory_description, sum(f.net_sales) AS net_revenue, count(DISTINCT f.order_id) AS orders
FROM shown s JOIN fact_sales f ON f.employee_id IN (
  SELECT b.employee_id FROM bridge_employee_territory b JOIN territories t ON b.territory_id = t.territory_id
  WHERE lower(rtrim(t.territory_description)) = s.k)
GROUP BY s.d
"""

TERRITORY_SLICED_SALES = STAR_CTES + """
SELECT sum(net_sales) AS net_revenue, count(DISTINCT order_id) AS orders,
       sum(net_sales) / nullif(count(DISTINCT order_id), 0) AS avg_order_value
FROM fact_sales WHERE employee_id IN (
  SELECT b.employee_id FROM bridge_employee_territory b JOIN dim_territory t ON b.territory_id = t.territory_id)
"""

CALENDAR_SLICED_SALES = STAR_CTES + """
SELECT strftime(order_date, '%Y-%m') AS year_month, sum(net_sales) AS net_revenue, count(DISTINCT order_id) AS orders
FROM fact_sales
WHERE year(order_date) = 2024
   OR (year(order_date) = 2023 AND quarter(order_date) = 4)
   OR (year(order_date) = 2023 AND quarter(order_date) = 3 AND monthname(order_date) = 'August')
GROUP BY 1
"""

DIMENSION_SLICED_SALES = STAR_CTES + """
SELECT sum(gross_sales) AS gross_revenue, sum(net_sales) AS net_revenue, count(DISTINCT order_id) AS orders,
       sum(net_sales) / nullif(count(DISTINCT order_id), 0) AS avg_order_value
FROM fact_sales
"""

FLAG_SLICED_LOGISTICS = STAR_CTES + f"""
SELECT on_time_orders, late_orders, on_time_rate, avg_late_delay, revenue_impacted
FROM (SELECT {_LOGISTICS} FROM fact_sales)
"""

DATE_SLICED_CUSTOMER_TRENDS = STAR_CTES + """, b AS (
  SELECT DISTINCT upper(rtrim(customer_id, ' ')) AS c, order_date AS d FROM sales_line WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), v AS (
  SELECT year_month, min(date) AS a, max(date) AS e FROM dim_calendar WHERE date BETWEEN DATE '2023-03-15' AND DATE '2024-10-10' GROUP BY 1
)
SELECT year_month,
  (SELECT count(DISTINCT x.c) FROM b x WHERE x.d >= v.a - INTERVAL 6 MONTH AND x.d < date_trunc('month', v.a)
     AND NOT EXISTS (SELECT 1 FROM b y WHERE y.c = x.c AND y.d BETWEEN v.a AND last_day(v.a))) AS lost_customers,
  (SELECT count(DISTINCT x.c) FROM b x WHERE x.d > v.e - INTERVAL 6 MONTH AND x.d <= v.e) AS active_customers
FROM v"""
