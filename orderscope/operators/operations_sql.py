"""Independent SQL (DuckDB dialect) for the jobs of sales and logistics teams, written as
the plain definitions: recursive teams, correlated counts and a cube over single lines."""

from orderscope.operators.star_sql import FACT_SALES, STAR_CTES

COHORT_RETENTION = STAR_CTES + """, b AS (
  SELECT lower(rtrim(customer_id, ' ')) AS c, date_trunc('month', order_date) AS m, net_sales FROM sales_line
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT c, min(m) AS cohort FROM b GROUP BY 1),
s AS (SELECT cohort, count(*) AS n FROM f GROUP BY 1),
g AS (SELECT cohort, n, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(order_date) FROM sales_line)))) AS k FROM s)
SELECT cohort_month, months_since, cohort_customers, active_customers, active_customers / cohort_customers AS retention_rate,
  revenue / cohort_customers AS revenue_per_customer
FROM (SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(k AS INTEGER) AS months_since, n AS cohort_customers,
  (SELECT count(DISTINCT c) FROM b JOIN f USING (c) WHERE f.cohort = g.cohort AND date_diff('month', f.cohort, m) = k) AS active_customers,
  (SELECT sum(net_sales) FROM b JOIN f USING (c) WHERE f.cohort = g.cohort AND date_diff('month', f.cohort, m) <= k) AS revenue
FROM g)"""

MANAGER_TEAM_REVENUE = STAR_CTES.replace("WITH", "WITH RECURSIVE", 1) + """, team AS (
  SELECT employee_id AS lead, employee_id AS member FROM employees
  UNION
  SELECT t.lead, e.employee_id FROM team t JOIN employees e ON e.reports_to = t.member
)
SELECT employee_id, first_name, last_name, (SELECT count(*) FROM team WHERE lead = e.employee_id) AS team_size,
  coalesce((SELECT sum(net_sales) FROM sales_line s WHERE s.employee_id = e.employee_id), 0) AS own_revenue,
  coalesce((SELECT sum(net_sales) FROM sales_line s JOIN team ON s.employee_id = member WHERE lead = e.employee_id), 0) AS team_revenue,
  (SELECT count(DISTINCT order_id) FROM sales_line s JOIN team ON s.employee_id = member WHERE lead = e.employee_id) AS team_orders
FROM employees e"""

OVERDUE_ORDERS = STAR_CTES + """, h AS (
  SELECT * FROM orders_clean QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipped_date DESC NULLS LAST,
    order_date DESC NULLS LAST, required_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), c AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY lower(rtrim(customer_id, ' ')) ORDER BY customer_id) = 1
)
SELECT h.order_id, h.customer_id, c.company_name, c.phone, required_date,
  CAST((SELECT max(order_date) FROM orders_clean) - required_date AS INTEGER) AS days_overdue,
  coalesce((SELECT sum(unit_price * quantity * (1 - discount)) FROM order_details_clean d WHERE d.order_id = h.order_id), 0) AS net_revenue
FROM h LEFT JOIN c ON lower(rtrim(c.customer_id, ' ')) = lower(rtrim(h.customer_id, ' '))
WHERE shipped_date IS NULL AND required_date < (SELECT max(order_date) FROM orders_clean)"""

#: Texts that differ in case or trailing spaces are shown in their smallest spelling.
SALES_CUBE = STAR_CTES + """, c AS (
  SELECT lower(rtrim(customer_id, ' ')) AS k, country FROM customers
  QUALIFY row_number() OVER (PARTITION BY lower(rtrim(customer_id, ' ')) ORDER BY customer_id) = 1
), r AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, min(country) OVER (PARTITION BY lower(rtrim(country, ' '))) AS country,
    min(category_name) OVER (PARTITION BY lower(rtrim(category_name, ' '))) AS category_name,
    min(employee_title) OVER (PARTITION BY lower(rtrim(employee_title, ' '))) AS employee_title,
    order_id, lower(rtrim(f.customer_id, ' ')) AS customer, gross_sales, net_sales
  FROM fact_sales f LEFT JOIN c ON c.k = lower(rtrim(f.customer_id, ' '))
  LEFT JOIN products p ON p.product_id = f.product_id LEFT JOIN categories USING (category_id)
)
SELECT concat_ws(',', CASE WHEN grouping(year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
    CASE WHEN grouping(category_name) = 0 THEN 'category_name' END, CASE WHEN grouping(employee_title) = 0 THEN 'employee_title' END) AS grouped_by,
  year_month, country, category_name, employee_title, sum(gross_sales) AS gross_revenue, sum(net_sales) AS net_revenue,
  count(DISTINCT order_id) AS orders, sum(net_sales) / count(DISTINCT order_id) AS avg_order_value, count(DISTINCT customer) AS customers
FROM r GROUP BY CUBE (year_month, country, category_name, employee_title)"""

CUSTOMER_CARD_BY_SLICE = STAR_CTES + """, b AS (
  SELECT lower(rtrim(customer_id, ' ')) AS c, order_date AS d, date_trunc('month', order_date) AS m
  FROM sales_line JOIN products USING (product_id) JOIN categories USING (category_id)
  WHERE lower(rtrim(category_name, ' ')) IN ('hot drinks', 'cold drinks')
), a AS (
  SELECT max(order_date) AS latest, (SELECT date_trunc('month', max(d)) FROM b WHERE d BETWEEN '2024-07-01' AND '2024-09-30') AS r FROM sales_line
), k AS (SELECT c, min(d) AS f, max(d) AS l, bool_or(d BETWEEN '2024-07-01' AND '2024-09-30') AS s FROM b WHERE c IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT c FROM b, a WHERE c IS NOT NULL AND m = r - INTERVAL 1 MONTH)
SELECT count(*) FILTER (l > latest - INTERVAL 6 MONTH) AS active_customers,
  count(*) FILTER (f >= date_trunc('month', latest - INTERVAL 12 MONTH)) AS new_customers,
  count(*) FILTER (s AND latest - l > 90 AND latest - l <= 180) AS at_risk_customers,
  coalesce((SELECT count(DISTINCT c) FROM b, a WHERE m = r AND c IN (FROM p)) / nullif((SELECT count(*) FROM p), 0), 0) AS retention_rate
FROM k, a"""

REVENUE_BY_TERRITORY_DESCRIPTION = STAR_CTES + """, t AS (
  SELECT DISTINCT lower(rtrim(territory_description, ' ')) AS k, employee_id,
    min(territory_description) OVER (PARTITION BY lower(rtrim(territory_description, ' '))) AS territory_description
  FROM territories JOIN sales_regions USING (region_id) JOIN employee_territories USING (territory_id)
  WHERE lower(rtrim(region_description, ' ')) IN ('coastal', 'lakes')
)
SELECT territory_description, sum(net_sales) AS net_revenue FROM t JOIN sales_line USING (employee_id) GROUP BY ALL"""

DATE_SLICED_FACT = f"SELECT * FROM ({FACT_SALES}) WHERE order_date BETWEEN '2024-07-01' AND '2024-09-30'"
