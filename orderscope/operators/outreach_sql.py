"""Independent SQL (DuckDB dialect) for the list of customers to call."""

from orderscope.operators.star_sql import STAR_CTES

AT_RISK_OUTREACH = STAR_CTES + """, r AS (
  SELECT upper(rtrim(customer_id, ' ')) AS customer_id, max(order_date) AS last_order, sum(net_sales) AS net_revenue
  FROM sales_line WHERE customer_id IS NOT NULL GROUP BY 1
), k AS (
  SELECT *, CAST((SELECT max(order_date) FROM sales_line) - last_order AS INTEGER) AS days_inactive FROM r
), c AS (
  SELECT upper(rtrim(customer_id, ' ')) AS id, company_name, contact_name, phone FROM customers
  QUALIFY row_number() OVER (PARTITION BY upper(rtrim(customer_id, ' ')) ORDER BY customer_id) = 1
)
SELECT k.customer_id, c.company_name, c.contact_name, c.phone, days_inactive, net_revenue,
       sum(net_revenue) OVER (ORDER BY net_revenue DESC) / nullif(sum(net_revenue) OVER (), 0) AS cumulative_share
FROM k LEFT JOIN c ON c.id = k.customer_id WHERE days_inactive > 90"""
