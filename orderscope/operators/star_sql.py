"""Independent SQL (DuckDB dialect) for the cleaned layer and the star schema.

Written from the table definitions, independently of the DataFrame code, and
used by the tests to check it. Each constant is a complete query over the
source tables registered as views under their own names. ``STAR_CTES`` is the
shared ``WITH`` prefix the other independent queries build on.
"""

from __future__ import annotations


def _iso_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


STAR_CTES = f"""
WITH orders_clean AS (
  SELECT CAST(order_id AS BIGINT) AS order_id, customer_id, CAST(employee_id AS BIGINT) AS employee_id,
         {_iso_date('order_date')} AS order_date,
         {_iso_date('required_date')} AS required_date,
         {_iso_date('shipped_date')} AS shipped_date,
         CAST(ship_via AS BIGINT) AS ship_via, CAST(freight AS DOUBLE) AS freight,
         ship_name, ship_address, ship_city, ship_region, ship_postal_code, ship_country
  FROM order_headers WHERE order_id IS NOT NULL
),
order_details_clean AS (
  SELECT CAST(order_id AS BIGINT) AS order_id, CAST(product_id AS BIGINT) AS product_id,
         CAST(unit_price AS DOUBLE) AS unit_price, CAST(quantity AS BIGINT) AS quantity,
         CAST(discount AS DOUBLE) AS discount
  FROM order_details
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
    AND discount >= 0 AND discount <= 1
),
sales_line AS (
  SELECT d.order_id, d.product_id, o.customer_id, o.employee_id, o.ship_via, o.order_date,
         o.required_date, o.shipped_date, o.ship_country, o.ship_region, o.ship_city,
         d.unit_price, d.quantity, d.discount,
         d.unit_price * d.quantity AS gross_sales,
         d.unit_price * d.quantity * d.discount AS discount_value,
         d.unit_price * d.quantity * (1.0 - d.discount) AS net_sales,
         CASE WHEN o.shipped_date IS NULL THEN NULL
              WHEN o.shipped_date <= o.required_date THEN TRUE ELSE FALSE END AS shipped_on_time_flag,
         CAST(o.shipped_date - o.required_date AS INTEGER) AS shipping_delay_days
  FROM order_details_clean d JOIN orders_clean o ON d.order_id = o.order_id
),
fact_sales AS (
  SELECT s.order_id, s.product_id, s.customer_id, s.employee_id, s.ship_via AS shipper_id, s.order_date,
         CAST(year(s.order_date) * 10000 + month(s.order_date) * 100 + day(s.order_date) AS INTEGER)
           AS order_date_key,
         s.required_date, s.shipped_date, s.ship_country, s.ship_region, s.ship_city,
         s.unit_price, s.quantity, s.discount, s.gross_sales, s.discount_value, s.net_sales,
         s.shipped_on_time_flag, s.shipping_delay_days,
         e.first_name AS employee_first_name, e.last_name AS employee_last_name, e.title AS employee_title,
         sh.company_name AS shipper_name, sh.phone AS shipper_phone
  FROM sales_line s
  LEFT JOIN employees e ON s.employee_id = e.employee_id
  LEFT JOIN shippers sh ON s.ship_via = sh.shipper_id
),
dim_product AS (
  SELECT p.category_id, p.product_id, p.product_name, p.supplier_id, p.quantity_per_unit,
         p.unit_price AS list_price, p.units_in_stock, p.units_on_order, p.reorder_level, p.discontinued,
         c.category_name, c.description AS category_description
  FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
),
dim_customer AS (
  SELECT customer_id, company_name, contact_name, contact_title, city, region, country FROM customers
),
dim_employee AS (
  SELECT employee_id, first_name, last_name, title, city, region, country FROM employees
),
dim_territory AS (
  SELECT t.region_id, t.territory_id, t.territory_description, r.region_description
  FROM territories t LEFT JOIN sales_regions r ON t.region_id = r.region_id
),
dim_calendar AS (
  SELECT CAST(d AS DATE) AS date,
         CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayofweek(d) BETWEEN 1 AND 5 AS is_weekday,
         strftime(d, '%Y-%m') AS year_month, strftime(d, '%Y%m') AS year_month_numeric
  FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d
        FROM orders_clean HAVING min(order_date) IS NOT NULL)
),
bridge_employee_territory AS (
  SELECT employee_id, territory_id FROM employee_territories
)
"""

ORDERS_CLEAN = STAR_CTES + "SELECT * FROM orders_clean"
ORDER_DETAILS_CLEAN = STAR_CTES + "SELECT * FROM order_details_clean"
SALES_LINE = STAR_CTES + "SELECT * FROM sales_line"
FACT_SALES = STAR_CTES + "SELECT * FROM fact_sales"
DIM_PRODUCT = STAR_CTES + "SELECT * FROM dim_product"
DIM_CUSTOMER = STAR_CTES + "SELECT * FROM dim_customer"
DIM_EMPLOYEE = STAR_CTES + "SELECT * FROM dim_employee"
DIM_TERRITORY = STAR_CTES + "SELECT * FROM dim_territory"
DIM_CALENDAR = STAR_CTES + "SELECT * FROM dim_calendar"
BRIDGE_EMPLOYEE_TERRITORY = STAR_CTES + "SELECT * FROM bridge_employee_territory"

FACT_SALES_LENIENT = f"""
WITH h AS (
  SELECT order_id, customer_id, employee_id,
         {_iso_date('order_date')} AS order_date,
         {_iso_date('required_date')} AS required_date,
         {_iso_date('shipped_date')} AS shipped_date
  FROM order_headers WHERE order_id IS NOT NULL
), j AS (
  SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount,
         h.customer_id, h.employee_id, h.order_date, h.required_date, h.shipped_date,
         d.unit_price * d.quantity AS gross_sales,
         d.unit_price * d.quantity * (1.0 - d.discount) AS net_sales,
         CAST(coalesce(h.shipped_date - h.required_date, 0) AS INTEGER) AS shipping_delay_days
  FROM order_details d LEFT JOIN h ON d.order_id = h.order_id
)
SELECT order_id, product_id, unit_price, quantity, discount, customer_id, employee_id, order_date,
       required_date, shipped_date, gross_sales, net_sales, gross_sales - net_sales AS discount_value,
       shipping_delay_days, CAST(shipping_delay_days <= 0 AS INTEGER) AS shipped_on_time_flag
FROM j
"""

# Row counts of the eleven source tables, as the raw landing reports them.
RAW_INGEST_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in (
        "categories",
        "products",
        "suppliers",
        "employees",
        "sales_regions",
        "territories",
        "employee_territories",
        "shippers",
        "customers",
        "order_headers",
        "order_details",
    )
)

# Row counts of every stored table after a refresh, by layer.
LAYER_ROW_COUNTS = STAR_CTES + "\nUNION ALL\n".join(
    [f"SELECT 'raw' AS layer, '{t}' AS table_name, count(*) AS rows FROM {t}" for t in (
        "categories", "products", "suppliers", "employees", "sales_regions", "territories",
        "employee_territories", "shippers", "customers", "order_headers", "order_details")]
    + [f"SELECT 'cleaned', '{t}', count(*) FROM {t}" for t in ("orders_clean", "order_details_clean", "sales_line")]
    + [f"SELECT 'star', '{t}', count(*) FROM {t}" for t in (
        "dim_product", "dim_customer", "dim_employee", "dim_territory", "dim_calendar",
        "bridge_employee_territory", "fact_sales")]
)
