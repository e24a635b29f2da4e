"""A hand-made order system small enough to check by eye. Every row here is
made up for the tests; the rows are chosen so that the dashboard's and the
report's definitions of the same figure disagree. The latest order date is
2024-06-15."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER_COLUMNS = (
    "order_id customer_id employee_id order_date required_date shipped_date ship_via freight ship_name "
    "ship_address ship_city ship_region ship_postal_code ship_country"
).split()

# order_id, customer_id, employee_id, order_date, required_date, shipped_date, ship_via
ORDERS = [
    ("1", "A", "1", "2023-05-10", "2023-06-07", "2023-05-20", "1"),  # early
    ("2", "B", "2", "2023-10-31", "2023-11-28", "2023-11-28", "2"),  # shipped on the due date
    ("3", "C", "1", "2023-12-18", "2024-01-15", "2024-01-25", "1"),  # late, 180 days inactive
    ("4", "D", "2", "2024-03-17", "2024-04-14", None, "3"),  # unshipped, 90 days inactive
    ("5", "A", "1", "2024-05-05", "2024-06-02", "2024-06-04", "1"),  # late with two lines
    ("6", "E", "3", "2024-05-20", None, "2024-05-25", "9"),  # no due date, unknown shipper
    ("7", "A", "2", "2024-06-15", "2024-07-13", "2024-06-20", "2"),  # retained
    (None, "F", "1", "2024-06-01", "2024-06-29", None, "1"),  # dropped: no order id
]

# order_id, product_id, unit_price, quantity, discount
LINES = [
    ("1", "1", "10", "10", "0"),
    ("2", "2", "20", "5", "0.1"),
    ("3", "1", "10", "2", "0"),
    ("4", "2", "20", "1", "1"),  # a full discount is valid
    ("5", "1", "10", "3", "0"),
    ("5", "2", "20", "2", "0.25"),
    ("6", "1", "10", "4", "0"),
    ("7", "2", "0", "1", "0"),  # a zero price is valid
    ("7", "1", "10", "0", "0"),  # dropped: quantity 0
    ("7", "1", "-1", "1", "0"),  # dropped: negative price
    ("7", "1", "10", "1", "1.5"),  # dropped: discount above 1
    ("7", "1", "10", "1", None),  # dropped: no discount
    ("7", "1", "10", "x", "0"),  # dropped: quantity is not a number
    ("7", None, "10", "1", "0"),  # dropped: no product
    ("99", "1", "10", "1", "0"),  # survives cleaning, has no order
]


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    headers = spark.createDataFrame(
        [row + (None,) * 7 for row in ORDERS], ", ".join(f"{c} string" for c in HEADER_COLUMNS)
    )
    details = spark.createDataFrame(
        LINES, "order_id string, product_id string, unit_price string, quantity string, discount string"
    )
    employees = spark.createDataFrame(
        [(1, "Ana", "Lima", "Sales Representative"), (2, "Rui", "Costa", "Sales Manager"), (3, None, "Lima", "Sales Representative")],
        "employee_id long, first_name string, last_name string, title string",
    )
    for c in ("city", "region", "country"):
        employees = employees.withColumn(c, F.lit(None).cast("string"))
    shippers = spark.createDataFrame([(1, "Ship One", "1"), (2, "Ship Two", "2"), (3, "Ship Three", "3")], "shipper_id long, company_name string, phone string")
    territories = spark.createDataFrame(
        [("001", "Port", 1), ("002", "Port", 1), ("003", "Hill", 2)], "territory_id string, territory_description string, region_id long"
    )
    regions = spark.createDataFrame([(1, "North"), (2, "South")], "region_id long, region_description string")
    bridge = spark.createDataFrame([(1, "001"), (1, "002"), (1, "003"), (2, "003")], "employee_id long, territory_id string")
    return {
        "order_headers": headers,
        "order_details": details,
        "employees": employees,
        "shippers": shippers,
        "territories": territories,
        "sales_regions": regions,
        "employee_territories": bridge,
    }
