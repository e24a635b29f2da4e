"""Cleaned layer: typed order headers and lines, and the joined sales line.

Inputs may be typed source tables or raw text tables; every column is brought
to its declared type with ``try_cast`` / strict date parsing, so malformed
values become nulls for the quality rules to see instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.amounts import line_amounts, shipping_status
from orderscope.functions.dates import parse_date

ORDER_TEXT_COLUMNS = (
    "ship_name",
    "ship_address",
    "ship_city",
    "ship_region",
    "ship_postal_code",
    "ship_country",
)


def _typed(name: str, dtype: str):
    return F.col(name).try_cast(dtype).alias(name)


def orders_clean(order_headers: DataFrame) -> DataFrame:
    """Typed order headers. Drops only rows without an order id; repeated rows
    and repeated ids stay. Dates not written as a real yyyy-MM-dd become null."""
    return order_headers.select(
        _typed("order_id", "bigint"),
        F.col("customer_id").cast("string").alias("customer_id"),
        _typed("employee_id", "bigint"),
        parse_date("order_date").alias("order_date"),
        parse_date("required_date").alias("required_date"),
        parse_date("shipped_date").alias("shipped_date"),
        _typed("ship_via", "bigint"),
        _typed("freight", "double"),
        *[F.col(c).cast("string").alias(c) for c in ORDER_TEXT_COLUMNS],
    ).where(F.col("order_id").isNotNull())


def order_details_clean(order_details: DataFrame) -> DataFrame:
    """Order lines passing the quality rules: both keys present, quantity > 0,
    unit_price >= 0 and 0 <= discount <= 1 (a null in any of them drops the
    line). Nothing is de-duplicated and no key is checked against other tables."""
    typed = order_details.select(
        _typed("order_id", "bigint"),
        _typed("product_id", "bigint"),
        _typed("unit_price", "double"),
        _typed("quantity", "bigint"),
        _typed("discount", "double"),
    )
    return typed.where(
        F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") >= 0)
        & F.col("discount").between(0, 1)
    )


HEADER_COLUMNS = (
    "customer_id",
    "employee_id",
    "ship_via",
    "order_date",
    "required_date",
    "shipped_date",
    "ship_country",
    "ship_region",
    "ship_city",
)


def sales_line(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Each cleaned line joined to every cleaned header row of its order, with
    amounts and shipping status. Orphan lines and empty orders disappear; a
    header present twice doubles its lines."""
    header = orders.select("order_id", *HEADER_COLUMNS)
    amounts = line_amounts()
    status = shipping_status()
    return details.join(header, "order_id", "inner").select(
        "order_id",
        "product_id",
        *HEADER_COLUMNS,
        "unit_price",
        "quantity",
        "discount",
        *[c.alias(n) for n, c in amounts.items()],
        *[c.alias(n) for n, c in status.items()],
    )


def fact_sales_lenient(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Sales fact rebuilt straight from raw lines and headers with no quality
    rules, as the report's fallback does: every line stays (once per matching
    header, or once with null header columns), out-of-range values are used as
    they are, a missing delay counts as 0 and so as on time."""
    lines = order_details.select(
        _typed("order_id", "bigint"),
        _typed("product_id", "bigint"),
        _typed("unit_price", "double"),
        _typed("quantity", "bigint"),
        _typed("discount", "double"),
    )
    headers = order_headers.select(
        _typed("order_id", "bigint"),
        F.col("customer_id").cast("string").alias("customer_id"),
        _typed("employee_id", "bigint"),
        parse_date("order_date").alias("order_date"),
        parse_date("required_date").alias("required_date"),
        parse_date("shipped_date").alias("shipped_date"),
    ).where(F.col("order_id").isNotNull())
    gross = F.col("unit_price") * F.col("quantity")
    net = gross * (F.lit(1.0) - F.col("discount"))
    delay = F.coalesce(F.datediff("shipped_date", "required_date"), F.lit(0))
    return (
        lines.join(headers, "order_id", "left")
        .select(
            "order_id",
            "product_id",
            "unit_price",
            "quantity",
            "discount",
            "customer_id",
            "employee_id",
            "order_date",
            "required_date",
            "shipped_date",
            gross.alias("gross_sales"),
            net.alias("net_sales"),
        )
        .withColumn("discount_value", F.col("gross_sales") - F.col("net_sales"))
        .withColumn("shipping_delay_days", delay.cast("int"))
        .withColumn("shipped_on_time_flag", (F.col("shipping_delay_days") <= 0).cast("int"))
    )
