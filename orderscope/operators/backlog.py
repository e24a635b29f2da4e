"""Orders that should have left the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.keys import loose_key
from orderscope.operators.outreach import contacts
from orderscope.operators.star import order_lines_summary
from orderscope.sources.sales_store import HEADER_ORDER


def overdue_orders(orders: DataFrame, details: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders past their due date at the latest order date and not shipped, with whom to call
    and the revenue that waits (0 without lines).

    An order that was sent again with a ship date has left: of its headers only the current
    one counts, the same that ``SalesStore`` keeps.
    """
    latest = orders.agg(F.max("order_date")).scalar()
    current = orders.groupBy("order_id").agg(F.max(F.struct(*HEADER_ORDER)).alias("h")).select("order_id", "h.*")
    overdue = current.where("shipped_date is null").withColumn("days_overdue", F.datediff(latest, "required_date")).where("days_overdue > 0")
    return overdue.join(order_lines_summary(details).select("order_id", "net_sales"), "order_id", "left") \
        .withColumn("customer", loose_key("customer_id")).join(contacts(customers), "customer", "left").select(
            "order_id", "customer_id", "c.company_name", "c.phone", "required_date", "days_overdue", F.coalesce("net_sales", F.lit(0.0)).alias("net_revenue"))
