"""Customers to call: those who stopped buying, the most valuable ones first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.keys import loose_key
from orderscope.operators.lifecycle import AT_RISK_MIN_DAYS
from orderscope.operators.ordering import with_running_total
from orderscope.sources.interim import stored


def contacts(customers: DataFrame) -> DataFrame:
    """``customer``, an id to compare by, and ``c``, that customer's contact details. Of several
    rows with one id, the one with the smallest id by code point counts."""
    return customers.select(loose_key("customer_id").alias("customer"), F.struct("customer_id", "company_name", "contact_name", "phone").alias("c")) \
        .groupBy("customer").agg(F.min_by("c", "c.customer_id").alias("c"))


def at_risk_outreach(orders: DataFrame, customers: DataFrame, min_days: int = AT_RISK_MIN_DAYS) -> DataFrame:
    """Customers without a purchase for more than ``min_days`` days at the latest order date, with
    contact details, ``days_inactive``, ``net_revenue`` and ``cumulative_share``: the part of
    these customers' revenue that comes from those with at least this customer's revenue.

    Equal revenues share one value. The share is null when there is no revenue at all.
    Running totals go over distinct revenues in ranges, so no task sorts them all.
    """
    latest = orders.agg(F.max("order_date")).scalar()
    per_customer = orders.select(loose_key("customer_id").alias("customer"), "order_date", "net_sales").where("customer is not null") \
        .groupBy("customer").agg(F.max("order_date").alias("last_order"), F.sum("net_sales").alias("net_revenue"))
    at_risk = stored(per_customer.withColumn("days_inactive", F.datediff(latest, "last_order")).where(F.col("days_inactive") > min_days))
    revenues = at_risk.groupBy("net_revenue").agg(F.sum("net_revenue").alias("together"))
    shares = with_running_total(revenues, "together", F.desc("net_revenue"), into="so_far")
    total = at_risk.agg(F.sum("net_revenue")).scalar()
    return at_risk.join(shares, "net_revenue").join(contacts(customers), "customer", "left").select(
        F.upper("customer").alias("customer_id"), "c.company_name", "c.contact_name", "c.phone", "days_inactive", "net_revenue",
        F.try_divide("so_far", total).alias("cumulative_share"))
