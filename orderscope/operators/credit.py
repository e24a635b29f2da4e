"""Sales credited to groups of employees, such as territories and teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def credited(orders: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``groups`` (distinct ``keys`` and ``employee_id``) that has sales: ``net_revenue``,
    the sum over its employees, and ``orders``, distinct order ids.

    Orders are first counted per set of employees they are booked under, nearly always one.
    Groups then add up these few counts, each set once, so that no order is copied for every
    group that it counts for and an order with several employees still counts once.
    """
    booked = orders.where(F.col("employee_id").isNotNull()).groupBy("order_id", "employee_id").agg(F.sum("net_sales").alias("net_sales")) \
        .groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("employee_id", "net_sales"))).alias("booked"))
    sets = booked.select(F.col("booked.employee_id").alias("together"), F.inline("booked")) \
        .groupBy("together", "employee_id").agg(F.sum("net_sales").alias("net_revenue"), F.count("*").alias("orders"))
    return groups.join(sets, "employee_id") \
        .groupBy(*keys, "together").agg(F.sum("net_revenue").alias("net_revenue"), F.max("orders").alias("orders")) \
        .groupBy(*keys).agg(F.sum("net_revenue").alias("net_revenue"), F.sum("orders").alias("orders"))
