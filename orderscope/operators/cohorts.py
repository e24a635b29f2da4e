"""Customers followed from the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.dates import month_index, month_of_index, year_month
from orderscope.functions.keys import loose_key


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per cohort (customers by month of their first dated purchase) and month from then to the
    latest order: how many buy in that month, their share, and revenue per customer so far.

    Sales are summed per customer and month first; everything after that works on at most
    one row per customer and month, and the running sum on one row per cohort and month.
    """
    bought = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()) \
        .groupBy(loose_key("customer_id").alias("customer"), month_index("order_date").alias("m")).agg(F.sum("net_sales").alias("net_sales"))
    first = F.min("m").over(Window.partitionBy("customer"))
    months = bought.withColumn("cohort", first).groupBy("cohort", "m").agg(F.count("*").alias("active_customers"), F.sum("net_sales").alias("net_sales"))
    latest = orders.agg(month_index(F.max("order_date"))).scalar()
    grid = months.where("m = cohort").select("cohort", F.col("active_customers").alias("cohort_customers"), F.explode(F.sequence("cohort", latest)).alias("m"))
    so_far = F.sum("net_sales").over(Window.partitionBy("cohort").orderBy("m"))
    return grid.join(months, ["cohort", "m"], "left").na.fill(0, ["active_customers", "net_sales"]).select(
        year_month(month_of_index("cohort")).alias("cohort_month"), (F.col("m") - F.col("cohort")).cast("int").alias("months_since"), "cohort_customers",
        "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"), (so_far / F.col("cohort_customers")).alias("revenue_per_customer"))
