"""Sales by management line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.operators.credit import credited
from orderscope.sources.interim import stored


def teams(employees: DataFrame) -> DataFrame:
    """``lead`` and ``employee_id``: everyone with each member of their team, themselves included.

    Chains double in length with every turn, so a line of n managers takes about log2(n)
    turns. People who report to each other in a loop share one team.
    """
    staff = employees.select("employee_id").distinct()
    direct = employees.select(F.col("reports_to").alias("lead"), "employee_id").join(staff.withColumnRenamed("employee_id", "lead"), "lead", "left_semi")
    reach = stored(staff.select(F.col("employee_id").alias("lead"), "employee_id").union(direct.select("lead", "employee_id")).distinct())
    pairs, known = reach.count(), 0
    while pairs > known:
        further = reach.select(F.col("lead").alias("employee_id"), F.col("employee_id").alias("member"))
        reach = stored(reach.join(further, "employee_id").select("lead", F.col("member").alias("employee_id")).distinct())
        pairs, known = reach.count(), pairs
    return reach


def manager_team_revenue(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee, ``own_revenue`` and the size, revenue and distinct orders of their team: all
    who report to them, directly or through others, and themselves. 0 without sales."""
    staff = employees.select(F.col("employee_id").try_cast("bigint").alias("employee_id"), "first_name", "last_name",
                             F.col("reports_to").try_cast("bigint").alias("reports_to"))
    members = teams(staff)
    sizes = members.groupBy("lead").agg(F.count("*").alias("team_size"))
    groups = members.withColumn("own", F.lit(False)).union(staff.select("employee_id", "employee_id", F.lit(True)).distinct())
    sales = credited(orders, groups, ["lead", "own"]).groupBy("lead").agg(
        F.sum(F.when(F.col("own"), F.col("net_revenue"))).alias("own_revenue"),
        F.sum(F.when(~F.col("own"), F.col("net_revenue"))).alias("team_revenue"),
        F.sum(F.when(~F.col("own"), F.col("orders"))).alias("team_orders"))
    return staff.join(sizes.join(sales, "lead", "left").withColumnRenamed("lead", "employee_id"), "employee_id", "left").select(
        "employee_id", "first_name", "last_name", "team_size", F.coalesce("own_revenue", F.lit(0.0)).alias("own_revenue"),
        F.coalesce("team_revenue", F.lit(0.0)).alias("team_revenue"), F.coalesce("team_orders", F.lit(0)).cast("long").alias("team_orders"))
