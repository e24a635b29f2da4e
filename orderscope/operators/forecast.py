"""Expected revenue of the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.dates import month_index, month_of_index, year_month

#: Months ahead, and months that a forecast learns from.
AHEAD, LEARNED = 3, 12


def _days(month: str) -> F.Column:
    return F.dayofmonth(F.last_day(month_of_index(month)))


def revenue_forecast(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue and its forecast per category for the last three whole months, to judge the
    forecast by, and for the three after them.

    The trend is a straight line through all categories' revenue per day in the twelve
    months before the forecast; a category gets its share of those months. Months differ in
    length, hence the days. Forecasts for past months learn only from what came before.
    """
    rows = lines.join(products.select("product_id", "category_name"), "product_id", "left").select("category_name", "order_date", "net_sales")
    monthly = rows.where("order_date is not null").groupBy("category_name", month_index("order_date").alias("m")).agg(F.sum("net_sales").alias("net_revenue"))
    latest = lines.agg(F.max("order_date").alias("d")).select(
        (month_index("d") - F.when(F.col("d") < F.last_day("d"), 1).otherwise(0)).alias("m")).scalar()
    known = monthly.withColumn("last", latest).where("m <= last")
    starts = known.withColumn("start", F.explode(F.array(F.col("last") - AHEAD, F.col("last")))) \
        .where((F.col("m") <= F.col("start")) & (F.col("m") > F.col("start") - LEARNED))
    totals = starts.groupBy("start", "m").agg(F.sum("net_revenue").alias("all")).withColumn("rate", F.col("all") / _days("m"))
    trend = totals.groupBy("start").agg(F.regr_slope("rate", "m").alias("slope"), F.avg("rate").alias("rate"), F.avg("m").alias("middle"), F.sum("all").alias("all"))
    shares = starts.groupBy("start", "category_name").agg(F.sum("net_revenue").alias("own"))
    grid = known.groupBy("category_name").agg(F.max("last").alias("last")) \
        .select("category_name", "last", F.explode(F.sequence(F.col("last") - AHEAD + 1, F.col("last") + AHEAD)).alias("m")) \
        .withColumn("start", F.when(F.col("m") > F.col("last"), F.col("last")).otherwise(F.col("last") - AHEAD))
    g, k, s = grid.alias("g"), known.alias("k"), shares.alias("s")
    rate = F.col("rate") + F.coalesce("slope", F.lit(0.0)) * (F.col("g.m") - F.col("middle"))
    expected = rate * _days("g.m") * F.try_divide("own", "all")
    revenue = F.when(F.col("g.m") <= F.col("g.last"), F.coalesce("k.net_revenue", F.lit(0.0)))
    return g.join(k, F.col("g.category_name").eqNullSafe(F.col("k.category_name")) & (F.col("g.m") == F.col("k.m")), "left") \
        .join(s, F.col("g.category_name").eqNullSafe(F.col("s.category_name")) & (F.col("g.start") == F.col("s.start")), "left") \
        .join(trend.alias("t"), F.col("g.start") == F.col("t.start"), "left") \
        .select("g.category_name", year_month(month_of_index("g.m")).alias("year_month"), revenue.alias("net_revenue"),
                F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast"))
