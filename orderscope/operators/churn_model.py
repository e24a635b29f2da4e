"""The chance that a customer stops buying, learned from earlier customers.

The last ``WINDOW`` days of data are kept apart to judge the model. Everything is learned
at earlier dates, each with the purchases up to it as what is known and the following
window as what happened, all before the days that are kept apart. A customer's purchase
days, at most one entry per day however much it buys, answer all dates in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.keys import loose_key
from orderscope.sources.interim import stored

#: Days without a purchase that count as having left.
WINDOW = 90
#: Customers are judged when their last purchase is less than this many days old.
RECENT = 180
#: Dates to learn from, and the days between them.
DATES, STEP = 10, 30
FEATURES = ("away", "away_to_usual_gap", "recent_days", "half_year_days", "year_days", "all_days", "known_for", "last_gap")


def purchase_days(orders: DataFrame) -> DataFrame:
    """Per customer, the sorted distinct ``days`` with a purchase, counted from 1970-01-01."""
    rows = orders.select(loose_key("customer_id").alias("customer"), F.unix_date("order_date").alias("day"))
    return rows.where("customer is not null and day is not null").distinct().groupBy("customer").agg(F.array_sort(F.collect_list("day")).alias("days"))


def customers_at(days: DataFrame, dates: list[int], window: int = WINDOW) -> DataFrame:
    """``FEATURES`` and ``left`` (1 if nothing is bought in the ``window`` days after) of every
    recent customer at each date, from purchases up to that date only."""
    known = days.withColumn("date", F.explode(F.array(*map(F.lit, dates)))) \
        .withColumns({"past": F.filter("days", lambda d: d <= F.col("date")),
                      "left": (~F.exists("days", lambda d: (d > F.col("date")) & (d <= F.col("date") + window))).cast("double")}) \
        .withColumn("n", F.size("past")).where("n > 0") \
        .withColumns({"first": F.element_at("past", 1), "last": F.element_at("past", -1)}).where(F.col("date") - F.col("last") < RECENT)
    away = F.col("date") - F.col("last")

    def bought(within: int):
        return F.log1p(F.size(F.filter("past", lambda d: d > F.col("date") - within)))

    # One more than seen and a window as the prior: a single purchase says little about the usual gap.
    usual_gap = (F.col("last") - F.col("first") + window) / F.col("n")
    return known.select(
        "customer", "date", "left", F.log1p(away).alias("away"), F.log1p(away / usual_gap).alias("away_to_usual_gap"),
        bought(30).alias("recent_days"), bought(180).alias("half_year_days"), bought(365).alias("year_days"), F.log1p("n").alias("all_days"),
        F.log1p(F.col("date") - F.col("first")).alias("known_for"),
        F.log1p(F.col("last") - F.coalesce(F.try_element_at("past", F.lit(-2)), F.col("last") - window)).alias("last_gap"))


def churn_risk(orders: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per customer who bought in the ``RECENT`` days up to the cutoff, ``window`` days before the
    latest order: ``customer_id`` in capitals and ``churn_probability``, the chance that it
    buys nothing in those last days. If all known customers stayed, or all left, everyone has
    their share; with none to learn from, a half."""
    latest = orders.agg(F.max(F.unix_date("order_date"))).first()[0]
    if latest is None:
        return orders.select(F.col("customer_id"), F.lit(0.5).alias("churn_probability")).limit(0)
    cutoff = latest - window
    days = stored(purchase_days(orders))
    # Purchases after the cutoff are dropped before anything is learned.
    known = days.withColumn("days", F.filter("days", lambda d: d <= cutoff))
    seen = stored(customers_at(known, [cutoff - window - STEP * i for i in range(DATES)], window))
    now = customers_at(known, [cutoff], window)
    share = seen.agg(F.avg("left")).first()[0]
    name = F.upper("customer").alias("customer_id")
    if share in (None, 0.0, 1.0):
        return now.select(name, F.lit(0.5 if share is None else share).alias("churn_probability"))
    learner = LogisticRegression(labelCol="left", regParam=1e-3, maxIter=50)
    model = Pipeline(stages=[VectorAssembler(inputCols=[*FEATURES], outputCol="features"), learner]).fit(seen)
    return model.transform(now).select(name, vector_to_array("probability")[1].alias("churn_probability"))
