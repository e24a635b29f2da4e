"""Jobs that sales and data teams run beside the dashboard: customers to call and how
likely they are to leave, products that sell together, and lines that were rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.operators import backlog, baskets, churn_model, cohorts, cube, forecast, outreach, rejects, teams
from orderscope.operators.star import Star
from orderscope.plans import load_star
from orderscope.plans.dashboard import DEFAULT_DATE_RANGE
from orderscope.sources.layers import Layer
from orderscope.sources.tables import read_sources

QUARANTINE, MARTS = "quarantine", "marts"


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each recent customer buys nothing in the last 90 days of the data."""
    return churn_model.churn_risk(load_star(spark, source_dir).orders)


def at_risk_outreach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers inactive for over 90 days, with contacts and their share of the revenue at risk."""
    star = load_star(spark, source_dir)
    return outreach.at_risk_outreach(star.orders, star["customers"])


def product_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products bought in one order, and how much more often than by chance."""
    star = load_star(spark, source_dir)
    return baskets.product_bundles(star.orders_clean, star.order_details_clean)


def rejected_order_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stores the order lines that never reach the sales lines, with their reasons, and the
    headers without an order id as quarantine tables; returns the lines."""
    source = read_sources(spark, source_dir, ["order_headers", "order_details"])
    orders = load_star(spark, source_dir).orders_clean
    layer = Layer.at(spark, QUARANTINE, root).create()
    stored = layer.write_all({
        "rejected_order_lines": rejects.rejected_order_lines(source["order_details"], orders),
        "headers_without_id": rejects.headers_without_id(source["order_headers"]),
    })
    return stored["rejected_order_lines"]


def sales_cube(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stores sales totals for every combination of month, country, category and job title, so
    that drill-downs and cross-filters need no order lines; returns the stored table."""
    return Layer.at(spark, MARTS, root).create().write(cube.sales_cube(load_star(spark, source_dir)), "sales_cube")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first month still buy later, and what they brought in."""
    return cohorts.cohort_retention(load_star(spark, source_dir).orders)


def manager_team_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's own sales and those of everyone below them."""
    star = load_star(spark, source_dir)
    return teams.manager_team_revenue(star.orders, star["employees"])


def overdue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders past their due date that have not shipped, with whom to call."""
    star = load_star(spark, source_dir)
    return backlog.overdue_orders(star.orders_clean, star.order_details_clean, star["customers"])


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category expected in the next three months, and how the last three were met."""
    star = load_star(spark, source_dir)
    return forecast.revenue_forecast(star.sales_line, star.dim_product)


def publish_sales_by_month(star: Star, layer: Layer) -> DataFrame:
    """Stores the sales fact with a folder per ``order_month``, the month's first day, and returns
    it. Rows are gathered by month before writing; large months are split over several files."""
    fact = star.lines.withColumn("order_month", F.trunc("order_date", "month")).hint("rebalance", "order_month")
    return layer.create().write(fact, "sales_by_month", partition_by=["order_month"])


def sales_between(sales_by_month: DataFrame, lo: str, hi: str) -> DataFrame:
    """Sales lines ordered from ``lo`` to ``hi``, reading only the months of these dates."""
    first, last = (F.lit(d).cast("date") for d in (lo, hi))
    months = F.col("order_month").between(F.trunc(first, "month"), last)
    return sales_by_month.where(months & F.col("order_date").between(first, last)).drop("order_month")


def date_sliced_fact(spark: SparkSession, source_dir: str, lo: str = DEFAULT_DATE_RANGE[0], hi: str = DEFAULT_DATE_RANGE[1], root: str | None = None) -> DataFrame:
    """Publishes the sales fact by month and returns its lines between two dates."""
    return sales_between(publish_sales_by_month(load_star(spark, source_dir), Layer.at(spark, MARTS, root)), lo, hi)
