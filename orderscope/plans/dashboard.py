"""Dashboard visuals, measures and slicers as runnable queries over a folder of
source exports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.keys import loose_in
from orderscope.operators import lifecycle as lc
from orderscope.operators import measures as m
from orderscope.operators import slicing as sl
from orderscope.operators import territory as tr
from orderscope.operators.star import Star
from orderscope.plans import load_star
from orderscope.sources.interim import stored

# Slicer selections used when a caller gives none: the latest full year with a
# quarter and a month of the year before it; the third quarter of the last year.
DEFAULT_CALENDAR_NODES = ((2024,), (2023, 4), (2023, 3, "August"))
DEFAULT_DATE_RANGE = ("2024-07-01", "2024-09-30")
DEFAULT_SALES_REGIONS = ("Coastal", "Lakes")
# A selection that cuts its first and last month, for customers without a region or from one
# state, and two product categories.
DEFAULT_TREND_RANGE = ("2023-03-15", "2024-10-10")
DEFAULT_REGIONS, DEFAULT_CATEGORIES = (None, "SP"), ("Hot Drinks", "Cold Drinks")


def _facts(star: Star, slicer: sl.Slice | None, fact: str = "orders") -> DataFrame:
    """The fact a chart reads: the star's own, or its lines narrowed by the slicers."""
    return getattr(star, fact) if slicer is None else slicer.apply(star.lines, star)


def overview_card(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = load_star(spark, source_dir).orders
    return m.overview_card(orders, lc.as_of(orders), lc.ACTIVE_MONTHS)


def metric_by_period(spark: SparkSession, source_dir: str, metric: str = "net_revenue", slicer: sl.Slice | None = None) -> DataFrame:
    return m.metric_by_period(_facts(load_star(spark, source_dir), slicer), metric)


def metric_by_country(spark: SparkSession, source_dir: str, metric: str = "net_revenue", slicer: sl.Slice | None = None) -> DataFrame:
    star = load_star(spark, source_dir)
    return m.metric_by_country(_facts(star, slicer), star.dim_customer, metric)


def metric_by_category(spark: SparkSession, source_dir: str, metric: str = "net_revenue", slicer: sl.Slice | None = None) -> DataFrame:
    star = load_star(spark, source_dir)
    return m.metric_by_category(_facts(star, slicer, "lines"), star.dim_product, metric)


def aov_by_category(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    star = load_star(spark, source_dir)
    return m.aov_by_category(_facts(star, slicer, "lines"), star.dim_product)


def aov_by_period(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    return m.aov_by_period(_facts(load_star(spark, source_dir), slicer))


def product_mix(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    star = load_star(spark, source_dir)
    return m.product_mix(_facts(star, slicer, "lines"), star.dim_product)


def sales_metric_selector(
    spark: SparkSession, source_dir: str, metrics: Sequence[str] = ("net_revenue",)
) -> DataFrame:
    return m.sales_metric_selector(load_star(spark, source_dir).orders, metrics)


def territory_performance(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    star = load_star(spark, source_dir)
    return tr.territory_performance(_facts(star, slicer), star.dim_territory, star.bridge)


def revenue_by_territory(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    star = load_star(spark, source_dir)
    return tr.revenue_by_territory(_facts(star, slicer), star.dim_territory, star.bridge)


def orders_by_territory(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    star = load_star(spark, source_dir)
    return tr.orders_by_territory(_facts(star, slicer), star.dim_territory, star.bridge)


def on_time_vs_target(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    return m.on_time_vs_target(_facts(load_star(spark, source_dir), slicer))


def logistics_card(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    return m.logistics_card(_facts(load_star(spark, source_dir), slicer))


def delay_by_month(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    return m.delay_by_month(_facts(load_star(spark, source_dir), slicer))


def delay_by_shipper(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    return m.delay_by_shipper(_facts(load_star(spark, source_dir), slicer, "orders_attributed"))


def revenue_by_delay_days(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    return m.revenue_by_delay_days(_facts(load_star(spark, source_dir), slicer))


def seller_revenue_history(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    return m.seller_revenue_history(_facts(load_star(spark, source_dir), slicer, "orders_attributed"))


def revenue_by_seller(spark: SparkSession, source_dir: str, slicer: sl.Slice | None = None) -> DataFrame:
    return m.revenue_by_seller(_facts(load_star(spark, source_dir), slicer, "orders_attributed"))


def customer_card(spark: SparkSession, source_dir: str) -> DataFrame:
    return lc.customer_card(load_star(spark, source_dir).orders)


def customer_metric_selector(
    spark: SparkSession, source_dir: str, metrics: Sequence[str] = lc.CUSTOMER_METRICS
) -> DataFrame:
    return lc.customer_metric_selector(load_star(spark, source_dir).orders, metrics)


def churn_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return lc.churn_trend(star.orders, star.dim_calendar)


def active_customer_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return lc.active_customer_trend(star.orders, star.dim_calendar)


def approx_active_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return lc.approx_active_customers_by_month(star.orders, star.dim_calendar)


def prior_month_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return lc.prior_month_active_customers(star.orders, star.dim_calendar)


def retained_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return lc.retained_customers(star.orders, star.dim_calendar)


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return lc.new_customers_by_month(star.orders, star.dim_calendar)


def retention_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return lc.retention_rate(star.orders, star.dim_calendar)


def customers_by_inactivity_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return lc.customers_by_inactivity_band(load_star(spark, source_dir).orders)


def customers_by_order_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return lc.customers_by_order_band(load_star(spark, source_dir).orders)


def approx_inactivity_quantiles(
    spark: SparkSession, source_dir: str, probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9)
) -> DataFrame:
    from orderscope.operators.report import customer_recency

    return lc.approx_inactivity_quantiles(customer_recency(load_star(spark, source_dir).orders), probabilities)


def date_sliced_customer_card(
    spark: SparkSession, source_dir: str, lo: str = DEFAULT_DATE_RANGE[0], hi: str = DEFAULT_DATE_RANGE[1]
) -> DataFrame:
    return lc.date_sliced_customer_card(load_star(spark, source_dir).orders, lo, hi)


def customer_card_by_slice(
    spark: SparkSession, source_dir: str, categories: Iterable[str | None] = DEFAULT_CATEGORIES,
    lo: str = DEFAULT_DATE_RANGE[0], hi: str = DEFAULT_DATE_RANGE[1],
) -> DataFrame:
    """The customer card for buyers of some categories under an order-date slicer."""
    star = load_star(spark, source_dir)
    products = star.dim_product.where(loose_in(F.col("category_name"), categories)).select("product_id")
    chosen = star.order_details_clean.join(products, "product_id", "left_semi").select("order_id")
    return lc.date_sliced_customer_card(star.orders_clean.join(chosen, "order_id", "left_semi"), lo, hi, lc.as_of(star.orders))


def revenue_by_territory_description(spark: SparkSession, source_dir: str, regions: Iterable[str | None] = DEFAULT_SALES_REGIONS) -> DataFrame:
    """Revenue per territory name in some sales regions."""
    star = load_star(spark, source_dir)
    return tr.revenue_by_territory_description(star.orders, star.dim_territory, star.bridge, regions)


def territory_sliced_sales(
    spark: SparkSession,
    source_dir: str,
    regions: Iterable[str | None] = (),
    descriptions: Iterable[str | None] = (),
) -> DataFrame:
    star = load_star(spark, source_dir)
    return tr.territory_sliced_sales(star.orders, star.dim_territory, star.bridge, regions, descriptions)


def calendar_sliced_sales(
    spark: SparkSession, source_dir: str, nodes: Sequence[tuple] = DEFAULT_CALENDAR_NODES
) -> DataFrame:
    return sl.calendar_sliced_sales(load_star(spark, source_dir).orders, nodes)


def dimension_sliced_sales(
    spark: SparkSession, source_dir: str, filters: Mapping[str, Iterable[str | None]] | None = None
) -> DataFrame:
    star = load_star(spark, source_dir)
    return sl.dimension_sliced_sales(star.lines, star.dim_customer, star.dim_product, filters or {})


def flag_sliced_logistics(
    spark: SparkSession,
    source_dir: str,
    flags: Iterable[bool | None] = (True, False, None),
    discounts: Iterable[float | None] | None = None,
    shipper_names: Iterable[str | None] | None = None,
    delays: Iterable[int | None] | None = None,
) -> DataFrame:
    return sl.flag_sliced_logistics(load_star(spark, source_dir).lines, flags, discounts, shipper_names, delays)


def date_sliced_customer_trends(
    spark: SparkSession, source_dir: str, lo: str = DEFAULT_TREND_RANGE[0], hi: str = DEFAULT_TREND_RANGE[1]
) -> DataFrame:
    star = load_star(spark, source_dir)
    return lc.date_sliced_customer_trends(star.orders, star.dim_calendar, lo, hi)


def _same(*names: str) -> dict[str, str]:
    """Measures named as their columns."""
    return dict(zip(names, names))


def _as_rows(chart: DataFrame, name: str, groups: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """A chart as one row per group and measure. ``measures`` maps names to columns."""
    keys = [F.col(g).cast("string") for g in groups] + [F.lit(None).cast("string")] * (2 - len(groups))
    level = F.col("level") if "level" in chart.columns else F.lit(None).cast("string")
    values = F.array(*[F.struct(F.lit(k).alias("measure"), F.col(c).cast("double").alias("value")) for k, c in measures.items()])
    return chart.select(F.lit(name).alias("chart"), level.alias("level"), keys[0].alias("group_1"), keys[1].alias("group_2"), F.inline(values))


def sliced_dashboard(
    spark: SparkSession,
    source_dir: str,
    lo: str = DEFAULT_TREND_RANGE[0],
    hi: str = DEFAULT_TREND_RANGE[1],
    regions: Sequence[str | None] = DEFAULT_REGIONS,
    categories: Sequence[str | None] = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Every sales, seller and logistics chart for one selection of dates, customer regions
    and product categories: chart, level, up to two group values, measure and value.

    The selected lines are found once and stored; all charts read them from there."""
    star = load_star(spark, source_dir)
    selection = sl.Slice(date_range=(lo, hi), dimensions={"region": regions, "category_name": categories})
    lines = stored(selection.apply(star.lines, star))
    charts = [
        _as_rows(m.overview_card(lines, lc.as_of(lines)), "overview_card", [], _same("gross_revenue", "net_revenue", "orders", "avg_order_value")),
        _as_rows(m.metric_by_period(lines), "metric_by_period", ["year", "year_month"], {"net_revenue": "value"}),
        _as_rows(m.aov_by_period(lines), "aov_by_period", ["year", "year_month"], _same("avg_order_value")),
        _as_rows(m.metric_by_country(lines, star.dim_customer), "metric_by_country", ["country", "company_name"], {"net_revenue": "value"}),
        _as_rows(m.product_mix(lines, star.dim_product), "product_mix", ["category_name", "product_name"], _same("orders", "avg_order_value", "net_revenue")),
        _as_rows(m.revenue_by_seller(lines), "revenue_by_seller", ["employee_title", "employee_last_name"], _same("net_revenue")),
        _as_rows(m.seller_revenue_history(lines), "seller_revenue_history", ["year_month", "employee_last_name"], _same("net_revenue")),
        _as_rows(tr.territory_performance(lines, star.dim_territory, star.bridge), "territory_performance", ["territory_description"], _same("net_revenue", "orders")),
        _as_rows(m.logistics_card(lines), "logistics_card", [], _same("on_time_rate", "avg_late_delay", "late_orders", "revenue_impacted", "on_time_orders")),
        _as_rows(m.delay_by_month(lines), "delay_by_month", ["year_month"], _same("on_time_orders", "late_orders", "avg_late_delay", "on_time_rate")),
        _as_rows(m.delay_by_shipper(lines), "delay_by_shipper", ["shipper_name"], _same("avg_late_delay", "late_orders")),
        _as_rows(m.revenue_by_delay_days(lines), "revenue_by_delay_days", ["shipping_delay_days"], _same("revenue_impacted")),
    ]
    return reduce(DataFrame.unionByName, charts)
