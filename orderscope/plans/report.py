"""Report analyses as runnable queries over a folder of source exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.operators import report as r
from orderscope.plans import load_star


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.executive_kpis(load_star(spark, source_dir).orders)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.monthly_revenue(load_star(spark, source_dir).orders)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return r.revenue_by_category(star.lines, star.dim_product)


def product_mix_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.product_mix_kpis(load_star(spark, source_dir).orders)


def order_discount_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.order_discount_profile(load_star(spark, source_dir).orders)


def order_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.order_averages(r.order_discount_profile(load_star(spark, source_dir).orders))


def customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.customer_recency(load_star(spark, source_dir).orders)


def churn_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.churn_kpis(r.customer_recency(load_star(spark, source_dir).orders))


def inactivity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.inactivity_summary(r.customer_recency(load_star(spark, source_dir).orders))


def inactivity_histogram(spark: SparkSession, source_dir: str, bins: int = 40) -> DataFrame:
    return r.inactivity_histogram(r.customer_recency(load_star(spark, source_dir).orders), bins)


def salesperson_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.salesperson_performance(load_star(spark, source_dir).orders_attributed)


def logistics_line_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.logistics_line_kpis(load_star(spark, source_dir).orders)


def early_late_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.early_late_averages(load_star(spark, source_dir).orders)


def delay_histogram(spark: SparkSession, source_dir: str, bins: int = 40) -> DataFrame:
    return r.delay_histogram(load_star(spark, source_dir).orders, bins)


def sla_status(spark: SparkSession, source_dir: str, target: float = 95.0) -> DataFrame:
    return r.sla_status(r.logistics_line_kpis(load_star(spark, source_dir).orders), target)


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    orders = star.orders
    return r.executive_summary(
        orders, r.churn_kpis(r.customer_recency(orders)), r.salesperson_performance(star.orders_attributed)
    )


def top_products(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    star = load_star(spark, source_dir)
    return r.top_products(star.lines, star.dim_product, k)


def top_salespersons(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return r.top_salespersons(r.salesperson_performance(load_star(spark, source_dir).orders_attributed), k)


def revenue_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return r.revenue_leaders(
        r.revenue_by_category(star.lines, star.dim_product),
        r.revenue_by_product_name(star.lines, star.dim_product),
        r.salesperson_performance(star.orders_attributed),
        r.executive_kpis(star.orders),
    )


def latest_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.latest_month_revenue(r.monthly_revenue(load_star(spark, source_dir).orders))


def revenue_labels(spark: SparkSession, source_dir: str, symbol: str = "R$") -> DataFrame:
    return r.revenue_labels(r.monthly_revenue(load_star(spark, source_dir).orders), symbol)
