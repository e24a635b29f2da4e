"""Report analyses: headline figures, rankings, recency, churn and delivery
figures over the unfiltered star, as distributed Spark jobs.

Most read the order-level fact (``Star.orders``), whose sums equal the line
sums and whose ``lines`` column weighs line-level counts and means. Customer
ids compare exactly here (case and trailing spaces matter), unlike the
dashboard measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.histogram import equal_width_histogram
from orderscope.functions.labels import money_label


def _ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num, F.nullif(den, F.lit(0)))


def latest_order_date(orders: DataFrame) -> Column:
    """``asof``: the latest order date over all lines, as a scalar subquery."""
    return orders.agg(F.max("order_date")).scalar()


def _kpi_aggregates() -> dict[str, Column]:
    return {
        "net_revenue": F.sum("net_sales"),
        "gross_revenue": F.sum("gross_sales"),
        "orders": F.count_distinct("order_id"),
        "customers": F.count_distinct("customer_id"),
    }


def _kpi_finals() -> dict[str, Column]:
    return {
        "net_revenue": F.col("net_revenue"),
        "gross_revenue": F.col("gross_revenue"),
        "orders": F.col("orders"),
        "avg_order_value": F.when(F.col("orders") == 0, F.lit(0.0)).otherwise(F.col("net_revenue") / F.col("orders")),
        "customers": F.col("customers"),
    }


def executive_kpis(orders: DataFrame) -> DataFrame:
    """Net and gross revenue, distinct orders, average order value (0 without
    orders) and all-time distinct customer ids."""
    return _aggregate(orders, _kpi_aggregates(), _kpi_finals())


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Net revenue and distinct orders per month of order date; months without
    dated lines are absent."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("net_sales").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )


def revenue_per_product(lines: DataFrame) -> DataFrame:
    """Net revenue per product id, aggregated before any dimension join so that
    only one partial row per product and task is shuffled."""
    return lines.groupBy("product_id").agg(F.sum("net_sales").alias("revenue"))


def revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue per category name; unknown or uncategorised products are left out."""
    return (
        revenue_per_product(lines)
        .join(products.select("product_id", "category_name"), "product_id", "inner")
        .where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.sum("revenue").alias("revenue"))
    )


def _mix_aggregates() -> dict[str, Column]:
    return {
        "items_sold": F.sum("quantity"),
        "total_discount": F.sum("discount_value"),
        "net_revenue": F.sum("net_sales"),
        "customers": F.count_distinct("customer_id"),
    }


def _mix_finals() -> dict[str, Column]:
    return {
        "items_sold": F.col("items_sold").cast("long"),
        "total_discount": F.col("total_discount"),
        "revenue_per_customer": _ratio(F.col("net_revenue"), F.col("customers")),
    }


def product_mix_kpis(orders: DataFrame) -> DataFrame:
    """Items sold, total discount value and net revenue per distinct customer id."""
    return _aggregate(orders, _mix_aggregates(), _mix_finals())


def order_discount_profile(orders: DataFrame) -> DataFrame:
    """Per order: net value and the unweighted mean discount of its lines."""
    return orders.groupBy("order_id").agg(
        F.sum("net_sales").alias("net_sales"),
        (F.sum("discount_sum") / F.sum("lines")).alias("discount"),
    )


def order_averages(profile: DataFrame) -> DataFrame:
    """Mean order value and mean of per-order mean discounts."""
    return profile.agg(F.avg("net_sales").alias("avg_order_ticket"), F.avg("discount").alias("avg_discount"))


def customer_recency(orders: DataFrame) -> DataFrame:
    """Per customer id: first and last order date and days inactive at ``asof``."""
    asof = latest_order_date(orders)
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
        .withColumn("days_inactive", F.datediff(asof, F.col("last_order")))
    )


def churn_kpis(recency: DataFrame, at_risk_days: int = 90) -> DataFrame:
    """Customers at risk (days inactive >= threshold), retention as the share not
    at risk in percent, and customers new on the latest first-order date.

    One pass: customers are first counted per first-order date (a table the
    date span bounds), then the latest date's count is picked with ``max_by``,
    which skips customers without a first order."""
    per_first = recency.groupBy("first_order").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("days_inactive") >= at_risk_days).alias("risk")
    )
    return per_first.agg(
        F.sum("n").alias("customers"),
        F.sum("risk").alias("at_risk_customers"),
        F.max_by("n", "first_order").alias("new_customers"),
    ).select(
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("at_risk_customers"), F.lit(0)).cast("long").alias("at_risk_customers"),
        _ratio((F.col("customers") - F.col("at_risk_customers")) * 100.0, F.col("customers")).alias(
            "retention_rate_pct"
        ),
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
    )


def inactivity_summary(recency: DataFrame, at_risk_days: int = 90) -> DataFrame:
    """Exact median of days inactive and the percentage inactive for more than
    the threshold. The exact median keeps one count per distinct value, which
    the date span bounds."""
    return recency.agg(
        F.percentile(F.col("days_inactive").cast("double"), F.lit(0.5)).alias("median_days_inactive"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("days_inactive") > at_risk_days).alias("over"),
    ).select(
        "median_days_inactive",
        F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("over") * 100.0 / F.col("n")).alias("at_risk_pct"),
    )


def inactivity_histogram(recency: DataFrame, bins: int = 40) -> DataFrame:
    """Customers per equal-width bin of days inactive."""
    return equal_width_histogram(recency, "days_inactive", bins, "customers")


def salesperson_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, a missing part being empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def salesperson_performance(orders: DataFrame) -> DataFrame:
    """Net revenue and distinct orders per salesperson full name; namesakes merge
    and lines of unknown employees fall under a single space."""
    return (
        orders.withColumn("salesperson", salesperson_name(F.col("employee_first_name"), F.col("employee_last_name")))
        .groupBy("salesperson")
        .agg(F.sum("net_sales").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )


def _line_logistics_aggregates() -> dict[str, Column]:
    delay = F.col("shipping_delay_days")
    lines = F.col("lines")
    return {
        "on_time_lines": F.sum(F.when(F.col("shipped_on_time_flag"), lines).otherwise(0)),
        "all_lines": F.sum(lines),
        "delay_sum": F.sum(delay * lines),
        "delay_lines": F.sum(F.when(delay.isNotNull(), lines)),
        "delayed": F.sum(F.when(delay > 0, F.col("net_sales"))),
    }


def _aggregate(df: DataFrame, aggregates: dict[str, Column], finals: dict[str, Column]) -> DataFrame:
    return df.agg(*[c.alias(n) for n, c in aggregates.items()]).select([c.alias(n) for n, c in finals.items()])


def _line_logistics_finals() -> dict[str, Column]:
    return {
        "on_time_lines": F.coalesce(F.col("on_time_lines"), F.lit(0)).cast("long"),
        "on_time_pct": F.coalesce(F.col("on_time_lines") * 100.0 / F.col("all_lines"), F.lit(0.0)),
        "avg_delay": F.col("delay_sum") / F.col("delay_lines"),
        "delayed_revenue": F.coalesce(F.col("delayed"), F.lit(0.0)),
    }


def logistics_line_kpis(orders: DataFrame) -> DataFrame:
    """On-time lines and their share of all lines, mean signed delay, and revenue
    of lines shipped after the due date."""
    return _aggregate(orders, _line_logistics_aggregates(), _line_logistics_finals())


def early_late_averages(orders: DataFrame) -> DataFrame:
    """Mean negative delay over early lines and mean positive delay over late
    lines, each 0 when there are none."""
    delay = F.col("shipping_delay_days")
    lines = F.col("lines")

    def mean_where(cond: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(cond, delay * lines)) / F.sum(F.when(cond, lines)), F.lit(0.0)
        )

    return orders.agg(mean_where(delay < 0).alias("avg_early_delay"), mean_where(delay > 0).alias("avg_late_delay"))


def delay_histogram(orders: DataFrame, bins: int = 40) -> DataFrame:
    """Lines per equal-width bin of signed shipping delay."""
    return equal_width_histogram(orders, "shipping_delay_days", bins, "lines", weight="lines")


def sla_status(kpis: DataFrame, target: float = 95.0) -> DataFrame:
    """On-time percentage of lines against a target percentage."""
    pct = F.col("on_time_pct")
    return kpis.select(
        pct,
        F.lit(float(target)).alias("target"),
        (pct - F.lit(float(target))).alias("gap"),
        (pct >= F.lit(float(target))).alias("meets_target"),
    )


def top_by(df: DataFrame, value: str, name: str, k: int) -> DataFrame:
    """The k rows with the largest ``value``, ties broken by ``name`` ascending,
    with a 1-based position. The window runs over the k rows kept by the
    top-k sort only."""
    order = [F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), name, value)


def revenue_by_product_name(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue per product name, compared exactly; unknown products are left out."""
    return (
        revenue_per_product(lines)
        .join(products.select("product_id", "product_name"), "product_id", "inner")
        .groupBy("product_name")
        .agg(F.sum("revenue").alias("revenue"))
    )


def top_products(lines: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The k product names with the largest net revenue; names compare exactly."""
    return top_by(revenue_by_product_name(lines, products), "revenue", "product_name", k)


def top_salespersons(performance: DataFrame, k: int = 10) -> DataFrame:
    """The k salespersons with the largest net revenue."""
    return top_by(performance, "revenue", "salesperson", k)


def revenue_leaders(
    by_category: DataFrame, products_top: DataFrame, performance: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Best category, product name and salesperson, with the category's share of
    all net revenue in percent (0 when that revenue is 0)."""

    def leader(df: DataFrame, label: str, name: str) -> DataFrame:
        return top_by(df, "revenue", name, 1).select(
            F.lit(label).alias("leader"), F.col(name).alias("name"), "revenue"
        )

    total = kpis.select("net_revenue").scalar()
    category = leader(by_category, "category", "category_name").withColumn(
        "share_pct",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("revenue") * 100.0 / total),
    )
    product = leader(products_top, "product", "product_name").withColumn("share_pct", F.lit(None).cast("double"))
    seller = leader(performance, "salesperson", "salesperson").withColumn(
        "share_pct", F.lit(None).cast("double")
    )
    return category.unionByName(product).unionByName(seller)


def latest_month_revenue(monthly: DataFrame) -> DataFrame:
    """The row of the latest month, partial or not."""
    return monthly.orderBy(F.col("month").desc()).limit(1)


def revenue_labels(monthly: DataFrame, symbol: str = "R$") -> DataFrame:
    """Monthly revenue with a compact money label."""
    return monthly.select("month", "revenue", money_label("revenue", symbol).alias("label"))


SUMMARY_COLUMNS = (
    "net_revenue",
    "orders",
    "avg_order_value",
    "customers",
    "items_sold",
    "total_discount",
    "revenue_per_customer",
    "retention_rate_pct",
    "at_risk_customers",
    "new_customers",
    "top_salesperson",
    "active_salespersons",
    "on_time_pct",
    "avg_delay",
    "delayed_revenue",
)


def executive_summary(orders: DataFrame, churn: DataFrame, performance: DataFrame) -> DataFrame:
    """Fifteen headline values in one row. Revenue, mix and delivery figures are
    one aggregate pass over the order-level fact, with the same expressions as
    their own queries; churn and sales-force figures each come from their
    one-row aggregate as a single struct-valued scalar subquery."""
    aggregates = {**_kpi_aggregates(), **_mix_aggregates(), **_line_logistics_aggregates()}
    finals = {**_kpi_finals(), **_mix_finals(), **_line_logistics_finals()}
    # The largest revenue wins, ties going to the smallest name: the minimum of
    # (-revenue, name). Both values come from one aggregate, one subquery.
    sales_force = performance.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("salesperson", F.struct((-F.col("revenue")).alias("r"), F.col("salesperson").alias("s"))).alias("top"),
    )
    force = sales_force.select(F.struct("n", "top")).scalar()
    churned = churn.select(F.struct("retention_rate_pct", "at_risk_customers", "new_customers")).scalar()
    extra = {
        "retention_rate_pct": churned.getField("retention_rate_pct"),
        "at_risk_customers": churned.getField("at_risk_customers"),
        "new_customers": churned.getField("new_customers"),
        "top_salesperson": force.getField("top"),
        "active_salespersons": force.getField("n"),
    }
    columns = {**finals, **extra}
    return _aggregate(orders, aggregates, {c: columns[c] for c in SUMMARY_COLUMNS})
