"""Dashboard sales and delivery measures and the drill-down visuals built on them.

Measures are aggregate expressions evaluated per group. Distinct order counts
and ratios are recomputed at every drill level from the group's own rows,
never summed from the level below. Drill hierarchies are computed in one pass
with grouping sets, and text attributes group by a key that ignores case and
trailing spaces (the dashboard's comparison), shown in one of their spellings.

Inputs are the order-level fact (``Star.orders``) for header attributes, or the
line-level fact (``Star.lines``) when a product attribute is involved; both
carry ``net_sales``, ``gross_sales`` and ``order_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.dates import year_month
from orderscope.functions.keys import loose_key

SALES_METRICS = ("net_revenue", "avg_order_value", "orders")
ON_TIME_TARGET = 0.95


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, F.nullif(den, F.lit(0)))


def net_revenue() -> Column:
    return F.sum("net_sales")


def gross_revenue() -> Column:
    return F.sum("gross_sales")


def order_count() -> Column:
    return F.count_distinct("order_id")


def avg_order_value() -> Column:
    return _ratio(F.sum("net_sales"), F.count_distinct("order_id"))


def sales_metric(metric: str) -> Column:
    """One of net_revenue, orders or avg_order_value, as a double."""
    exprs = {"net_revenue": net_revenue, "orders": order_count, "avg_order_value": avg_order_value}
    if metric not in exprs:
        raise ValueError(f"unknown sales metric {metric!r}; choose from {SALES_METRICS}")
    return exprs[metric]().cast("double")


def _weight(df: DataFrame) -> Column:
    """Lines represented by a row: ``lines`` on the order-level fact, 1 per line."""
    return F.col("lines") if "lines" in df.columns else F.lit(1)


def logistics_measures(df: DataFrame, delay_filter: Column | None = None) -> list[Column]:
    """On-time and late orders (distinct, an order with lines of both kinds is in
    both, unshipped in neither), their rate, the line-weighted mean delay of
    late lines and the revenue of late lines. ``delay_filter`` narrows the
    lines of the mean delay only (a flag slicer it respects while the order
    counts and revenue override it)."""
    flag = F.col("shipped_on_time_flag")
    delay = F.col("shipping_delay_days")
    w = _weight(df)
    late = flag == F.lit(False)
    late_delay = late & delay.isNotNull()
    if delay_filter is not None:
        late_delay = late_delay & delay_filter
    on_time = F.count_distinct(F.when(flag, F.col("order_id")))
    late_orders = F.count_distinct(F.when(late, F.col("order_id")))
    return [
        on_time.alias("on_time_orders"),
        late_orders.alias("late_orders"),
        _ratio(on_time.cast("double"), on_time + late_orders).alias("on_time_rate"),
        (F.sum(F.when(late_delay, delay * w)) / F.sum(F.when(late_delay, w))).alias("avg_late_delay"),
        F.sum(F.when(late, F.col("net_sales"))).alias("revenue_impacted"),
    ]


def _drill(
    df: DataFrame,
    levels: Sequence[tuple[str, Sequence[str]]],
    shown: dict[str, Column] | None,
    keys: dict[str, Column],
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregates at every level of a hierarchy in one pass.

    ``levels`` lists (level name, key names) from the top; ``keys`` gives each
    key's grouping expression and ``shown`` the displayed spelling, taken as the
    smallest spelling within the group (``None`` shows the keys themselves).
    Keys not in a level are null there.

    The measures aggregate with fixed-width buffers only, so Spark keeps them in
    hash aggregation; spellings are reduced separately over the small table of
    distinct (key, spelling) combinations and joined back per group."""
    key_names = list(keys)
    key_cols = [f"_k_{k}" for k in key_names]
    prepared = df.select(
        *[keys[k].alias(f"_k_{k}") for k in key_names],
        *([shown[k].alias(f"_s_{k}") for k in key_names] if shown is not None else []),
        "*",
    )
    sets = [[F.col(f"_k_{k}") for k in level_keys] for _, level_keys in levels]
    grouped = prepared.groupingSets(sets, *[F.col(c) for c in key_cols]).agg(
        F.grouping_id().alias("_gid"), *aggs
    )
    if shown is None:
        joined = grouped.select("*", *[F.col(f"_k_{k}").alias(k) for k in key_names])
    else:
        spellings = prepared.select(*key_cols, *[f"_s_{k}" for k in key_names]).distinct()
        names = spellings.groupingSets(sets, *[F.col(c) for c in key_cols]).agg(
            F.grouping_id().alias("_gid"), *[F.min(f"_s_{k}").alias(k) for k in key_names]
        )
        g, n = grouped.alias("g"), names.alias("n")
        cond = [F.col(f"g.{c}").eqNullSafe(F.col(f"n.{c}")) for c in key_cols + ["_gid"]]
        joined = g.join(n, cond, "inner").select("g.*", *[F.col(f"n.{k}").alias(k) for k in key_names])
    # grouping_id sets a bit for each key absent from the grouping set.
    level_of = None
    for name, level_keys in levels:
        gid = sum(1 << (len(key_names) - 1 - i) for i, k in enumerate(key_names) if k not in level_keys)
        cond = F.col("_gid") == gid
        level_of = F.when(cond, F.lit(name)) if level_of is None else level_of.when(cond, F.lit(name))
    out = joined.withColumn("level", level_of)
    for name, level_keys in levels:
        for k in key_names:
            if k not in level_keys:
                out = out.withColumn(k, F.when(F.col("level") == name, F.lit(None)).otherwise(F.col(k)))
    return out.drop("_gid", *key_cols)


def _period_levels(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    d = F.col("order_date")
    keys = {"year": F.year(d), "year_month": year_month(d)}
    return _drill(df, [("year", ["year"]), ("year_month", ["year", "year_month"])], None, keys, aggs)


def metric_by_period(orders: DataFrame, metric: str = "net_revenue") -> DataFrame:
    """The chosen sales metric by order year and by order year-month."""
    out = _period_levels(orders, [sales_metric(metric).alias("value")])
    return out.select("level", F.col("year").cast("int").alias("year"), "year_month", F.lit(metric).alias("metric"), "value")


def aov_by_period(orders: DataFrame) -> DataFrame:
    """Average order value by order year and by order year-month."""
    out = _period_levels(orders, [avg_order_value().alias("avg_order_value")])
    return out.select("level", F.col("year").cast("int").alias("year"), "year_month", "avg_order_value")


def customer_lookup(customers: DataFrame) -> DataFrame:
    """One customer row per loose id (ids equal ignoring case and trailing
    spaces); if several rows share a loose id the smallest exact id wins."""
    return customers.groupBy(loose_key("customer_id").alias("customer_key")).agg(
        F.min_by(F.struct("company_name", "contact_name", "contact_title", "city", "region", "country"), "customer_id").alias("c")
    ).select("customer_key", "c.*")


def with_customer(df: DataFrame, customers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Attaches customer attributes by loose id; unmatched rows keep nulls."""
    lookup = customer_lookup(customers).select("customer_key", *attrs)
    return df.withColumn("customer_key", loose_key("customer_id")).join(lookup, "customer_key", "left")


def metric_by_country(orders: DataFrame, customers: DataFrame, metric: str = "net_revenue") -> DataFrame:
    """The chosen sales metric by the customer's country, drilling to company."""
    rows = with_customer(orders, customers, ["country", "company_name"])
    keys = {"country": loose_key("country"), "company_name": loose_key("company_name")}
    shown = {"country": F.col("country"), "company_name": F.col("company_name")}
    out = _drill(
        rows, [("country", ["country"]), ("company", ["country", "company_name"])], shown, keys,
        [sales_metric(metric).alias("value")],
    )
    return out.select("level", "country", "company_name", F.lit(metric).alias("metric"), "value")


def _product_groups(products: DataFrame) -> DataFrame:
    """``products`` with numbers for their category ``c`` and product name ``p``, equal where the
    names are (ignoring case and trailing spaces) and null for missing names."""
    category, name = loose_key("category_name"), loose_key("product_name")
    first = F.min("product_id")
    return products.select(
        "product_id", "category_name", "product_name",
        F.when(category.isNotNull(), first.over(Window.partitionBy(category))).alias("c"),
        F.when(name.isNotNull(), first.over(Window.partitionBy(category, name))).alias("p"),
    )


def _category_levels(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, average order value and net revenue per category and per product.

    Each order's lines are put in order of category and product, and the first of
    each counts the order. Counts then add up per product, so that no task holds
    a set of orders, and only products are left to be grouped by name.

    Lines are dealt out again first, so that no task sorts them while it still holds
    what it sorted to join them. Lines without an order are spread over all tasks."""
    groups = _product_groups(products)
    dealt = lines.select("order_id", "product_id", "net_sales", F.coalesce("order_id", F.xxhash64("product_id", "net_sales")).alias("place")).repartition("place")
    rows = dealt.join(groups.select("product_id", "c", "p"), "product_id", "left")
    in_category, known = Window.partitionBy("place", "order_id", "c").orderBy("p"), F.col("order_id").isNotNull()
    first = F.row_number().over(in_category) == 1
    other = ~F.lag("p").over(in_category).eqNullSafe(F.col("p"))
    counted = rows.select("product_id", "c", "p", "net_sales", (known & first).cast("long").alias("in_category"),
                          (known & (first | other)).cast("long").alias("in_product"))
    sums = [F.sum(c).alias(c) for c in ("net_sales", "in_category", "in_product")]
    per_product = counted.groupBy("product_id", "c", "p").agg(*sums)
    names = groups.groupBy("product_id", "c", "p").agg(F.min("category_name").alias("category_name"), F.min("product_name").alias("product_name"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("product_id", "c", "p")]
    named = per_product.alias("s").join(names.alias("n"), same, "left").select("category_name", "product_name", "net_sales", "in_category", "in_product")
    keys = {"category_name": loose_key("category_name"), "product_name": loose_key("product_name")}
    shown = {"category_name": F.col("category_name"), "product_name": F.col("product_name")}
    out = _drill(named, [("category", ["category_name"]), ("product", ["category_name", "product_name"])], shown, keys, sums)
    orders = F.when(F.col("level") == "category", F.col("in_category")).otherwise(F.col("in_product"))
    return out.select("level", "category_name", "product_name", orders.alias("orders"),
                      _ratio(F.col("net_sales"), orders).alias("avg_order_value"), F.col("net_sales").alias("net_revenue"))


def metric_by_category(lines: DataFrame, products: DataFrame, metric: str = "net_revenue") -> DataFrame:
    """The chosen sales metric by product category, drilling to product name."""
    sales_metric(metric)
    return _category_levels(lines, products).select("level", "category_name", "product_name", F.lit(metric).alias("metric"),
                                                    F.col(metric).cast("double").alias("value"))


def aov_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue over the orders containing the group, by category and product."""
    return _category_levels(lines, products).select("level", "category_name", "product_name", "avg_order_value")


def product_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, average order value and net revenue per category and per product."""
    return _category_levels(lines, products)


def sales_metric_selector(orders: DataFrame, metrics: Sequence[str] = ("net_revenue",)) -> DataFrame:
    """Chosen sales metrics per order month with their fixed positions
    (net revenue 1, average order value 2, orders 3)."""
    chosen = [m for m in SALES_METRICS if m in set(metrics)]
    if not chosen or set(metrics) - set(SALES_METRICS):
        raise ValueError(f"metrics must be a non-empty subset of {SALES_METRICS}")
    per_month = orders.groupBy(year_month("order_date").alias("year_month")).agg(
        *[sales_metric(m).alias(m) for m in chosen]
    )
    entries = ", ".join(f"'{m}', {SALES_METRICS.index(m) + 1}, `{m}`" for m in chosen)
    return per_month.selectExpr(
        "year_month", f"stack({len(chosen)}, {entries}) AS (metric, position, value)"
    ).select("year_month", "metric", F.col("position").cast("int"), F.col("value").cast("double"))


def overview_card(orders: DataFrame, asof: Column, active_months: int = 6) -> DataFrame:
    """Gross and net revenue, orders, average order value and the customers who
    bought in the ``active_months`` calendar months ending at ``asof`` (a
    scalar, attached to the rows once), all in one aggregate pass."""
    rows = orders.select("order_id", "customer_id", "order_date", "gross_sales", "net_sales", asof.alias("asof"))
    active = (F.col("order_date") > F.add_months(F.col("asof"), -active_months)) & (F.col("order_date") <= F.col("asof"))
    return rows.agg(
        gross_revenue().alias("gross_revenue"),
        net_revenue().alias("net_revenue"),
        order_count().alias("orders"),
        avg_order_value().alias("avg_order_value"),
        F.count_distinct(F.when(active, loose_key("customer_id"))).alias("active_customers"),
    )


def logistics_card(orders: DataFrame) -> DataFrame:
    """On-time rate, mean late delay, late orders, late revenue and on-time orders."""
    return orders.agg(*logistics_measures(orders)).select(
        "on_time_rate", "avg_late_delay", "late_orders", "revenue_impacted", "on_time_orders"
    )


def on_time_vs_target(orders: DataFrame, target: float = ON_TIME_TARGET) -> DataFrame:
    """The on-time delivery rate beside the fixed target, the gauge's data."""
    return logistics_card(orders).select("on_time_rate", F.lit(float(target)).alias("target"))


def delay_by_month(orders: DataFrame) -> DataFrame:
    """Delivery measures per order month (a late order counts in the month it was placed)."""
    return orders.groupBy(year_month("order_date").alias("year_month")).agg(*logistics_measures(orders)).select(
        "year_month", "on_time_orders", "late_orders", "avg_late_delay", "on_time_rate"
    )


def delay_by_shipper(orders: DataFrame) -> DataFrame:
    """Mean late delay and late orders per shipper name."""
    return orders.groupBy("shipper_name").agg(*logistics_measures(orders)).select(
        "shipper_name", "avg_late_delay", "late_orders"
    )


def revenue_by_delay_days(orders: DataFrame) -> DataFrame:
    """Revenue of late lines per non-null delay; null where no line was late."""
    late = F.col("shipped_on_time_flag") == F.lit(False)
    return (
        orders.where(F.col("shipping_delay_days").isNotNull())
        .groupBy("shipping_delay_days")
        .agg(F.sum(F.when(late, F.col("net_sales"))).alias("revenue_impacted"))
    )


def seller_revenue_history(orders: DataFrame) -> DataFrame:
    """Net revenue per order month and employee last name (namesakes merge)."""
    keys = {"year_month": year_month("order_date"), "employee_last_name": loose_key("employee_last_name")}
    shown = {"year_month": year_month("order_date"), "employee_last_name": F.col("employee_last_name")}
    out = _drill(orders, [("month", ["year_month", "employee_last_name"])], shown, keys, [net_revenue().alias("net_revenue")])
    return out.select("year_month", "employee_last_name", "net_revenue")


def revenue_by_seller(orders: DataFrame) -> DataFrame:
    """Net revenue by job title, drilling to last name."""
    keys = {"employee_title": loose_key("employee_title"), "employee_last_name": loose_key("employee_last_name")}
    shown = {k: F.col(k) for k in keys}
    out = _drill(
        orders,
        [("title", ["employee_title"]), ("last_name", ["employee_title", "employee_last_name"])],
        shown,
        keys,
        [net_revenue().alias("net_revenue")],
    )
    return out.select("level", "employee_title", "employee_last_name", "net_revenue")
