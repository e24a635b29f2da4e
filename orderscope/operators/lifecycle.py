"""Customer lifecycle measures: active, new, retained, lost and at-risk
customers, anchored on the latest order date, and their monthly series.

Customers are non-null customer ids compared ignoring case and trailing
spaces. Moving windows over months are evaluated without any range join:

* a per-customer aggregate answers the single-date card measures;
* an *activity table* with one row per customer and month bought (first and
  last purchase day in that month) answers the monthly series. Consecutive
  activity months come from ``lag``/``lead`` over a customer's own rows, which
  stay few (one per month) even for the largest customer, and sliding windows
  are an ``explode`` of at most seven month offsets followed by an equi-join
  with the calendar's months.

``asof``, the latest order date over all lines, is a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.dates import month_index, year_month
from orderscope.functions.keys import loose_key

CUSTOMER_METRICS = ("active_customers", "at_risk_customers", "new_customers")
ACTIVE_MONTHS = 6
AT_RISK_MIN_DAYS = 90
AT_RISK_MAX_DAYS = 180

INACTIVITY_BANDS = (
    ("1) 0-30 days", 30),
    ("2) 31-60 days", 60),
    ("3) 61-90 days", 90),
    ("4) 91-180 days", 180),
    ("5) 180+ days", None),
)
ORDER_BANDS = (
    ("1) 1 order", 1),
    ("2) 2-3 orders", 3),
    ("3) 4-6 orders", 6),
    ("4) 7-10 orders", 10),
    ("5) 11+ orders", None),
)
NO_ORDER_DAYS = 999
#: Customer sketches have 2 to this power cells: a standard error of 0.8% in 16 KB or less.
SKETCH_LG_SIZE = 14


def as_of(orders: DataFrame) -> Column:
    """The latest order date over all lines."""
    return orders.agg(F.max("order_date")).scalar()


def purchases(orders: DataFrame) -> DataFrame:
    """(customer, order_date, order_id) of every row with a customer."""
    return orders.select(
        loose_key("customer_id").alias("customer"), "order_date", "order_id"
    ).where(F.col("customer").isNotNull())


def activity(orders: DataFrame) -> DataFrame:
    """One row per customer and month with a dated purchase: month index ``m``,
    first and last purchase day in it, and the customer's previous and next
    month with a purchase."""
    per_month = (
        purchases(orders)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer", month_index("order_date").alias("m"))
        .agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    )
    w = Window.partitionBy("customer").orderBy("m")
    return per_month.withColumn("prev_m", F.lag("m").over(w)).withColumn("next_m", F.lead("m").over(w))


def calendar_months(calendar: DataFrame) -> DataFrame:
    """Months of the calendar with their first and last calendar day."""
    return calendar.groupBy(month_index("date").alias("m")).agg(
        F.min("date").alias("month_first"), F.max("date").alias("month_last"), F.min("year_month").alias("year_month")
    )


def _series(months: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Every calendar month with its count, 0 where absent."""
    return months.join(counts, "m", "left").select(
        "year_month", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias(name)
    )


def customer_profile(orders: DataFrame, asof: Column) -> DataFrame:
    """Per customer: first and last dated purchase, whether it bought in
    ``asof``'s month and in the month before, and ``asof`` itself. The anchor
    is attached to the rows once, so the plan holds a single subquery for it."""
    rows = purchases(orders).select("customer", "order_date", asof.alias("asof"))
    m = month_index(F.col("order_date"))
    m_asof = month_index(F.col("asof"))
    return rows.groupBy("customer").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.bool_or(F.coalesce(m == m_asof, F.lit(False))).alias("in_month"),
        F.bool_or(F.coalesce(m == m_asof - 1, F.lit(False))).alias("in_prior_month"),
        F.max("asof").alias("asof"),
    )


def active_since(asof: Column, months: int = ACTIVE_MONTHS) -> Column:
    """Exclusive start of the window of ``months`` calendar months ending at
    ``asof`` (day clamped to the month's end)."""
    return F.add_months(asof, -months)


def at_risk(last_order: Column, asof: Column) -> Column:
    days = F.datediff(asof, last_order)
    return (days > AT_RISK_MIN_DAYS) & (days <= AT_RISK_MAX_DAYS)


def _card_columns(risk_filter: Column | None = None) -> list[Column]:
    """Card counts over a customer profile that carries ``asof`` as a column."""
    asof = F.col("asof")
    new_from = F.trunc(F.add_months(asof, -12), "month")
    risk = at_risk(F.col("last_order"), asof)
    if risk_filter is not None:
        risk = risk & risk_filter
    prior = F.count_if(F.col("in_prior_month"))
    return [
        F.count_if(F.col("last_order") > active_since(asof)).alias("active_customers"),
        F.count_if((F.col("first_order") >= new_from) & (F.col("first_order") <= asof)).alias("new_customers"),
        F.count_if(risk).alias("at_risk_customers"),
        F.coalesce(
            F.try_divide(F.count_if(F.col("in_month") & F.col("in_prior_month")).cast("double"), F.nullif(prior, F.lit(0))),
            F.lit(0.0),
        ).alias("retention_rate"),
    ]


def customer_card(orders: DataFrame, asof: Column | None = None) -> DataFrame:
    """Active (last six months), new (first order from the first day of asof's
    month a year earlier), at risk (last order 91-180 days before asof) and
    month-over-month retention, all anchored on asof.

    Under a dashboard slice, pass the sliced fact without its calendar part
    (``Slice.without_calendar``) and ``asof`` of the unfiltered fact, since
    the anchor never follows the slicers."""
    anchor = as_of(orders) if asof is None else asof
    return customer_profile(orders, anchor).agg(*_card_columns())


def customer_metric_selector(orders: DataFrame, metrics: Sequence[str] = CUSTOMER_METRICS) -> DataFrame:
    """Chosen customer-card values with their fixed positions (active 1, at
    risk 2, new 3)."""
    chosen = [m for m in CUSTOMER_METRICS if m in set(metrics)]
    if not chosen or set(metrics) - set(CUSTOMER_METRICS):
        raise ValueError(f"metrics must be a non-empty subset of {CUSTOMER_METRICS}")
    entries = ", ".join(f"'{m}', {CUSTOMER_METRICS.index(m) + 1}, `{m}`" for m in chosen)
    return customer_card(orders).selectExpr(f"stack({len(chosen)}, {entries}) AS (metric, position, value)").select(
        "metric", F.col("position").cast("int"), F.col("value").cast("long")
    )


def date_sliced_customer_card(orders: DataFrame, lo, hi, asof: Column | None = None) -> DataFrame:
    """The customer card under an order-date range slicer: active and new ignore
    the slice; at risk keeps customers with a sliced line, judged on their
    last order over all lines; retention is anchored on the latest sliced
    order date and counts purchases over all lines. Under another slicer, pass its
    orders and ``asof`` of all orders."""
    in_slice = F.col("order_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    anchor = orders.where(in_slice).agg(F.max("order_date")).scalar()
    rows = purchases(orders).select("customer", "order_date", (as_of(orders) if asof is None else asof).alias("asof"), anchor.alias("r"))
    m = month_index(F.col("order_date"))
    m_r = month_index(F.col("r"))
    profile = rows.groupBy("customer").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.bool_or(F.coalesce(in_slice, F.lit(False))).alias("sliced"),
        F.bool_or(F.coalesce(m == m_r, F.lit(False))).alias("in_month"),
        F.bool_or(F.coalesce(m == m_r - 1, F.lit(False))).alias("in_prior_month"),
        F.max("asof").alias("asof"),
    )
    return profile.agg(*_card_columns(F.col("sliced"))).select(
        "active_customers", "new_customers", "at_risk_customers", "retention_rate"
    )


def _band_counts(per_customer: DataFrame, value: Column, bands) -> DataFrame:
    """Exactly one row per band, zeros included: one aggregate of conditional
    counts, unpivoted."""
    counts = []
    lower = None
    for i, (label, upper) in enumerate(bands):
        cond = F.lit(True) if upper is None else value <= upper
        if lower is not None:
            cond = cond & (value > lower)
        counts.append(F.count_if(cond).alias(f"b{i}"))
        lower = upper
    entries = ", ".join(f"'{label}', b{i}" for i, (label, _) in enumerate(bands))
    return per_customer.agg(*counts).selectExpr(f"stack({len(bands)}, {entries}) AS (band, customers)").select(
        "band", F.col("customers").cast("long")
    )


def _with_population(per_customer: DataFrame, population: DataFrame | None) -> DataFrame:
    """Per-customer values for every buyer of ``population`` (customers without
    rows in the sliced fact get nulls), or for the fact's own buyers."""
    if population is None:
        return per_customer
    buyers = purchases(population).select("customer").distinct()
    return buyers.join(per_customer, "customer", "left")


def customers_by_inactivity_band(
    orders: DataFrame, asof: Column | None = None, population: DataFrame | None = None
) -> DataFrame:
    """Customers by days from their last order to asof (999 without a dated
    order); ``asof`` defaults to the latest order date of ``orders``.

    Under a slicer, pass the sliced fact as ``orders`` and the unsliced fact as
    ``population``: the dashboard still lists every buyer, and one without a
    sliced order counts as 999 days, in the last band."""
    per_customer = _with_population(
        purchases(orders).groupBy("customer").agg(F.max("order_date").alias("last_order")), population
    ).select("last_order", (as_of(population if population is not None else orders) if asof is None else asof).alias("asof"))
    days = F.coalesce(F.datediff(F.col("asof"), F.col("last_order")), F.lit(NO_ORDER_DAYS))
    return _band_counts(per_customer, days, INACTIVITY_BANDS)


def customers_by_order_band(orders: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Customers by their number of distinct orders.

    With ``population`` (see ``customers_by_inactivity_band``), a buyer without
    a sliced order has a blank count, which the dashboard's band test places in
    the second band (it fails "= 1" and passes "<= 3")."""
    per_customer = _with_population(
        purchases(orders).groupBy("customer").agg(F.count_distinct("order_id").alias("n")), population
    )
    n = F.col("n")
    blank_second = F.when(n.isNull(), F.lit(2)).otherwise(n)
    return _band_counts(per_customer, blank_second, ORDER_BANDS)


def _window_counts(act: DataFrame, months: DataFrame) -> DataFrame:
    """Per calendar month M (last day e): customers with a purchase in
    (add_months(e, -6), e]. Each activity month is offered to the seven months
    M = m .. m+6 whose window can reach it; the first and last purchase days
    decide the partial months at the window's two ends."""
    offered = act.select(
        "customer", "first_day", "last_day", F.explode(F.sequence(F.col("m"), F.col("m") + ACTIVE_MONTHS)).alias("target")
    )
    windows = months.select(
        F.col("m").alias("target"), F.col("month_last").alias("e"), F.add_months("month_last", -ACTIVE_MONTHS).alias("s")
    )
    return (
        offered.join(windows, "target", "inner")
        .where((F.col("last_day") > F.col("s")) & (F.col("first_day") <= F.col("e")))
        .groupBy(F.col("target").alias("m"))
        .agg(F.count_distinct("customer").alias("n"))
    )


def active_customer_trend(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month, distinct buyers in the six months ending on its last
    calendar day (not month-aligned: for 30 April the window opens on 31 October)."""
    months = calendar_months(calendar)
    return _series(months, _window_counts(activity(orders), months), "active_customers")


def daily_customer_sketches(orders: DataFrame, lg_size: int = SKETCH_LG_SIZE) -> DataFrame:
    """Per day with purchases, a HyperLogLog ``sketch`` of its customers. Sketches of any days
    merge into one of their union, so they can be stored and reused for every window."""
    return purchases(orders).where("order_date is not null").groupBy("order_date").agg(F.hll_sketch_agg("customer", lg_size).alias("sketch"))


def approx_active_customers_by_month(orders: DataFrame, calendar: DataFrame, lg_size: int = SKETCH_LG_SIZE) -> DataFrame:
    """``active_customer_trend`` estimated for very large customer bases. Each order is read
    once, into its day's sketch; a month merges the days of its window. Estimates stay well
    inside 5% of the exact count; months without buyers are exactly 0."""
    months = calendar_months(calendar)
    windows = months.select(
        F.col("m").alias("target"), F.col("month_last").alias("e"), F.add_months("month_last", -ACTIVE_MONTHS).alias("s")
    )
    offered = daily_customer_sketches(orders, lg_size).select(
        "*", F.explode(F.sequence(month_index("order_date"), month_index("order_date") + ACTIVE_MONTHS)).alias("target"))
    counts = (
        offered.join(windows, "target", "inner")
        .where((F.col("order_date") > F.col("s")) & (F.col("order_date") <= F.col("e")))
        .groupBy(F.col("target").alias("m"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    )
    return months.join(counts, "m", "left").select(
        "year_month", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("active_customers")
    )


def churn_trend(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month, customers who bought in the six months before it but
    not in it. A customer buying in month m and next in month n is lost in
    months m+1 .. min(m+6, n-1); those ranges never overlap for one customer."""
    act = activity(orders)
    months = calendar_months(calendar)
    upper = F.least(F.col("m") + ACTIVE_MONTHS, F.coalesce(F.col("next_m") - 1, F.col("m") + ACTIVE_MONTHS))
    lost = (
        act.where(upper >= F.col("m") + 1)
        .select(F.explode(F.sequence(F.col("m") + 1, upper)).alias("m"))
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _series(months, lost, "lost_customers")


def date_sliced_customer_trends(orders: DataFrame, calendar: DataFrame, lo, hi) -> DataFrame:
    """Churn and active customers per month under a date slicer that may cut months.

    The slicer chooses the months with a visible day and moves their anchors, but never
    hides purchases. With ``a`` a month's first visible day, lost customers bought from six
    months before ``a`` until the month began and not from ``a`` to the month's end. With
    ``e`` its last visible day, active customers bought in the six months up to ``e``. First
    and last purchase days per month decide the months that an anchor cuts."""
    months = calendar_months(calendar.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))))
    offered = activity(orders).select("customer", "m", "first_day", "last_day", F.explode(F.sequence("m", F.col("m") + ACTIVE_MONTHS)).alias("target"))
    windows = months.select(F.col("m").alias("target"), F.col("month_first").alias("a"), F.col("month_last").alias("e"))
    own = F.col("m") == F.col("target")
    counts = (
        offered.join(windows, "target")
        .groupBy("target", "customer")
        .agg(
            F.bool_or(~own & (F.col("last_day") >= F.add_months("a", -ACTIVE_MONTHS))).alias("before"),
            F.bool_or(own & (F.col("last_day") >= F.col("a"))).alias("back"),
            F.bool_or((F.col("last_day") > F.add_months("e", -ACTIVE_MONTHS)) & (F.col("first_day") <= F.col("e"))).alias("active"),
        )
        .groupBy(F.col("target").alias("m"))
        .agg(F.count_if(F.col("before") & ~F.col("back")).alias("lost"), F.count_if("active").alias("active"))
    )
    return months.join(counts, "m", "left").select(
        "year_month", F.coalesce("lost", F.lit(0)).alias("lost_customers"), F.coalesce("active", F.lit(0)).alias("active_customers"))


def _months_with_lines(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull()).select(month_index("order_date").alias("m")).distinct()


def retained_customers(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month, customers buying in it and in the month before."""
    counts = activity(orders).where(F.col("prev_m") == F.col("m") - 1).groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    return _series(calendar_months(calendar), counts, "retained")


def prior_month_active_customers(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month with a dated line, customers buying in the month before; else 0."""
    per_month = activity(orders).groupBy((F.col("m") + 1).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_month.join(_months_with_lines(orders), "m", "left_semi")
    return _series(calendar_months(calendar), counts, "prior_active")


def new_customers_by_month(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month, customers whose first dated order falls in it."""
    counts = (
        activity(orders).where(F.col("prev_m").isNull()).groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    )
    return _series(calendar_months(calendar), counts, "new_customers")


def retention_rate(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month, retained over prior-month active customers, 0 when
    there were none."""
    act = activity(orders)
    retained = act.where(F.col("prev_m") == F.col("m") - 1).groupBy("m").agg(F.count(F.lit(1)).alias("retained"))
    prior = (
        act.groupBy((F.col("m") + 1).alias("m"))
        .agg(F.count(F.lit(1)).alias("prior"))
        .join(_months_with_lines(orders), "m", "left_semi")
    )
    return (
        calendar_months(calendar)
        .join(retained, "m", "left")
        .join(prior, "m", "left")
        .select(
            "year_month",
            F.coalesce(F.try_divide(F.col("retained").cast("double"), F.nullif(F.col("prior"), F.lit(0))), F.lit(0.0)).alias(
                "retention_rate"
            ),
        )
    )


def approx_inactivity_quantiles(
    recency: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of days inactive (Greenwald-Khanna sketches merged
    across tasks); rank error at most n / accuracy. No rows without values."""
    probs = [float(p) for p in probabilities]
    values = recency.where(F.col("days_inactive").isNotNull())
    q = values.agg(
        F.percentile_approx("days_inactive", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 0)
    probs_array = F.array(*[F.lit(p) for p in probs])
    return q.select(F.posexplode("q").alias("i", "v")).select(
        F.element_at(probs_array, F.col("i") + 1).alias("p"), F.col("v").cast("int").alias("days_inactive")
    )
