"""Dashboard slicers applied to the sales fact.

A slicer narrows the lines a measure sees. Calendar slicers filter the order
date itself, so the predicate sits directly on the fact; dimension slicers
attach only the attributes they test (customer by loose id, product by id);
fact slicers test the line's own columns. Values compare ignoring case and
trailing spaces for dimension text, exactly for fact values, and ``None``
selects blanks. Territory slicers live with territory attribution.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions.dates import year_month
from orderscope.functions.keys import exact_in, loose_in, loose_key
from orderscope.operators.measures import customer_lookup, logistics_measures
from orderscope.operators.territory import slice_territory

CUSTOMER_ATTRS = ("company_name", "region", "country")
PRODUCT_ATTRS = ("category_name", "product_name")
FACT_ATTRS = ("employee_last_name",)

# A calendar slicer node: (year,), (year, quarter) or (year, quarter, month name).
CalendarNode = tuple


def in_date_range(lo, hi, col: str = "order_date") -> Column:
    """Inclusive order-date range; null dates are never in it."""
    return F.col(col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))


def in_calendar_nodes(nodes: Sequence[CalendarNode], col: str = "order_date") -> Column:
    """True when the date lies under at least one node of the year → quarter →
    month-name hierarchy; a node covers every day below it. A plain number is a year."""
    if not nodes:
        raise ValueError("at least one calendar node is required")
    d = F.col(col)
    cond = None
    for node in nodes:
        node = node if isinstance(node, (tuple, list)) else (node,)
        if not 1 <= len(node) <= 3:
            raise ValueError(f"calendar node must be (year[, quarter[, month name]]): {node!r}")
        c = F.year(d) == int(node[0])
        if len(node) >= 2:
            c = c & (F.quarter(d) == int(node[1]))
        if len(node) == 3:
            c = c & (F.date_format(d, "MMMM") == str(node[2]))
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def calendar_sliced_sales(orders: DataFrame, nodes: Sequence[CalendarNode]) -> DataFrame:
    """Monthly net revenue and distinct orders of the lines under the chosen
    calendar nodes."""
    return (
        orders.where(in_calendar_nodes(nodes))
        .groupBy(year_month("order_date").alias("year_month"))
        .agg(F.sum("net_sales").alias("net_revenue"), F.count_distinct("order_id").alias("orders"))
    )


def slice_dimensions(
    lines: DataFrame, customers: DataFrame, products: DataFrame, filters: Mapping[str, Iterable[str | None]]
) -> DataFrame:
    """Lines passing every dimension filter (OR within a value set, AND across
    attributes). Only the dimensions a filter names are joined."""
    unknown = set(filters) - set(CUSTOMER_ATTRS) - set(PRODUCT_ATTRS) - set(FACT_ATTRS)
    if unknown:
        raise ValueError(f"unknown slicer attributes: {sorted(unknown)}")
    out = lines
    customer_attrs = [a for a in CUSTOMER_ATTRS if a in filters]
    product_attrs = [a for a in PRODUCT_ATTRS if a in filters]
    if customer_attrs:
        lookup = customer_lookup(customers).select("customer_key", *[F.col(a).alias(f"_c_{a}") for a in customer_attrs])
        out = out.withColumn("customer_key", loose_key("customer_id")).join(lookup, "customer_key", "left")
    if product_attrs:
        lookup = products.select("product_id", *[F.col(a).alias(f"_p_{a}") for a in product_attrs])
        out = out.join(lookup, "product_id", "left")
    for a, values in filters.items():
        col = F.col(f"_c_{a}") if a in CUSTOMER_ATTRS else F.col(f"_p_{a}") if a in PRODUCT_ATTRS else F.col(a)
        vals = list(values)
        if not vals:
            raise ValueError(f"slicer {a!r} needs at least one value")
        out = out.where(loose_in(col, vals))
    return out


def dimension_sliced_sales(
    lines: DataFrame, customers: DataFrame, products: DataFrame, filters: Mapping[str, Iterable[str | None]]
) -> DataFrame:
    """Gross and net revenue, distinct orders and average order value of the
    lines passing the dimension slicers."""
    kept = slice_dimensions(lines, customers, products, filters)
    return kept.agg(
        F.sum("gross_sales").alias("gross_revenue"),
        F.sum("net_sales").alias("net_revenue"),
        F.count_distinct("order_id").alias("orders"),
    ).select(
        "gross_revenue",
        "net_revenue",
        "orders",
        F.try_divide(F.col("net_revenue"), F.nullif(F.col("orders"), F.lit(0))).alias("avg_order_value"),
    )


def flag_sliced_logistics(
    lines: DataFrame,
    flags: Iterable[bool | None],
    discounts: Iterable[float | None] | None = None,
    shipper_names: Iterable[str | None] | None = None,
    delays: Iterable[int | None] | None = None,
) -> DataFrame:
    """The logistics card under fact slicers. Order counts, their rate and the
    delayed revenue override the on-time flag slicer; the mean late delay
    respects it."""
    flags = list(flags)
    if not flags:
        raise ValueError("flags must be a non-empty subset of True, False and None")
    base = lines
    if discounts is not None:
        base = base.where(exact_in(F.col("discount"), list(discounts)))
    if shipper_names is not None:
        base = base.where(exact_in(F.col("shipper_name"), list(shipper_names)))
    if delays is not None:
        base = base.where(exact_in(F.col("shipping_delay_days"), list(delays)))
    flag_ok = exact_in(F.col("shipped_on_time_flag"), flags)
    return base.agg(*logistics_measures(base, delay_filter=flag_ok)).select(
        "on_time_orders", "late_orders", "on_time_rate", "avg_late_delay", "revenue_impacted"
    )


FACT_SLICERS = ("discount", "shipper_name", "shipping_delay_days")


@dataclass(frozen=True)
class Slice:
    """A dashboard filter context: calendar slicers, the on-time flag slicer,
    other fact slicers, dimension slicers and territory slicers, kept apart so
    a measure can drop a part (customer measures drop the calendar; delivery
    counts drop the flag).

    ``dimensions`` maps customer, product or employee attributes to value sets
    (loose comparison); ``facts`` maps discount, shipper_name or
    shipping_delay_days to value sets (exact). ``None`` selects blanks."""

    date_range: tuple | None = None
    calendar_nodes: tuple = ()
    flags: tuple | None = None
    facts: Mapping[str, Sequence] = field(default_factory=dict)
    dimensions: Mapping[str, Sequence[str | None]] = field(default_factory=dict)
    regions: tuple = ()
    territories: tuple = ()

    def without_calendar(self) -> Slice:
        return replace(self, date_range=None, calendar_nodes=())

    def without_flags(self) -> Slice:
        return replace(self, flags=None)

    def calendar_predicate(self) -> Column:
        cond = F.lit(True)
        if self.date_range is not None:
            cond = cond & F.coalesce(in_date_range(*self.date_range), F.lit(False))
        if self.calendar_nodes:
            cond = cond & in_calendar_nodes(self.calendar_nodes)
        return cond

    def apply(self, lines: DataFrame, star) -> DataFrame:
        """The line-level fact narrowed by every part of the slice. ``star``
        supplies the customer, product, territory and bridge tables."""
        unknown = set(self.facts) - set(FACT_SLICERS)
        if unknown:
            raise ValueError(f"unknown fact slicers: {sorted(unknown)}")
        out = lines.where(self.calendar_predicate())
        for col, values in self.facts.items():
            out = out.where(exact_in(F.col(col), list(values)))
        if self.flags is not None:
            out = out.where(exact_in(F.col("shipped_on_time_flag"), list(self.flags)))
        if self.dimensions:
            out = slice_dimensions(out, star.dim_customer, star.dim_product, self.dimensions).select(*lines.columns)
        if self.regions or self.territories:
            out = slice_territory(out, star.dim_territory, star.bridge, self.regions, self.territories)
        return out
