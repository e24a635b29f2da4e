"""Territory attribution through the employee-territory bridge.

A territory, region or the whole bridge is credited with the sales of every
employee who covers it. Revenue is first summed per employee (map-side partial
aggregation leaves one row per employee and task), then joined to the small
set of distinct (group, employee) pairs, so a line is never multiplied by the
number of territories its employee covers. Distinct orders are credited in the same
way (``credit``), exactly even if one order id is booked under several employees.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.keys import loose_in, loose_key
from orderscope.operators.credit import credited

_GROUP_KEYS = ("level", "region_id", "territory_id")


def _group_employees(territories: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct (level, region_id, territory_id, employee_id) for the three levels.
    Territory and region levels use bridge pairs whose territory exists; the
    total takes every bridged employee."""
    pairs = bridge.select("employee_id", "territory_id").join(
        territories.select("territory_id", "region_id"), "territory_id", "inner"
    )
    territory = pairs.select(F.lit("territory").alias("level"), "region_id", "territory_id", "employee_id")
    region = pairs.select(
        F.lit("region").alias("level"), "region_id", F.lit(None).cast("string").alias("territory_id"), "employee_id"
    )
    total = bridge.select(
        F.lit("total").alias("level"),
        F.lit(None).cast("bigint").alias("region_id"),
        F.lit(None).cast("string").alias("territory_id"),
        "employee_id",
    )
    return territory.unionByName(region).unionByName(total).distinct()


def _groups(territories: DataFrame) -> DataFrame:
    """Every group that must appear: each territory, each distinct region id of
    the territories (null included) and the total (one row from a global
    aggregate, present even without territories)."""
    t = territories.select(F.lit("territory").alias("level"), "region_id", "territory_id")
    r = territories.select(
        F.lit("region").alias("level"), "region_id", F.lit(None).cast("string").alias("territory_id")
    ).distinct()
    total = territories.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("bigint").alias("region_id"),
        F.lit(None).cast("string").alias("territory_id"),
    )
    return t.unionByName(r).unionByName(total)


def _attach(groups: DataFrame, credited: DataFrame, value: str, default) -> DataFrame:
    """Left join of group values onto every group, matching null keys too."""
    g, c = groups.alias("g"), credited.alias("c")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in _GROUP_KEYS]
    v = F.col(f"c.{value}")
    if default is not None:
        v = F.coalesce(v, F.lit(default))
    return g.join(c, cond, "left").select(*[F.col(f"g.{k}").alias(k) for k in _GROUP_KEYS], v.alias(value))


def revenue_by_territory(orders: DataFrame, territories: DataFrame, bridge: DataFrame) -> DataFrame:
    """Net revenue credited to each territory, region and the whole bridge; each
    employee's whole revenue counts once per group; null when nothing is credited."""
    per_employee = orders.groupBy("employee_id").agg(F.sum("net_sales").alias("net_revenue"))
    revenue = (
        _group_employees(territories, bridge)
        .join(per_employee, "employee_id", "inner")
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    return _attach(_groups(territories), revenue, "net_revenue", None)


def orders_by_territory(orders: DataFrame, territories: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct orders credited to each territory, region and the whole bridge;
    0 when nothing is credited."""
    counts = credited(orders, _group_employees(territories, bridge), _GROUP_KEYS).select(*_GROUP_KEYS, "orders")
    return _attach(_groups(territories), counts, "orders", 0).withColumn("orders", F.col("orders").cast("long"))


def territory_performance(orders: DataFrame, territories: DataFrame, bridge: DataFrame) -> DataFrame:
    """Net revenue and distinct orders per territory description (same-named
    territories merge, ignoring case and trailing spaces); a line counts once
    per description whatever the number of such territories its employee covers."""
    described = territories.select(
        "territory_id", loose_key("territory_description").alias("_k"), "territory_description"
    )
    shown = described.groupBy("_k").agg(F.min("territory_description").alias("territory_description"))
    covers = bridge.join(described.select("territory_id", "_k"), "territory_id", "inner").select("_k", "employee_id").distinct()
    return credited(orders, covers, ["_k"]).join(shown, "_k").select("territory_description", "net_revenue", "orders")


def revenue_by_territory_description(orders: DataFrame, territories: DataFrame, bridge: DataFrame, regions: Iterable[str | None]) -> DataFrame:
    """Net revenue per description of the territories in ``regions``, each line once per
    description. An employee counts only for those of their territories that are chosen."""
    chosen = territories.where(loose_in(F.col("region_description"), regions))
    return territory_performance(orders, chosen, bridge).select("territory_description", "net_revenue")


def slice_territory(
    fact: DataFrame,
    territories: DataFrame,
    bridge: DataFrame,
    regions: Iterable[str | None] = (),
    descriptions: Iterable[str | None] = (),
) -> DataFrame:
    """Rows of employees covering at least one chosen territory, each row kept
    once however many chosen territories the employee covers. A territory is
    chosen when it matches every non-empty set (OR within a set); values
    compare ignoring case and trailing spaces."""
    regions, descriptions = list(regions), list(descriptions)
    chosen = territories
    if regions:
        chosen = chosen.where(loose_in(F.col("region_description"), regions))
    if descriptions:
        chosen = chosen.where(loose_in(F.col("territory_description"), descriptions))
    employees = bridge.join(chosen.select("territory_id"), "territory_id", "left_semi").select("employee_id")
    return fact.join(employees, "employee_id", "left_semi")


def territory_sliced_sales(
    orders: DataFrame,
    territories: DataFrame,
    bridge: DataFrame,
    regions: Iterable[str | None] = (),
    descriptions: Iterable[str | None] = (),
) -> DataFrame:
    """Revenue, distinct orders and average order value of the employees who
    cover a chosen territory."""
    kept = slice_territory(orders, territories, bridge, regions, descriptions)
    return kept.agg(
        F.sum("net_sales").alias("net_revenue"),
        F.count_distinct("order_id").alias("orders"),
    ).select(
        "net_revenue",
        "orders",
        F.try_divide(F.col("net_revenue"), F.nullif(F.col("orders"), F.lit(0))).alias("avg_order_value"),
    )
