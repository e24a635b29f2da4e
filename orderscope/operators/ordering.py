"""Positions and running totals over all rows of a table in one global order.

A window without partitions would bring every row into one task. Here the rows are
dealt to tasks by ranges of the order and sorted there; the sizes (or sums) of the
ranges, one row each, are added up, and every row adds its place inside its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.sources.interim import stored

#: Spark numbers rows as partition << 33 | place in the partition.
_PLACE_BITS = 33


def _ranges(df: DataFrame, order: tuple[Column, ...]) -> DataFrame:
    """``df`` in ranges of ``order`` with ``_range`` and ``_place``, stored: a range's
    limits come from a sample, so a second evaluation could place rows differently."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.monotonically_increasing_id()
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_number", number)
    return stored(placed).withColumns({
        "_range": F.shiftright("_number", _PLACE_BITS), "_place": F.col("_number").bitwiseAND((1 << _PLACE_BITS) - 1)}).drop("_number")


def _before(ranges: DataFrame, amount: Column) -> DataFrame:
    """Per range, the total ``amount`` of all ranges before it. One row per range."""
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.groupBy("_range").agg(amount.alias("_amount")) \
        .select("_range", F.sum("_amount").over(earlier).alias("_before"))


def with_position(df: DataFrame, *order: Column, into: str = "position") -> DataFrame:
    """``df`` with ``into``, each row's place from 1 in ``order``. Rows that ``order``
    does not tell apart get different places in no particular order, so the order
    should end in a key."""
    ranges = _ranges(df, order)
    before = _before(ranges, F.count(F.lit(1)))
    return ranges.join(F.broadcast(before), "_range") \
        .withColumn(into, F.coalesce("_before", F.lit(0)) + F.col("_place") + 1).drop("_range", "_place", "_before")


def with_running_total(df: DataFrame, amount: str, *order: Column, into: str = "running_total") -> DataFrame:
    """``df`` with ``into``, the sum of ``amount`` over all rows up to and including each
    one in ``order``. ``order`` must tell all rows apart."""
    ranges = _ranges(df, order)
    before = _before(ranges, F.sum(amount))
    inside = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.withColumn(into, F.sum(amount).over(inside)).join(F.broadcast(before), "_range") \
        .withColumn(into, F.coalesce("_before", F.lit(0)) + F.col(into)).drop("_range", "_place", "_before")
