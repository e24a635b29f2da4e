"""Equal-width histogram over a numeric column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    values: DataFrame, col: str, bins: int, count_name: str, weight: str | None = None
) -> DataFrame:
    """Counts of ``col`` per equal-width bin between its minimum and maximum.

    Bin i (1..bins) covers [lo + (i-1)w, lo + iw) with w = (hi - lo) / bins; the
    last bin also holds hi. When lo = hi there is one bin holding every value.
    Empty bins are kept with 0; no rows when there is no non-null value. With
    ``weight``, each row counts that many times (a pre-aggregated input).

    Values are first reduced to distinct values with their counts; the bounds
    are one aggregate of that small table, attached once as scalar subqueries
    for binning, and the bin frame is generated from the same one-row aggregate."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    distinct = (
        values.select(F.col(col).cast("double").alias("v"), w.alias("w"))
        .where(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.sum("w").alias("w"))
    )
    bounds = distinct.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    width = (hi - lo) / F.lit(float(bins))

    def start(i: Column) -> Column:
        return lo + (i - 1) * width

    v = F.col("v")
    guess = F.least(F.greatest(F.floor((v - lo) / F.nullif(width, F.lit(0.0))) + 1, F.lit(1)), F.lit(bins)).cast("int")
    placed = distinct.select(
        "v", "w", bounds.select("lo").scalar().alias("lo"), bounds.select("hi").scalar().alias("hi")
    ).select("v", "w", "lo", "hi", F.when(lo == hi, F.lit(1)).otherwise(guess).alias("b"))
    # One step of correction each way makes membership follow the interval
    # definition exactly despite float rounding in the estimate.
    b = F.col("b")
    down = F.when((lo != hi) & (b > 1) & (v < start(b)), b - 1).otherwise(b)
    placed = placed.select("v", "w", "lo", "hi", down.alias("b"))
    up = F.when((lo != hi) & (b < bins) & (v >= start(b + 1)), b + 1).otherwise(b)
    counted = placed.select("w", up.alias("bin")).groupBy("bin").agg(F.sum("w").alias(count_name))
    frame = bounds.where(lo.isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.when(lo == hi, F.lit(1)).otherwise(F.lit(bins)))).alias("bin")
    )
    return frame.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        F.when(lo == hi, lo).otherwise(start(F.col("bin"))).alias("bin_start"),
        F.when(lo == hi, hi).otherwise(lo + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    )
