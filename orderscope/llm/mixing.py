"""Mixing text sources to target weights.

Each source gets a share of the corpus by weight, at most a given number of
epochs of its own text. Rows are ordered by a random-looking hash inside their
source. Whole epochs come first; for the rest, word counts are summed over hash
ranges, prefix sums over the ranges find the one in which the budget ends, and a
prefix sum inside it finds the row. Only totals and one range per source are
ever sorted, so a source with most of the rows costs no more than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.shared import SPACE, stored, word_count

#: No source is repeated more often than this.
EPOCHS = 3
#: Rows per hash range, on average.
RANGE_ROWS = 1024


def sized(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``size`` (words, 0 for null) and ``draw``, a hash of key and
    text that orders rows at random; only exact copies share it."""
    return docs.withColumns({"size": word_count(text), "draw": F.xxhash64(F.lit("mix"), F.col(key), F.col(text))})


def targets(rows: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """Per source: ``source_size``, ``n`` rows and ``target`` words.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating. A target
    stops at ``epochs`` times the source's size and the excess goes to the others
    by weight: every target is the lesser of that cap and weight times one common
    level, found over sources ordered by the level at which they reach their cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")) \
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1) \
        .withColumn("cap", F.lit(epochs) * F.col("source_size"))
    whole = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(filled), F.lit(0))) \
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filled), F.lit(0)))
    # The first source in that order that its level does not fill sets the level of all.
    return sizes.withColumns({"level": level, "place": F.row_number().over(by_cap)}) \
        .withColumn("level", F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct("place", "level"))).over(whole)["level"]) \
        .select("source", "source_size", "n", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def cuts(rows: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """``targets`` with where each source's mix ends: ``full`` epochs, then all rows
    with a ``draw`` below ``cut``, then ``cut_words`` of the ``cut_size`` words at it
    (null if the budget ends with an epoch)."""
    per_source = stored(targets(rows, epochs)
                        .withColumn("full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                        .withColumn("rest", F.round(F.col("target") - F.col("full") * F.col("source_size")).cast("long")))
    ranges = F.ceil(F.col("n") / RANGE_ROWS)
    placed = rows.select(F.col("source").alias("s"), "draw", "size") \
        .join(per_source, F.col("s").eqNullSafe(F.col("source"))) \
        .select("source", "draw", "size", "rest", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * ranges).alias("range"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = placed.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest")) \
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))) \
        .where("before < rest and rest <= before + words") \
        .select(F.col("source").alias("s"), F.col("range").alias("r"), "before")
    inside = placed.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))) \
        .groupBy("source", "draw").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"), F.first("before").alias("before"))
    up_to = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    ends = inside.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(up_to), F.lit(0))) \
        .where("before < rest and rest <= before + words") \
        .select(F.col("source").alias("s"), F.col("draw").alias("cut"), F.col("words").alias("cut_size"),
                (F.col("rest") - F.col("before")).alias("cut_words"))
    return stored(per_source.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "n", "rest"))


def with_shares(rows: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """Rows of ``sized`` with a struct ``mix``: ``source_size``, ``target`` (both of the
    row's source) and ``taken``, the words the mix takes from this row, repeats counted.

    A source's taken words add up to its target, rounded: the row at which the
    budget ends gives only its first words. Copies of that row share them. Empty
    texts are taken nowhere; without any word all targets are 0.
    """
    plan = cuts(rows, epochs).select(F.col("source").alias("_source"), F.struct(
        "source_size", "target", "full", "cut", "cut_size", "cut_words").alias("_plan"))
    part = F.when(F.col("draw") < F.col("_plan.cut"), F.col("size")) \
        .when(F.col("draw") == F.col("_plan.cut"), F.floor(F.col("_plan.cut_words") * F.col("size") / F.col("_plan.cut_size"))) \
        .otherwise(0)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("mix", F.struct(
        "_plan.source_size", "_plan.target", (F.col("_plan.full") * F.col("size") + part).cast("long").alias("taken"))) \
        .drop("_source", "_plan")


def mixed(docs: DataFrame, text: str = "text", key: str = "doc_id", epochs: int = EPOCHS) -> DataFrame:
    """The mix itself: each document as often as it is taken, with ``docs``' columns.
    The copy at which a source's budget ends is cut after its last taken word."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"), "source")
    shares = with_shares(sized(rows, "text", "key"), epochs)
    whole = F.when(F.col("size") > 0, F.floor(F.col("mix.taken") / F.col("size"))).otherwise(0).cast("int")
    rest = F.when(F.col("size") > 0, F.col("mix.taken") % F.col("size")).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"{SPACE[:-1]}*[^ \t-\r]+"), F.lit(0)), 1, F.col("words")), "")
    return shares.select("row", "text", F.explode(copies).alias("words")).select(*[
        F.when(F.col("words") == 0, F.col("text")).otherwise(cut).alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
