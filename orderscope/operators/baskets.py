"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_bundles(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Every pair of different products that at least one order holds, ``product_a`` having
    the smaller id, with the orders that hold both, those that hold each, and ``lift``: how
    many times more orders hold both than chance alone would give.

    Only lines of known orders count. An order is reduced to its set of products, so repeated
    lines and headers change nothing, and pairs are summed before they are shuffled: what
    moves is bounded by the pairs of products, not by the orders.
    """
    known = orders.select("order_id").distinct()
    baskets = details.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")) \
        .join(known, "order_id", "left_semi").select("products")
    # One pass counts pairs, single products (as pairs with themselves) and all orders (a null pair).
    pairs = F.expr("""concat(array(struct(cast(null as bigint) as a, cast(null as bigint) as b)),
        flatten(transform(products, (x, i) -> transform(slice(products, i + 1, size(products)), y -> struct(x as a, y as b)))))""")
    counts = baskets.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    single = counts.where("a = b")
    of = {c: single.select(F.col("a").alias(f"product_{c}"), F.col("n").alias(f"orders_{c}")) for c in "ab"}
    total = counts.where("a is null").agg(F.max("n")).scalar()
    return counts.where("a < b").select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("n").alias("orders_together")) \
        .join(of["a"], "product_a").join(of["b"], "product_b") \
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * total.cast("double") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
