"""Order lines and headers that never reach the sales lines, with the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rejected_order_lines(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line that breaks a rule, its columns unchanged, with all its ``reasons``.

    ``orders`` are the cleaned headers. Rejected lines and those that the sales lines are made
    from together are exactly ``order_details``; repeated rows stay repeated. Values that are
    not of their column's type count as missing."""
    known = orders.select(F.col("order_id").alias("known_order")).distinct()
    number = {c: F.col(c).try_cast(t) for c, t in
              dict(order_id="bigint", product_id="bigint", quantity="bigint", unit_price="double", discount="double").items()}
    rules = {
        "no order id": number["order_id"].isNull(),
        "unknown order": number["order_id"].isNotNull() & F.col("known_order").isNull(),
        "no product id": number["product_id"].isNull(),
        "bad quantity": ~F.coalesce(number["quantity"] > 0, F.lit(False)),
        "bad price": ~F.coalesce(number["unit_price"] >= 0, F.lit(False)),
        "bad discount": ~F.coalesce(number["discount"].between(0, 1), F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in rules.items()]))
    return order_details.join(known, number["order_id"] == F.col("known_order"), "left") \
        .select(*order_details.columns, reasons.alias("reasons")).where(F.size("reasons") > 0)


def headers_without_id(order_headers: DataFrame) -> DataFrame:
    """Headers that cleaning drops, unchanged."""
    return order_headers.where(F.col("order_id").try_cast("bigint").isNull())


REJECTED_ORDER_LINES = """
SELECT d.*, list_filter([
  CASE WHEN d.order_id IS NULL THEN 'no order id' END,
  CASE WHEN d.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) THEN 'unknown order' END,
  CASE WHEN product_id IS NULL THEN 'no product id' END,
  CASE WHEN coalesce(quantity, 0) <= 0 THEN 'bad quantity' END,
  CASE WHEN coalesce(unit_price, -1) < 0 THEN 'bad price' END,
  CASE WHEN discount IS NULL OR discount < 0 OR discount > 1 THEN 'bad discount' END], lambda x: x IS NOT NULL) AS reasons
FROM order_details d WHERE len(reasons) > 0"""
