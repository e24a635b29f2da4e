"""Deliveries merged into stored sales lines: any split and order gives one result."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderscope.sources.sales_store import SalesStore
from tests import fixtures

HEADERS = [*fixtures.ORDERS,
           ("4", "D", "2", "2024-03-17", "2024-04-14", "2024-04-20", "3"),  # order 4, sent again with its ship date
           ("1", "A", "1", "2023-05-10", "2023-06-07", None, "1")]  # an old copy of order 1 that comes late


@pytest.fixture(scope="module")
def tables(spark):
    headers = spark.createDataFrame([h + (None,) * 7 for h in HEADERS], ", ".join(f"{c} string" for c in fixtures.HEADER_COLUMNS))
    return headers, fixtures.tables(spark)["order_details"]


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def new_store(spark):
    return SalesStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), part_orders=3)


@pytest.fixture(scope="module")
def at_once(spark, tables):
    store = new_store(spark)
    assert store.merge("all", *tables)
    return store


def test_values(at_once):
    lines = at_once.sales_lines().collect()
    assert sorted(r["order_id"] for r in lines) == [1, 2, 3, 4, 5, 5, 6, 7]
    by_id = {r["order_id"]: r for r in lines}
    assert str(by_id[4]["shipped_date"]) == "2024-04-20" and by_id[4]["shipping_delay_days"] == 6 and by_id[4]["shipped_on_time_flag"] is False
    assert str(by_id[1]["shipped_date"]) == "2023-05-20"
    assert by_id[2]["gross_sales"] == 100 and by_id[2]["net_sales"] == 90
    assert [r["order_id"] for r in at_once.waiting_lines().collect()] == [99]


@pytest.mark.parametrize("order", ["headers last", "newest first", "mixed"])
def test_any_split_and_order_gives_the_same_lines(spark, tables, at_once, order):
    headers, lines = tables
    low = F.coalesce(F.col("order_id").cast("int") < 5, F.lit(True))
    none = headers.limit(0), lines.limit(0)
    shipped = F.col("shipped_date").isNull()
    deliveries = {
        "headers last": [(none[0], lines), (headers, none[1])],
        "newest first": [(headers.where(~low), lines.where(~low)), (headers.where(low), lines.where(low))],
        "mixed": [(headers.where(~shipped), lines.where(low)), none, (headers.where(shipped), lines.where(~low))],
    }[order]
    store = new_store(spark)
    for i, (h, d) in enumerate(deliveries):
        assert store.merge(str(i), h, d)
        assert not store.merge(str(i), h, d)
    assert rows(store.sales_lines()) == rows(at_once.sales_lines())


def test_only_parts_with_delivered_orders_are_rewritten(spark, tables):
    headers, lines = tables
    store = new_store(spark)
    store.merge("first", headers, lines)
    store.merge("second", headers.where("order_id = 4"), lines.limit(0))
    assert store.log()[-1]["touched"] == [1]


def test_a_large_part_is_written_by_several_tasks(spark, tmp_path):
    headers = spark.range(20_000).selectExpr("cast(id as string) order_id", *[f"'2024-01-01' {c}" if c.endswith("date") else f"uuid() {c}" for c in fixtures.HEADER_COLUMNS if c != "order_id"])
    store = SalesStore(spark, str(tmp_path / "store"), part_orders=1_000_000)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64KB")
    try:
        store.merge("all", headers, fixtures.tables(spark)["order_details"].limit(0))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "store" / "headers").glob("*/part=0/*.parquet"))) > 1


def test_a_stopped_delivery_changes_nothing_and_can_be_repeated(spark, tables, at_once, monkeypatch):
    headers, lines = tables
    store = new_store(spark)
    store.merge("first", headers.where("order_id < 5"), lines)
    before, write = rows(store.sales_lines()), SalesStore._write

    def stop(self, df, name, folder):
        if name == "lines":
            raise RuntimeError("stopped")
        return write(self, df, name, folder)

    monkeypatch.setattr(SalesStore, "_write", stop)
    with pytest.raises(RuntimeError):
        store.merge("second", headers, lines.limit(0))
    assert rows(store.sales_lines()) == before
    monkeypatch.setattr(SalesStore, "_write", write)
    assert store.merge("second", headers, lines.limit(0))
    assert rows(store.sales_lines()) == rows(at_once.sales_lines())
