"""Queries with parameters or approximate answers, checked against brute-force
computations over the collected line-level fact of the small data set."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from orderscope.functions.histogram import equal_width_histogram
from orderscope.operators import lifecycle as lc
from orderscope.operators import measures as m
from orderscope.operators import report as r
from orderscope.operators import slicing as sl
from orderscope.operators import territory as tr
from orderscope.plans import load_star


@pytest.fixture(scope="module")
def star(spark, odd):
    return load_star(spark, odd)


@pytest.fixture(scope="module")
def fact(star):
    return [row.asDict() for row in star.lines.collect()]


def loose(v):
    return None if v is None else v.rstrip(" ").lower()


def totals(rows):
    net = sum(r["net_sales"] for r in rows) if rows else None
    orders = len({r["order_id"] for r in rows})
    return net, orders


def test_calendar_nodes(star, fact):
    nodes = [(2022,), (2023, 2), (2024, 4, "November")]
    got = {r["year_month"]: (r["net_revenue"], r["orders"]) for r in sl.calendar_sliced_sales(star.orders, nodes).collect()}

    def keep(d):
        if d is None:
            return False
        q = (d.month - 1) // 3 + 1
        return d.year == 2022 or (d.year, q) == (2023, 2) or (d.year, q, d.strftime("%B")) == (2024, 4, "November")

    groups = defaultdict(list)
    for row in fact:
        if keep(row["order_date"]):
            groups[row["order_date"].strftime("%Y-%m")].append(row)
    assert set(got) == set(groups)
    for ym, rows in groups.items():
        net, orders = totals(rows)
        assert got[ym][0] == pytest.approx(net) and got[ym][1] == orders


def test_dimension_slicers_with_blank(spark, star, fact):
    # Where loose ids collide, the smallest exact id wins.
    ordered = sorted(star.dim_customer.collect(), key=lambda c: c["customer_id"], reverse=True)
    customers = {loose(c["customer_id"]): c.asDict() for c in ordered}
    products = {p["product_id"]: p.asDict() for p in star.dim_product.collect()}
    filters = {"region": [None, "north "], "category_name": ["hot drinks", "Cheese and Dairy"]}
    got = sl.dimension_sliced_sales(star.lines, star.dim_customer, star.dim_product, filters).collect()[0]

    def passes(row):
        cust = customers.get(loose(row["customer_id"])) or {}
        prod = products.get(row["product_id"]) or {}
        region_ok = cust.get("region") is None or loose(cust.get("region")) == "north"
        cat_ok = loose(prod.get("category_name")) in {"hot drinks", "cheese and dairy"}
        return region_ok and cat_ok

    kept = [row for row in fact if passes(row)]
    net, orders = totals(kept)
    assert got["orders"] == orders and got["net_revenue"] == pytest.approx(net)


def test_territory_slicer(star, fact):
    territories = star.dim_territory.collect()
    chosen = {t["territory_id"] for t in territories if loose(t["region_description"]) in {"coastal", "lakes"}}
    employees = {b["employee_id"] for b in star.bridge.collect() if b["territory_id"] in chosen}
    got = tr.territory_sliced_sales(star.orders, star.dim_territory, star.bridge, regions=["COASTAL", "Lakes "]).collect()[0]
    net, orders = totals([row for row in fact if row["employee_id"] in employees])
    assert got["orders"] == orders and got["net_revenue"] == pytest.approx(net)


def test_flag_slicer_overrides_counts_but_not_mean_delay(star, fact):
    got = sl.flag_sliced_logistics(star.lines, flags=[True], shipper_names=["Brisk Freight", None]).collect()[0]
    base = [row for row in fact if row["shipper_name"] in ("Brisk Freight", None)]
    late = {row["order_id"] for row in base if row["shipped_on_time_flag"] is False}
    assert got["late_orders"] == len(late)
    assert got["avg_late_delay"] is None
    both = sl.flag_sliced_logistics(star.lines, flags=[True, False], shipper_names=["Brisk Freight", None]).collect()[0]
    delays = [row["shipping_delay_days"] for row in base if row["shipped_on_time_flag"] is False and row["shipping_delay_days"] is not None]
    assert both["avg_late_delay"] == pytest.approx(sum(delays) / len(delays))


def test_date_sliced_card_anchor(star, fact):
    lo, hi = dt.date(2023, 1, 1), dt.date(2023, 3, 31)
    got = lc.date_sliced_customer_card(star.orders, lo.isoformat(), hi.isoformat()).collect()[0]
    buys = defaultdict(set)
    for row in fact:
        if row["customer_id"] is not None and row["order_date"] is not None:
            buys[loose(row["customer_id"])].add(row["order_date"])
    r_date = max(row["order_date"] for row in fact if row["order_date"] and lo <= row["order_date"] <= hi)
    prior_month = (r_date.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    in_m = {c for c, ds in buys.items() if any((d.year, d.month) == (r_date.year, r_date.month) for d in ds)}
    in_p = {c for c, ds in buys.items() if any((d.year, d.month) == (prior_month.year, prior_month.month) for d in ds)}
    assert got["retention_rate"] == pytest.approx(len(in_m & in_p) / len(in_p) if in_p else 0.0)


def test_approx_active_customers_within_bound(star):
    exact = {r["year_month"]: r["active_customers"] for r in lc.active_customer_trend(star.orders, star.dim_calendar).collect()}
    approx = {r["year_month"]: r["active_customers"] for r in lc.approx_active_customers_by_month(star.orders, star.dim_calendar).collect()}
    assert set(exact) == set(approx)
    for ym, n in exact.items():
        assert (approx[ym] == 0) == (n == 0)
        assert abs(approx[ym] - n) <= 0.05 * n


def test_approx_quantiles_rank_bound(star):
    recency = r.customer_recency(star.orders)
    values = sorted(row["days_inactive"] for row in recency.collect() if row["days_inactive"] is not None)
    n = len(values)
    for row in lc.approx_inactivity_quantiles(recency).collect():
        assert row["days_inactive"] in values
        ranks = [i + 1 for i, v in enumerate(values) if v == row["days_inactive"]]
        assert min(abs(k - row["p"] * n) for k in ranks) <= 0.01 * n + 1


def test_sales_metric_selector_positions(star):
    rows = m.sales_metric_selector(star.orders, ["orders", "net_revenue"]).collect()
    assert {(r["metric"], r["position"]) for r in rows} == {("net_revenue", 1), ("orders", 3)}
    with pytest.raises(ValueError):
        m.sales_metric_selector(star.orders, ["margin"])


def test_customer_metric_selector_subset(star):
    card = lc.customer_card(star.orders).collect()[0]
    rows = lc.customer_metric_selector(star.orders, ["new_customers"]).collect()
    assert [(r["metric"], r["position"], r["value"]) for r in rows] == [("new_customers", 3, card["new_customers"])]


def test_money_labels_follow_python_formatting(spark):
    values = [0.0, 1.25, 999.5, 1250.0, 999_999.0, 1_234_567.0, -1500.0, -12.5, 2_500_000.0, 1_050.0]
    df = spark.createDataFrame([(v,) for v in values], "revenue double")
    labels = {row["revenue"]: row["label"] for row in r.revenue_labels(df.withColumn("month", df.revenue.cast("string"))).collect()}

    def expected(v):
        if abs(v) >= 1e6:
            return f"R$ {v / 1e6:.1f}M"
        if abs(v) >= 1e3:
            return f"R$ {v / 1e3:.1f}K"
        return f"R$ {v:,.0f}"

    assert labels == {v: expected(v) for v in values}
    assert labels[999_999.0] == "R$ 1000.0K"


def test_histogram_edges(spark):
    same = spark.createDataFrame([(5,), (5,), (5,)], "x int")
    rows = equal_width_histogram(same, "x", 40, "n").collect()
    assert [(r["bin"], r["bin_start"], r["bin_end"], r["n"]) for r in rows] == [(1, 5.0, 5.0, 3)]
    empty = spark.createDataFrame([(None,)], "x int")
    assert equal_width_histogram(empty, "x", 40, "n").count() == 0
    spread = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, 10]], "x int")
    counts = {r["bin"]: r["n"] for r in equal_width_histogram(spread, "x", 4, "n").collect()}
    assert counts == {1: 3, 2: 1, 3: 0, 4: 1}


def test_date_parsing_is_strict(spark):
    # Made-up date texts, valid and malformed.
    texts = {
        "2024-01-05": dt.date(2024, 1, 5), "2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None,
        "2023-02-30": None, "2021/03/05": None, "2021-3-5": None, "0000-00-00": None, " 2024-01-05": None,
        "2024-01-05 ": None, "2024-01-5 ": None, "N/A": None, "05.11.2022": None, "2020-13-01": None,
        "2024-01-0a": None, "2024-01-05T1": None, None: None,
    }
    from orderscope.functions.dates import parse_date

    df = spark.createDataFrame([(k,) for k in texts], "s string")
    got = {row["s"]: row["d"] for row in df.select("s", parse_date("s").alias("d")).collect()}
    assert got == texts
