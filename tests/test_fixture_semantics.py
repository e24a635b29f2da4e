"""Hand-checked values on the made-up order system of ``tests/fixtures.py``,
where the dashboard's and the report's versions of each figure disagree."""

from __future__ import annotations

import pytest

from orderscope.operators import lifecycle as lc
from orderscope.operators import measures as m
from orderscope.operators import report as r
from orderscope.operators import territory as tr
from orderscope.operators.star import Star
from tests import fixtures


@pytest.fixture(scope="module")
def star(spark):
    return Star(fixtures.tables(spark))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def by(df, key, value):
    return {row[key]: row[value] for row in df.collect()}


def test_cleaning_and_join_counts(star):
    assert star.orders_clean.count() == 7
    assert star.order_details_clean.count() == 9
    assert star.sales_line.count() == 8
    assert star.lines.count() == 8


def test_sales_measures(star):
    card = one(m.overview_card(star.orders, lc.as_of(star.orders)))
    assert card["net_revenue"] == pytest.approx(310)
    assert card["gross_revenue"] == pytest.approx(350)
    assert card["orders"] == 7
    assert card["active_customers"] == 4


def test_logistics_card(star):
    card = one(m.logistics_card(star.orders))
    assert (card["on_time_orders"], card["late_orders"]) == (3, 3)
    assert card["on_time_rate"] == pytest.approx(0.5)
    assert card["avg_late_delay"] == pytest.approx(14 / 3)
    assert card["revenue_impacted"] == pytest.approx(120)


def test_line_logistics_and_early_late(star):
    kpis = one(r.logistics_line_kpis(star.orders))
    assert kpis["on_time_lines"] == 3
    assert kpis["on_time_pct"] == pytest.approx(37.5)
    assert kpis["avg_delay"] == pytest.approx(-4.5)
    assert kpis["delayed_revenue"] == pytest.approx(80)
    averages = one(r.early_late_averages(star.orders))
    assert averages["avg_early_delay"] == pytest.approx(-20.5)
    assert averages["avg_late_delay"] == pytest.approx(14 / 3)


def test_recency_and_report_churn(star):
    recency = r.customer_recency(star.orders)
    assert by(recency, "customer_id", "days_inactive") == {"A": 0, "B": 228, "C": 180, "D": 90, "E": 26}
    churn = one(r.churn_kpis(recency))
    assert (churn["customers"], churn["at_risk_customers"], churn["new_customers"]) == (5, 3, 1)
    assert churn["retention_rate_pct"] == pytest.approx(40.0)
    summary = one(r.inactivity_summary(recency))
    assert summary["at_risk_pct"] == pytest.approx(40.0)
    assert summary["median_days_inactive"] == pytest.approx(90.0)


def test_dashboard_customer_card(star):
    card = one(lc.customer_card(star.orders))
    assert card == pytest.approx({"active_customers": 4, "new_customers": 4, "at_risk_customers": 1, "retention_rate": 0.5})


def test_monthly_series(star):
    cal = star.dim_calendar
    assert by(lc.active_customer_trend(star.orders, cal), "year_month", "active_customers")["2024-04"] == 3
    assert by(lc.churn_trend(star.orders, cal), "year_month", "lost_customers")["2024-06"] == 3
    prior = by(lc.prior_month_active_customers(star.orders, cal), "year_month", "prior_active")
    retained = by(lc.retained_customers(star.orders, cal), "year_month", "retained")
    rate = by(lc.retention_rate(star.orders, cal), "year_month", "retention_rate")
    assert (prior["2024-06"], retained["2024-06"], rate["2024-06"]) == (2, 1, 0.5)
    new = by(lc.new_customers_by_month(star.orders, cal), "year_month", "new_customers")
    assert sum(new.values()) == 5 and new["2023-05"] == 1


def test_bands(star):
    inactivity = by(lc.customers_by_inactivity_band(star.orders), "band", "customers")
    assert [inactivity[k] for k in sorted(inactivity)] == [2, 0, 1, 1, 1]
    orders = by(lc.customers_by_order_band(star.orders), "band", "customers")
    assert [orders[k] for k in sorted(orders)] == [4, 1, 0, 0, 0]


def test_territory_attribution(star):
    perf = by(tr.territory_performance(star.orders, star.dim_territory, star.bridge), "territory_description", "net_revenue")
    assert perf == pytest.approx({"Port": 180, "Hill": 270})
    revenue = {
        (row["level"], row["territory_id"], row["region_id"]): row["net_revenue"]
        for row in tr.revenue_by_territory(star.orders, star.dim_territory, star.bridge).collect()
    }
    assert revenue[("total", None, None)] == pytest.approx(270)
    assert revenue[("region", None, 1)] == pytest.approx(180)
    assert revenue[("territory", "003", 2)] == pytest.approx(270)


def test_lenient_fact_keeps_every_line(star):
    from orderscope.operators.clean import fact_sales_lenient

    lenient = fact_sales_lenient(star["order_details"], star["order_headers"])
    assert lenient.count() == len(fixtures.LINES)
    orphan = [row for row in lenient.collect() if row["order_id"] == 99][0]
    assert orphan["shipping_delay_days"] == 0 and orphan["shipped_on_time_flag"] == 1


def test_bands_under_a_product_slicer_keep_every_buyer(star):
    sliced = star.lines.where("product_id = 1")
    asof = lc.as_of(star.lines)
    inactivity = by(lc.customers_by_inactivity_band(sliced, asof, population=star.lines), "band", "customers")
    assert [inactivity[k] for k in sorted(inactivity)] == [1, 1, 0, 1, 2]
    orders = by(lc.customers_by_order_band(sliced, population=star.lines), "band", "customers")
    assert [orders[k] for k in sorted(orders)] == [2, 3, 0, 0, 0]
