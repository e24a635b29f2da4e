"""The dashboard under its slicers. The selection tests headers (date, customer) and
products, so narrowing those source tables first must give the same charts."""

from __future__ import annotations

import datetime as dt

import pytest

from orderscope.operators import dashboard_sql as sql
from orderscope.operators.lifecycle import date_sliced_customer_trends
from orderscope.operators.slicing import Slice
from orderscope.operators.star import Star
from orderscope.plans import dashboard
from tests import fixtures
from tests.compare import _close, assert_same, rows_of_duck
from tests.conftest import duck_for

# Chart, its SQL, its level column if it has one, its group columns and its measures by column.
CHARTS = [
    ("overview_card", sql.OVERVIEW_CARD, False, [], dict(gross_revenue="gross_revenue", net_revenue="net_revenue", orders="orders", avg_order_value="avg_order_value")),
    ("metric_by_period", sql.METRIC_BY_PERIOD, True, ["year", "year_month"], dict(value="net_revenue")),
    ("metric_by_country", sql.METRIC_BY_COUNTRY, True, ["country", "company_name"], dict(value="net_revenue")),
    ("product_mix", sql.PRODUCT_MIX, True, ["category_name", "product_name"], dict(orders="orders", net_revenue="net_revenue")),
    ("revenue_by_seller", sql.REVENUE_BY_SELLER, True, ["employee_title", "employee_last_name"], dict(net_revenue="net_revenue")),
    ("territory_performance", sql.TERRITORY_PERFORMANCE, False, ["territory_description"], dict(net_revenue="net_revenue", orders="orders")),
    ("delay_by_month", sql.DELAY_BY_MONTH, False, ["year_month"], dict(late_orders="late_orders", avg_late_delay="avg_late_delay")),
    ("revenue_by_delay_days", sql.REVENUE_BY_DELAY_DAYS, False, ["shipping_delay_days"], dict(revenue_impacted="revenue_impacted")),
]


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_charts_match_narrowed_tables(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    con = duck_for(source_dir)
    con.sql("""CREATE TEMP TABLE chosen AS SELECT h.* FROM order_headers h
        LEFT JOIN (SELECT lower(rtrim(customer_id, ' ')) AS k, min_by(struct_pack(r := region), customer_id).r AS region FROM customers GROUP BY 1) c
        ON c.k = lower(rtrim(h.customer_id, ' '))
        WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date BETWEEN '2023-03-15' AND '2024-10-10'
          AND (region IS NULL OR lower(rtrim(region, ' ')) = 'sp')""")
    con.sql("""CREATE TEMP TABLE picked AS SELECT d.* FROM order_details d JOIN products p USING (product_id) JOIN categories c USING (category_id)
        WHERE lower(rtrim(category_name, ' ')) IN ('hot drinks', 'cold drinks')""")
    con.sql("CREATE OR REPLACE VIEW order_headers AS SELECT * FROM chosen")
    con.sql("CREATE OR REPLACE VIEW order_details AS SELECT * FROM picked")
    found = {tuple(r)[:5]: r["value"] for r in dashboard.sliced_dashboard(spark, source_dir).collect()}
    assert len({k[0] for k in found}) == 12
    for chart, query, has_level, groups, measures in CHARTS:
        names, rows = rows_of_duck(con.sql(query))
        expected = {}
        for row in (dict(zip(names, r)) for r in rows):
            keys = [None if row[g] is None else str(row[g]) for g in groups] + [None] * (2 - len(groups))
            expected |= {(chart, row["level"] if has_level else None, *keys, m): row[c] for c, m in measures.items()}
        own = {k: v for k, v in found.items() if k[0] == chart and k[4] in measures.values()}
        assert own.keys() == expected.keys(), chart
        assert all(_close(own[k], expected[k]) for k in own), chart


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_trends_match_independent_sql(spark, duck_cache, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    assert_same(dashboard.date_sliced_customer_trends(spark, source_dir), duck_cache(source_dir).sql(sql.DATE_SLICED_CUSTOMER_TRENDS))


def test_trends_by_hand(spark):
    star = Star(fixtures.tables(spark))
    found = {r["year_month"]: tuple(r)[1:] for r in date_sliced_customer_trends(star.orders, star.dim_calendar, "2024-05-06", "2024-06-14").collect()}
    # May from the 6th: C and D bought before and stay away; A's purchase of the 5th counts for neither side,
    # E is new. June until the 14th: A comes back on the 15th, which is past the slice but in the month.
    assert found == {"2024-05": (2, 4), "2024-06": (3, 4)}


def test_a_chart_takes_a_slicer(spark, tiny):
    whole = dashboard.metric_by_period(spark, tiny).where("year_month = '2024-02'").first()["value"]
    part = dashboard.metric_by_period(spark, tiny, slicer=Slice(date_range=(dt.date(2024, 2, 1), dt.date(2024, 2, 29)))).where("level = 'year'").first()
    assert part["value"] == pytest.approx(whole)
    assert dashboard.calendar_sliced_sales(spark, tiny, [2024]).count() == 12
