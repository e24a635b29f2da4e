"""Report analyses against their independent SQL on the small data set and on
the table copy with nulls, repeats and malformed values."""

from __future__ import annotations

import pytest

from orderscope.operators import report_sql as sql
from orderscope.plans import report as q
from tests.compare import assert_same

CASES = [
    (q.executive_kpis, sql.EXECUTIVE_KPIS, None),
    (q.monthly_revenue, sql.MONTHLY_REVENUE, ["month"]),
    (q.revenue_by_category, sql.REVENUE_BY_CATEGORY, ["category_name"]),
    (q.product_mix_kpis, sql.PRODUCT_MIX_KPIS, None),
    (q.order_discount_profile, sql.ORDER_DISCOUNT_PROFILE, ["order_id"]),
    (q.order_averages, sql.ORDER_AVERAGES, None),
    (q.customer_recency, sql.CUSTOMER_RECENCY, ["customer_id"]),
    (q.churn_kpis, sql.CHURN_KPIS, None),
    (q.inactivity_summary, sql.INACTIVITY_SUMMARY, None),
    (q.inactivity_histogram, sql.INACTIVITY_HISTOGRAM, ["bin"]),
    (q.salesperson_performance, sql.SALESPERSON_PERFORMANCE, ["salesperson"]),
    (q.logistics_line_kpis, sql.LOGISTICS_LINE_KPIS, None),
    (q.early_late_averages, sql.EARLY_LATE_AVERAGES, None),
    (q.delay_histogram, sql.DELAY_HISTOGRAM, ["bin"]),
    (q.sla_status, sql.SLA_STATUS, None),
    (q.executive_summary, sql.EXECUTIVE_SUMMARY, None),
    (q.top_products, sql.TOP_PRODUCTS, ["position"]),
    (q.top_salespersons, sql.TOP_SALESPERSONS, ["position"]),
    (q.revenue_leaders, sql.REVENUE_LEADERS, ["leader"]),
    (q.latest_month_revenue, sql.LATEST_MONTH_REVENUE, None),
    (q.revenue_labels, sql.REVENUE_LABELS, ["month"]),
]


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
@pytest.mark.parametrize("query,expected_sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, duck_cache, request, dataset, query, expected_sql, keys):
    source_dir = request.getfixturevalue(dataset)
    assert_same(query(spark, source_dir), duck_cache(source_dir).sql(expected_sql), keys)
