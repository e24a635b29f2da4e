"""Dashboard measures, lifecycle series, territory attribution and slicers
against their independent SQL, on the small data set and on the table copy with
nulls, repeats and malformed values."""

from __future__ import annotations

import pytest

from orderscope.operators import dashboard_sql as sql
from orderscope.plans import dashboard as q
from tests.compare import assert_same

CASES = [
    (q.overview_card, sql.OVERVIEW_CARD, None),
    (q.metric_by_period, sql.METRIC_BY_PERIOD, ["level", "year", "year_month"]),
    (q.metric_by_country, sql.METRIC_BY_COUNTRY, ["level", "country", "company_name"]),
    (q.metric_by_category, sql.METRIC_BY_CATEGORY, ["level", "category_name", "product_name"]),
    (q.aov_by_category, sql.AOV_BY_CATEGORY, ["level", "category_name", "product_name"]),
    (q.aov_by_period, sql.AOV_BY_PERIOD, ["level", "year", "year_month"]),
    (q.product_mix, sql.PRODUCT_MIX, ["level", "category_name", "product_name"]),
    (q.sales_metric_selector, sql.SALES_METRIC_SELECTOR, ["year_month", "metric"]),
    (q.territory_performance, sql.TERRITORY_PERFORMANCE, ["territory_description"]),
    (q.revenue_by_territory, sql.REVENUE_BY_TERRITORY, ["level", "region_id", "territory_id"]),
    (q.orders_by_territory, sql.ORDERS_BY_TERRITORY, ["level", "region_id", "territory_id"]),
    (q.on_time_vs_target, sql.ON_TIME_VS_TARGET, None),
    (q.logistics_card, sql.LOGISTICS_CARD, None),
    (q.delay_by_month, sql.DELAY_BY_MONTH, ["year_month"]),
    (q.delay_by_shipper, sql.DELAY_BY_SHIPPER, ["shipper_name"]),
    (q.revenue_by_delay_days, sql.REVENUE_BY_DELAY_DAYS, ["shipping_delay_days"]),
    (q.seller_revenue_history, sql.SELLER_REVENUE_HISTORY, ["year_month", "employee_last_name"]),
    (q.revenue_by_seller, sql.REVENUE_BY_SELLER, ["level", "employee_title", "employee_last_name"]),
    (q.customer_card, sql.CUSTOMER_CARD, None),
    (q.customer_metric_selector, sql.CUSTOMER_METRIC_SELECTOR, ["metric"]),
    (q.churn_trend, sql.CHURN_TREND, ["year_month"]),
    (q.active_customer_trend, sql.ACTIVE_CUSTOMER_TREND, ["year_month"]),
    (q.prior_month_active_customers, sql.PRIOR_MONTH_ACTIVE_CUSTOMERS, ["year_month"]),
    (q.retained_customers, sql.RETAINED_CUSTOMERS, ["year_month"]),
    (q.new_customers_by_month, sql.NEW_CUSTOMERS_BY_MONTH, ["year_month"]),
    (q.retention_rate, sql.RETENTION_RATE, ["year_month"]),
    (q.customers_by_inactivity_band, sql.CUSTOMERS_BY_INACTIVITY_BAND, ["band"]),
    (q.customers_by_order_band, sql.CUSTOMERS_BY_ORDER_BAND, ["band"]),
    (q.date_sliced_customer_card, sql.DATE_SLICED_CUSTOMER_CARD, None),
    (q.territory_sliced_sales, sql.TERRITORY_SLICED_SALES, None),
    (q.calendar_sliced_sales, sql.CALENDAR_SLICED_SALES, ["year_month"]),
    (q.dimension_sliced_sales, sql.DIMENSION_SLICED_SALES, None),
    (q.flag_sliced_logistics, sql.FLAG_SLICED_LOGISTICS, None),
]


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
@pytest.mark.parametrize("query,expected_sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, duck_cache, request, dataset, query, expected_sql, keys):
    source_dir = request.getfixturevalue(dataset)
    assert_same(query(spark, source_dir), duck_cache(source_dir).sql(expected_sql), keys)
