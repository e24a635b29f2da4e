"""Invariants that hold on any input, checked on the table copy with nulls,
repeats and malformed values, and plan shapes every query must keep."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from orderscope.functions.keys import loose_key
from orderscope.operators import lifecycle as lc
from orderscope.plans import load_star
from tests import test_dashboard_oracle, test_report_oracle


@pytest.fixture(scope="module")
def star(spark, odd):
    return load_star(spark, odd)


def test_amounts_add_up(star):
    bad = star.lines.where(F.abs(F.col("gross_sales") - F.col("net_sales") - F.col("discount_value")) > 1e-6)
    assert bad.count() == 0


def test_fact_keeps_sales_line_rows(star):
    assert star.lines.count() == star.sales_line.count()
    assert star.orders.agg(F.sum("lines")).collect()[0][0] == star.sales_line.count()


def test_calendar_has_no_gaps(star):
    row = star.dim_calendar.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("date").alias("d"), F.min("date").alias("lo"), F.max("date").alias("hi")
    ).collect()[0]
    assert row["n"] == row["d"] == (row["hi"] - row["lo"]).days + 1


def test_bands_cover_every_buyer(star):
    buyers = star.lines.where(F.col("customer_id").isNotNull()).select(loose_key("customer_id")).distinct().count()
    for bands in (lc.customers_by_inactivity_band(star.orders), lc.customers_by_order_band(star.orders)):
        rows = bands.collect()
        assert len(rows) == 5 and sum(r["customers"] for r in rows) == buyers


def test_monthly_series_are_consistent(star):
    cal = star.dim_calendar
    prior = {r["year_month"]: r["prior_active"] for r in lc.prior_month_active_customers(star.orders, cal).collect()}
    retained = {r["year_month"]: r["retained"] for r in lc.retained_customers(star.orders, cal).collect()}
    assert prior.keys() == retained.keys()
    assert all(retained[m] <= prior[m] for m in prior)
    dated = star.lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    assert sum(r["new_customers"] for r in lc.new_customers_by_month(star.orders, cal).collect()) == (
        dated.select(loose_key("customer_id")).distinct().count()
    )


PLAN_CASES = [c[0] for c in test_report_oracle.CASES + test_dashboard_oracle.CASES]


@pytest.mark.parametrize("query", PLAN_CASES, ids=[q.__name__ for q in PLAN_CASES])
def test_plans_stay_in_the_jvm_without_products(spark, tiny, query):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query(spark, tiny).explain()
    plan = out.getvalue()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{node} in plan of {query.__name__}"
