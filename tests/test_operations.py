"""Jobs for sales and data teams against independent SQL, hand-made values and the
promises of the model."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderscope.operators import baskets, churn_model, cohorts, cube, forecast, measures, outreach, rejects, teams
from orderscope.operators import operations_sql as sql
from orderscope.operators.baskets_sql import PRODUCT_BUNDLES
from orderscope.operators.outreach_sql import AT_RISK_OUTREACH
from orderscope.operators.star import Star
from orderscope.plans import dashboard, load_star, operations
from tests import fixtures
from tests.compare import assert_same


def _quarantine(spark, source_dir):
    return operations.rejected_order_lines(spark, source_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _cube(spark, source_dir):
    return operations.sales_cube(spark, source_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


TEAM_CASES = [
    (operations.cohort_retention, sql.COHORT_RETENTION, "cohort_retention"),
    (operations.manager_team_revenue, sql.MANAGER_TEAM_REVENUE, "manager_team_revenue"),
    (operations.overdue_orders, sql.OVERDUE_ORDERS, "overdue_orders"),
    (dashboard.customer_card_by_slice, sql.CUSTOMER_CARD_BY_SLICE, "customer_card_by_slice"),
    (dashboard.revenue_by_territory_description, sql.REVENUE_BY_TERRITORY_DESCRIPTION, "revenue_by_territory_description"),
]
CASES = [
    *TEAM_CASES,
    (_cube, sql.SALES_CUBE, "sales_cube"),
    (operations.product_bundles, PRODUCT_BUNDLES, "product_bundles"),
    (operations.at_risk_outreach, AT_RISK_OUTREACH, "at_risk_outreach"),
    (_quarantine, rejects.REJECTED_ORDER_LINES, "rejected_order_lines"),
]


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
@pytest.mark.parametrize("query,expected_sql,name", CASES, ids=[c[2] for c in CASES])
def test_matches_independent_sql(spark, duck_cache, request, dataset, query, expected_sql, name):
    source_dir = request.getfixturevalue(dataset)
    assert_same(query(spark, source_dir), duck_cache(source_dir).sql(expected_sql))


@pytest.fixture(scope="module")
def star(spark):
    return Star(fixtures.tables(spark))


def test_bundles_by_hand(spark, star):
    doubled = star.order_details_clean.unionByName(star.order_details_clean)
    # Only order 5 holds both products; 1 is in orders 1, 3, 5 and 6, 2 in 2, 4, 5 and 7.
    assert [tuple(r) for r in baskets.product_bundles(star.orders_clean, doubled).collect()] == [(1, 2, 1, 4, 4, 7 / 16)]


def test_cube_counts_an_order_once_under_differing_headers(spark, tiny):
    tables = dict(load_star(spark, tiny).sources) | fixtures.tables(spark)
    headers = tables["order_headers"]
    other = headers.where("order_id = 5").withColumn("employee_id", F.lit("2"))
    rows = cube._order_categories(Star(tables | {"order_headers": headers.union(headers).union(other)}))
    assert rows.count() == rows.select("order_id", "customer_key", "category_name", "employee_title").distinct().count()
    once = cube.sales_cube(Star(tables)).where("grouped_by = ''").first()
    more = cube.sales_cube(Star(tables | {"order_headers": headers.union(headers).union(other)})).where("grouped_by = ''").first()
    assert (more["orders"], more["customers"]) == (once["orders"], once["customers"]) and more["net_revenue"] > 2 * once["net_revenue"]


def test_cube_counts_customers_without_copying_their_rows(spark):
    # Made-up rows, some of them twice, without a customer or with unknown values.
    months, categories, titles = ("2024-01", "2024-02", None), ("Tea", None), ("Manager", "Clerk")
    rows = [(months[i % 3], f"C{i % 4 % 2}" if i % 4 else None, categories[i % 5 % 2], titles[i % 7 % 2], f"k{i % 4}" if i % 9 else None) for i in range(60)]
    counts = cube._buyers(spark.createDataFrame(rows, [*cube.DIMENSIONS, "customer_key"]))
    expected = {}
    for level in range(16):
        for *values, customer in rows:
            if customer:
                expected.setdefault((level, *[None if level & 8 >> i else v for i, v in enumerate(values)]), set()).add(customer)
    assert {(r["level"], *[r[d] for d in cube.DIMENSIONS]): r["customers"] for r in counts.collect()} == {k: len(v) for k, v in expected.items()}
    assert "Generate" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_category_levels_hold_no_sets_of_orders(spark):
    lines = spark.createDataFrame([(1, 1, 5.0), (1, 2, 7.0), (1, 3, 1.0), (1, 9, 2.0), (2, 2, 4.0), (2, 2, 4.0), (None, 1, 3.0)], "order_id long, product_id long, net_sales double")
    products = spark.createDataFrame([(1, "Tea", "Green"), (2, "tea ", "Black"), (3, None, "Cup")], "product_id long, category_name string, product_name string")
    mix = measures.product_mix(lines, products)
    assert "distinct order_id" not in mix._jdf.queryExecution().toString()
    found = {(r["level"], (r["category_name"] or "").strip().lower(), r["product_name"]): (r["orders"], r["net_revenue"]) for r in mix.collect()}
    assert found == {("category", "tea", None): (2, 23.0), ("category", "", None): (1, 3.0), ("product", "tea", "Green"): (1, 8.0),
                     ("product", "tea", "Black"): (2, 15.0), ("product", "", "Cup"): (1, 1.0), ("product", "", None): (1, 2.0)}


def test_orders_are_not_counted_while_lines_are_joined(spark, capsys):
    # Made-up lines; those of the last product have no order.
    lines = spark.range(40).selectExpr("if(id % 4 = 3, null, id div 8) as order_id", "id % 4 as product_id", "1D as net_sales")
    headers = spark.range(5).withColumnRenamed("id", "order_id").hint("merge")
    products = spark.range(4).selectExpr("id as product_id", "concat('c', id div 2) as category_name", "concat('p', id) as product_name")
    mix = measures.product_mix(lines.join(headers, "order_id", "left"), products)
    found = {(r["category_name"], r["product_name"]): (r["orders"], r["net_revenue"]) for r in mix.collect()}
    assert found == {("c0", None): (5, 20), ("c1", None): (5, 20), ("c0", "p0"): (5, 10), ("c0", "p1"): (5, 10), ("c1", "p2"): (5, 10), ("c1", "p3"): (0, 10)}
    mix.explain()
    plan = capsys.readouterr().out
    below = plan[plan.index("row_number()", plan.index("Window")):]
    assert below.index("Exchange") < below.index("SortMergeJoin")


def test_outreach_by_hand(spark, star):
    customers = spark.createDataFrame([("b ", "B late", None, "2"), ("B", "B first", "Bo", "1")], "customer_id string, company_name string, contact_name string, phone string")
    found = {r["customer_id"]: tuple(r)[1:] for r in outreach.at_risk_outreach(star.orders, customers).collect()}
    assert found == {"B": ("B first", "Bo", "1", 228, 90.0, pytest.approx(90 / 110)), "C": (None, None, None, 180, 20.0, 1.0)}


def test_rejected_and_accepted_lines_are_all_lines(spark, odd):
    source = load_star(spark, odd)
    details = source["order_details"]
    rejected = rejects.rejected_order_lines(details, source.orders_clean).drop("reasons")
    accepted = source.order_details_clean.join(source.orders_clean.select("order_id").distinct(), "order_id", "left_semi").select(*details.columns)
    assert Counter(map(tuple, rejected.union(accepted).collect())) == Counter(map(tuple, details.collect()))


def purchases(spark, n: int, last_days: bool = True):
    """Made-up buyers: half buy every 10 days, half every 40; some of each stop for good."""
    start, rows = dt.date(2022, 1, 1), []
    for i in range(n):
        gap, stop = (10, 40)[i % 2], 900 if i % 5 else 500 + 37 * i % 400
        rows += [(f"c{i}", start + dt.timedelta(d), d) for d in range(i % gap, stop, gap) if last_days or d < 810]
    return spark.createDataFrame(rows, "customer_id string, order_date date, order_id int")


def test_churn_model_beats_recency_and_the_mean_share(spark):
    orders = purchases(spark, 400)
    risk = {r["customer_id"]: r["churn_probability"] for r in churn_model.churn_risk(orders).collect()}
    days = {r["customer"].upper(): r["days"] for r in churn_model.purchase_days(orders).collect()}
    cutoff = max(d[-1] for d in days.values()) - 90
    recency = {c: cutoff - max(x for x in d if x <= cutoff) for c, d in days.items() if any(cutoff - 180 < x <= cutoff for x in d)}
    left = {c: days[c][-1] <= cutoff for c in recency}
    assert set(risk) == set(recency) and all(0 <= p <= 1 for p in risk.values())

    def ranked(score):
        pairs = [(score[a], score[b]) for a in left if left[a] for b in left if not left[b]]
        return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)

    share = sum(left.values()) / len(left)
    assert ranked(risk) > ranked(recency)
    assert sum((risk[c] - left[c]) ** 2 for c in left) / len(left) < share * (1 - share)


def test_churn_model_never_learns_from_the_last_days(spark):
    orders = purchases(spark, 60)
    last = orders.agg(F.max("order_date")).first()[0]
    # The same data, but everyone except one buyer stops at the cutoff.
    stopped = orders.where((F.col("order_date") <= last - dt.timedelta(90)) | (F.col("order_date") == last))
    risks = [{r[0]: r[1] for r in churn_model.churn_risk(o).collect()} for o in (orders, stopped)]
    assert risks[0] == pytest.approx(risks[1])


def test_churn_model_without_anything_to_learn(spark):
    orders = purchases(spark, 5)
    assert churn_model.churn_risk(orders.limit(0)).collect() == []
    assert [r[1] for r in churn_model.churn_risk(orders.where("customer_id = 'c1'").orderBy("order_date").limit(1)).collect()] == []


def test_teams_by_hand(spark, star):
    # 1 and 2 report to each other, 3 to 2, 4 to nobody known. Order 5 is booked under 1 and, re-sent, under 2.
    staff = spark.createDataFrame([(1, "Ana", "Lima", 2), (2, "Rui", "Costa", 1), (3, None, "Lima", 2), (4, "Eva", "Reis", 99)], "employee_id long, first_name string, last_name string, reports_to long")
    again = star.orders.unionByName(star.orders.where("order_id = 5").withColumn("employee_id", F.lit(2).cast("long")))
    found = {r["employee_id"]: tuple(r)[3:] for r in teams.manager_team_revenue(again, staff).collect()}
    assert found == {1: (3, 180.0, 370.0, 7), 2: (3, 150.0, 370.0, 7), 3: (1, 40.0, 40.0, 1), 4: (1, 0.0, 0.0, 0)}


def test_cohorts_by_hand(spark, star):
    found = {(r[0], r[1]): tuple(r)[2:] for r in cohorts.cohort_retention(star.orders).collect()}
    # A bought in May 2023 and came back in May and June 2024.
    assert found["2023-05", 0] == (1, 1, 1.0, 100.0) and found["2023-05", 11] == (1, 0, 0.0, 100.0)
    assert found["2023-05", 12] == (1, 1, 1.0, 160.0) and found["2024-05", 1] == (1, 0, 0.0, 40.0)
    assert len(found) == 14 + 9 + 7 + 4 + 2


def test_forecast_follows_a_trend(spark):
    # Made-up sales that grow by 10 a day each month; a second category has a third of them.
    start, rows = dt.date(2023, 1, 1), []
    for i in range(731):
        day = start + dt.timedelta(i)
        rows += [(p, day, share * (100.0 + 10 * (day.year * 12 + day.month - 24277))) for p, share in ((1, 2.0), (2, 1.0))]
    lines = spark.createDataFrame(rows, "product_id long, order_date date, net_sales double")
    products = spark.createDataFrame([(1, "Tea")], "product_id long, category_name string")
    found = {(r[0], r[1]): (r[2], r[3]) for r in forecast.revenue_forecast(lines, products).collect()}
    assert len(found) == 12 and found["Tea", "2025-03"][0] is None
    assert found["Tea", "2025-03"][1] == pytest.approx(2 * 31 * (100 + 260), rel=0.01)
    assert all(f == pytest.approx(r, rel=0.01) for r, f in found.values() if r is not None)
    assert forecast.revenue_forecast(lines.limit(0), products).collect() == []


def test_forecast_beats_the_last_month_and_learns_only_from_the_past(spark, middle):
    star = load_star(spark, middle)
    rows = forecast.revenue_forecast(star.sales_line, star.dim_product).where("net_revenue is not null").collect()
    months = sorted({r["year_month"] for r in rows})
    before = star.sales_line.where(F.col("order_date") < f"{months[0]}-01")
    last = {r[0]: r[1] for r in before.join(star.dim_product, "product_id", "left").where(F.date_format(F.add_months("order_date", 1), "yyyy-MM") == months[0])
            .groupBy("category_name").agg(F.sum("net_sales")).collect()}
    assert sum(abs(r["forecast"] - r["net_revenue"]) for r in rows) < sum(abs(last.get(r["category_name"], 0) - r["net_revenue"]) for r in rows)
    ahead = {(r[0], r[1]): r["forecast"] for r in forecast.revenue_forecast(before, star.dim_product).where("net_revenue is null").collect()}
    assert all(ahead[r["category_name"], r["year_month"]] == pytest.approx(r["forecast"]) for r in rows)
