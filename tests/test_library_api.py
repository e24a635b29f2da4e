"""Library helpers not tied to one query: CSV ingest, date coercion, dimension
lookups and the composable dashboard slice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from orderscope.functions.dates import coerce_dates
from orderscope.operators import measures as m
from orderscope.operators.slicing import Slice
from orderscope.operators.star import star_lookup
from orderscope.plans import load_star
from orderscope.sources.tables import read_csv_sources


@pytest.fixture(scope="module")
def star(spark, odd):
    return load_star(spark, odd)


def test_csv_ingest_reads_text_and_header_only_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up exports: one with rows, accents and an empty field, one header only.
    with open(os.path.join(folder, "shippers.csv"), "w", encoding="utf-8") as f:
        f.write("shipper_id;company_name;phone\n1;Transportes Ávila;\n2;Nord Cargo;(5) 555-0101\n")
    with open(os.path.join(folder, "customer_demographics.csv"), "w", encoding="utf-8") as f:
        f.write("customer_type_id;customer_desc\n")
    tables = read_csv_sources(spark, folder, ["shippers", "customer_demographics"])
    rows = tables["shippers"].collect()
    assert tables["shippers"].dtypes == [("shipper_id", "string"), ("company_name", "string"), ("phone", "string")]
    assert [r["company_name"] for r in rows] == ["Transportes Ávila", "Nord Cargo"] and rows[0]["phone"] is None
    assert tables["customer_demographics"].columns == ["customer_type_id", "customer_desc"]
    assert tables["customer_demographics"].count() == 0


def test_coerce_dates_skips_missing_columns(spark):
    df = spark.createDataFrame([("2024-01-05", "N/A")], "a string, b string")
    out = coerce_dates(df, ["a", "b", "absent"]).collect()[0]
    assert out["a"] == dt.date(2024, 1, 5) and out["b"] is None


def test_star_lookup_keeps_every_row(star):
    looked = star_lookup(star.lines, star, ["customer.country", "product.category_name", "employee.title"])
    assert looked.count() == star.lines.count()
    assert {"customer_country", "product_category_name", "employee_title"} <= set(looked.columns)
    with pytest.raises(ValueError):
        star_lookup(star.lines, star, ["customer.salary"])


def test_slice_parts_compose_and_drop(star):
    s = Slice(
        date_range=("2023-01-01", "2023-12-31"),
        flags=(False,),
        facts={"shipper_name": ["Brisk Freight", None]},
        dimensions={"category_name": ["Hot Drinks"]},
        regions=("Coastal",),
    )
    lines = star.lines
    full = s.apply(lines, star)
    rows = full.collect()
    assert rows and all(r["shipped_on_time_flag"] is False for r in rows)
    assert all(dt.date(2023, 1, 1) <= r["order_date"] <= dt.date(2023, 12, 31) for r in rows)
    no_flags = s.without_flags().apply(lines, star)
    no_calendar = s.without_calendar().apply(lines, star)
    assert full.count() <= no_flags.count() and full.count() <= no_calendar.count()
    assert full.exceptAll(no_flags).count() == 0
    card = m.logistics_card(no_flags).collect()[0]
    assert card["late_orders"] == len({r["order_id"] for r in rows})


def test_customer_card_under_a_slice_keeps_the_global_anchor(star):
    from orderscope.operators import lifecycle as lc

    sliced = Slice(date_range=("2020-01-01", "2020-12-31"), dimensions={"category_name": ["Hot Drinks"]})
    fact = sliced.without_calendar().apply(star.lines, star)
    card = lc.customer_card(fact, lc.as_of(star.lines)).collect()[0]
    own_anchor = lc.customer_card(fact).collect()[0]
    assert card["active_customers"] <= lc.customer_card(star.lines).collect()[0]["active_customers"]
    assert set(card.asDict()) == set(own_anchor.asDict())
