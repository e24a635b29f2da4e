"""Delimited exports keep every value, are read by several tasks, and feed the whole refresh."""

from __future__ import annotations

import glob
import tempfile
from orderscope.sources.tables import one_line, read_csv_source, write_csv_source


def test_values_survive_the_round_trip(spark):
    # Made-up values with everything that delimited text can trip over.
    values = [" a ; b ", '"', 'say "x"; "y"', "\\", '\\"', "C:\\dir\\", "Ávila ß 東京", "#no comment", "'", ",", "\t tab", "00012", "one\\ntwo", None]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = spark.createDataFrame([(i, v, 0.1 * i) for i, v in enumerate(values)], "id long, name string, price double")
    write_csv_source(table, folder, "things")
    found = sorted(read_csv_source(spark, folder, "things").collect(), key=lambda r: int(r["id"]))
    assert [r["name"] for r in found] == values
    assert [float(r["price"]) for r in found] == [0.1 * i for i in range(len(values))]

    odd = spark.createDataFrame([(1, "", "x"), (2, "one\ntwo\r\nthree", "")], "id long, a string, b string")
    write_csv_source(odd, folder, "things")
    assert [tuple(r) for r in read_csv_source(spark, folder, "things").orderBy("id").collect()] == [("1", None, "x"), ("2", "one\\ntwo\\nthree", None)]


def test_line_breaks_are_replaced_without_patterns(spark):
    values = ["a\r\r\nb", "\n\r", "\r\n\r\n", "\\n", "", "plain", None]
    text = spark.createDataFrame([(v,) for v in values], "v string").select(one_line("v").alias("v"))
    assert [r["v"] for r in text.collect()] == [r"a\n\nb", r"\n\n", r"\n\n", r"\n", "", "plain", None]
    assert "regexp" not in text._jdf.queryExecution().optimizedPlan().toString()


def test_an_empty_table_keeps_its_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv_source(spark.createDataFrame([], "a long, b string"), folder, "none")
    read = read_csv_source(spark, folder, "none")
    assert read.columns == ["a", "b"] and read.count() == 0


def test_several_tasks_read_one_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv_source(spark.range(200_000).selectExpr("id", "concat('\"', id, ';') as name").coalesce(1), folder, "big")
    assert len(glob.glob(f"{folder}/big.csv/*.csv")) == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        read = read_csv_source(spark, folder, "big")
        assert read.rdd.getNumPartitions() > 4
        assert read.where("name = concat('\"', id, ';')").count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
