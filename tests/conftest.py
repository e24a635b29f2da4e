"""Shared fixtures: one local Spark session, the test-data folder and DuckDB
connections with the source tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from orderscope.sources.tables import SOURCE_TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderscope-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("orderscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def middle() -> str:
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(source_dir: str) -> duckdb.DuckDBPyConnection:
        if source_dir not in cache:
            cache[source_dir] = duck_for(source_dir)
        return cache[source_dir]

    return get
