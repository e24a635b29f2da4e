"""Runnable entry points: each takes a SparkSession and the folder holding the
source exports, builds the star lazily and returns the query's DataFrame
(layer jobs also store their tables). Nothing is collected to the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderscope.operators.star import Star
from orderscope.sources.tables import LazySources


def load_star(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Star:
    """The star schema over the source exports in ``source_dir``, built lazily;
    only the tables a query touches are read."""
    return Star(LazySources(spark, source_dir, fmt))
