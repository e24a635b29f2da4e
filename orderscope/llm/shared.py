"""Storage shared by driver and executors, and word splitting."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

#: What separates words: space and the ASCII control characters tab to carriage return.
SPACE = "[ \t-\r]+"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint folder.

    Reads ``spark.checkpoint.dir``; only a session without one (a local test)
    gets a temporary folder of its own.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to shared storage and read back: later steps neither
    recompute it nor depend on an executor's disk."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: str) -> Column:
    """Words in a text column, as long; 0 for null."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACE))).cast("long")


#: Rows that a Python worker turns into results at a time.
SLICE_ROWS = 500


def computed(df: DataFrame, source: str, into: str, kind: pa.DataType, start: Callable[[], Callable]) -> DataFrame:
    """``df`` with ``into`` (replaced if it exists) computed from ``source`` in Python.

    ``start`` runs once per task and returns the function of one value. Rows go
    through in small slices, so long texts do not add up in a worker.
    """
    kept = [f for f in df.schema if f.name != into]
    schema = StructType([*kept, StructField(into, from_arrow_type(kind))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                values = pa.array(map(each, part.column(source).to_pylist()), kind)
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in kept], values], names=schema.names)

    return df.mapInArrow(run, schema)
