"""The source tables of the order system and how to read them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The eleven tables the order system exports, master tables first.
SOURCE_TABLES: tuple[str, ...] = (
    "categories",
    "products",
    "suppliers",
    "employees",
    "sales_regions",
    "territories",
    "employee_territories",
    "shippers",
    "customers",
    "order_headers",
    "order_details",
)


# Tables that grow with the business; the rest are small master tables.
GROWING_TABLES: tuple[str, ...] = ("order_details", "order_headers", "customers")


def largest_first(names):
    """Table names with the growing tables first, so concurrent writes start
    the long jobs before the short ones."""
    names = list(names)
    return [n for n in GROWING_TABLES if n in names] + [n for n in names if n not in GROWING_TABLES]


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One source table, read lazily; later projections prune its columns at the scan."""
    if fmt == "csv":
        return read_csv_source(spark, source_dir, name)
    return spark.read.format(fmt).load(source_path(source_dir, name, fmt))


def read_sources(
    spark: SparkSession, source_dir: str, tables: Iterable[str] = SOURCE_TABLES, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Name → DataFrame for each listed source table under ``source_dir``."""
    return {name: read_source(spark, source_dir, name, fmt) for name in tables}


#: How exports are written: fields separated by semicolons, one row per line, a quote
#: mark inside a quoted field doubled, outer spaces kept, empty fields for nulls.
CSV_FORMAT = {
    "header": True,
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_source(spark: SparkSession, source_dir: str, name: str, sep: str = ";") -> DataFrame:
    """A delimited export with a header, every column read as text (no inference) and empty
    fields as null. A row never spans lines, so several tasks share a large file. A
    header-only file gives an empty table with the header's columns."""
    return spark.read.options(**CSV_FORMAT | {"sep": sep}).csv(source_path(source_dir, name, "csv"))


def one_line(text: str) -> Column:
    """Text with each line break (\\r\\n, \\r or \\n) as the two characters \\n. Plain replacing
    passes text without a break on as it is, which a regular expression does not."""
    out = F.col(text)
    for old, new in (("\r\n", "\n"), ("\r", "\n"), ("\n", r"\n")):
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def write_csv_source(df: DataFrame, target_dir: str, name: str) -> None:
    """Exports a table as ``read_csv_source`` reads it, in place of an earlier export. A line
    break inside text becomes the two characters \\n; null and empty text both become an
    empty field."""
    text = [(one_line(f"`{c}`") if kind == "string" else F.col(f"`{c}`").cast("string")).alias(c) for c, kind in df.dtypes]
    df.select(text).write.mode("overwrite").options(**CSV_FORMAT, emptyValue="", nullValue="").csv(source_path(target_dir, name, "csv"))


def read_csv_sources(
    spark: SparkSession, source_dir: str, tables: Iterable[str] = SOURCE_TABLES, sep: str = ";"
) -> dict[str, DataFrame]:
    return {name: read_csv_source(spark, source_dir, name, sep) for name in tables}


class LazySources(Mapping):
    """Source tables of one folder, each read on first access and then reused,
    so a query touches only the files it needs."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", tables: Iterable[str] = SOURCE_TABLES):
        self._spark, self._dir, self._fmt = spark, source_dir, fmt
        self._names = tuple(tables)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self._spark, self._dir, name, self._fmt)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
