"""Sales lines kept current from deliveries, without a rebuild.

Orders are stored in parts by ranges of their id. A delivery is merged into the parts
that hold its orders and rewrites only those: ids rise with time, so most deliveries
touch the last part and the few older ones with late or re-sent orders. One log row
per delivery names what it wrote. It is written last, so a delivery that stops part way
changes nothing, and one that is repeated is recognised.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.amounts import line_amounts, shipping_status
from orderscope.operators.clean import HEADER_COLUMNS, order_details_clean, orders_clean

#: Of several headers of an order, the greatest by these columns in turn is current; null is lowest.
HEADER_ORDER = ("shipped_date", "order_date", "required_date", "customer_id", "employee_id", "ship_via",
                "ship_country", "ship_region", "ship_city")
LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")
HEADERS, LINES = "headers", "lines"
_LOG = "place long, delivery string, write string, touched array<long>, headers array<long>, lines array<long>"
_HEADER = ("order_id long, shipped_date date, order_date date, required_date date, customer_id string, employee_id long, "
           "ship_via long, ship_country string, ship_region string, ship_city string, part long")
_LINE = ("order_id long, product_id long, customer_id string, employee_id long, ship_via long, order_date date, required_date date, "
         "shipped_date date, ship_country string, ship_region string, ship_city string, unit_price double, quantity long, "
         "discount double, gross_sales double, discount_value double, net_sales double, shipped_on_time_flag boolean, "
         "shipping_delay_days int, waiting boolean, part long")


@dataclass(frozen=True)
class SalesStore:
    """A folder on shared storage with one writer at a time. Every delivery writes new
    files and leaves earlier ones in place, so a result that is being read stays whole."""

    spark: SparkSession
    path: str
    #: Order ids per part. Must stay the same for a folder.
    part_orders: int = 1_000_000

    def log(self) -> list:
        """One row per merged delivery, in order."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.path}/log").orderBy("place").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _table(self, name: str, log: list, parts: set[int] | None = None) -> DataFrame:
        """The current rows of all parts or of the given ones."""
        current = {}
        for row in log:
            current |= {p: row["write"] if p in row[name] else None for p in row["touched"]}
        folders = [f"{self.path}/{name}/{w}/part={p}" for p, w in sorted(current.items()) if w and (parts is None or p in parts)]
        schema = _HEADER if name == HEADERS else _LINE
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema.rpartition(",")[0]).parquet(*folders)
        return stored.withColumn("part", self._part())

    def _part(self):
        return F.floor(F.col("order_id") / self.part_orders)

    def _write(self, df: DataFrame, name: str, write: str) -> list[int]:
        """Stores rows by part and returns the parts that have any. Large parts are split over
        several tasks and files."""
        folder = f"{self.path}/{name}/{write}"
        df.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        schema = _HEADER if name == HEADERS else _LINE
        return [r["part"] for r in self.spark.read.schema(schema).parquet(folder).select("part").distinct().collect()]

    def merge(self, delivery: str, order_headers: DataFrame, order_details: DataFrame) -> bool:
        """Merges one delivery of raw headers and lines; False if it was merged before.

        Rows are typed and cleaned as for the cleaned layer. Lines whose header has not
        arrived wait in the store, and a re-sent header updates its order's lines."""
        log = self.log()
        if any(row["delivery"] == delivery for row in log):
            return False
        headers = orders_clean(order_headers).select("order_id", *HEADER_ORDER).withColumn("part", self._part())
        lines = order_details_clean(order_details).select(*LINE_COLUMNS).withColumn("part", self._part())
        touched = {r["part"] for r in headers.select("part").union(lines.select("part")).distinct().collect()}
        write = uuid.uuid4().hex

        newest = self._table(HEADERS, log, touched).unionByName(headers).groupBy("part", "order_id") \
            .agg(F.max(F.struct(*HEADER_ORDER)).alias("header")).select("order_id", "header.*", "part")
        header_parts = self._write(newest, HEADERS, write)
        current = self.spark.read.schema(_HEADER).parquet(f"{self.path}/{HEADERS}/{write}").drop("part").withColumn("arrived", F.lit(True))
        all_lines = self._table(LINES, log, touched).select(*LINE_COLUMNS, "part").unionByName(lines)
        joined = all_lines.join(current, "order_id", "left").select(
            "order_id", "product_id", *HEADER_COLUMNS, "unit_price", "quantity", "discount",
            *[c.alias(n) for n, c in (line_amounts() | shipping_status()).items()], F.col("arrived").isNull().alias("waiting"), "part")
        line_parts = self._write(joined, LINES, write)
        self.spark.createDataFrame([(len(log), delivery, write, sorted(touched), header_parts, line_parts)], _LOG) \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return True

    def sales_lines(self) -> DataFrame:
        """The current sales lines, each once, with the columns of ``sales_line``."""
        return self._table(LINES, self.log()).where("not waiting").drop("waiting", "part")

    def waiting_lines(self) -> DataFrame:
        """Cleaned lines whose order has no header yet."""
        return self._table(LINES, self.log()).where("waiting").select(*LINE_COLUMNS)
