"""Sales totals for every combination of month, country, category and job title."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.dates import year_month
from orderscope.functions.keys import loose_key
from orderscope.operators.measures import customer_lookup
from orderscope.operators.star import Star
from orderscope.sources.interim import stored

DIMENSIONS = ("year_month", "country", "category_name", "employee_title")


def _one_spelling(table: DataFrame, column: str) -> DataFrame:
    """``table`` with texts that differ only in case or trailing spaces written alike."""
    spellings = table.groupBy(loose_key(column).alias("_k")).agg(F.min(column).alias("_s"))
    return table.withColumn("_k", loose_key(column)).join(spellings, "_k", "left").withColumn(column, F.col("_s")).drop("_k", "_s")


def _order_categories(star: Star) -> DataFrame:
    """Sales per order, header and category, with the four dimensions. Lines are summed before
    the headers join, so about one row per order and category crosses the shuffle.

    ``first`` marks one row of each order; ``several`` the orders whose headers differ."""
    categories = _one_spelling(star.dim_product.select("product_id", "category_name"), "category_name")
    gross = F.col("unit_price") * F.col("quantity")
    sales = star.order_details_clean.join(categories, "product_id", "left").groupBy("order_id", "category_name") \
        .agg(F.sum(gross).alias("gross_sales"), F.sum(gross * (1 - F.col("discount"))).alias("net_sales"))
    header = ("employee_id", "year_month", "customer_key")
    headers = star.orders_clean.select("order_id", "employee_id", year_month("order_date").alias("year_month"), loose_key("customer_id").alias("customer_key")) \
        .groupBy("order_id", *header).agg(F.count("*").alias("copies"))
    order = Window.partitionBy("order_id")
    rows = sales.join(headers, "order_id").select(
        "order_id", "category_name", *header, *[(F.col(c) * F.col("copies")).alias(c) for c in ("gross_sales", "net_sales")],
        (F.row_number().over(order.orderBy("category_name")) == 1).alias("first"),
        (F.min(F.struct(*header)).over(order) != F.max(F.struct(*header)).over(order)).alias("several"))
    titles = _one_spelling(star.dim_employee.select("employee_id", F.col("title").alias("employee_title")), "employee_title")
    countries = _one_spelling(customer_lookup(star.dim_customer).select("customer_key", "country"), "country")
    return rows.join(titles, "employee_id", "left").join(countries, "customer_key", "left") \
        .select(*DIMENSIONS, "order_id", "customer_key", "gross_sales", "net_sales", "first", "several")


def _buyers(rows: DataFrame) -> DataFrame:
    """Distinct customers per combination. All rows of a customer meet in one task, which marks
    the first one in each combination; after that, marks are only added up. A row is the first
    where the row before it has another combination. Each subset of the dimensions begins one of
    three sort orders, so no row is copied. A customer has one country, so it needs no order."""
    own = rows.where("customer_key is not null").select(*DIMENSIONS, "customer_key").distinct()
    others = [d for d in DIMENSIONS if d != "country"]
    bit = {d: 1 << (len(DIMENSIONS) - 1 - i) for i, d in enumerate(DIMENSIONS)}
    marks = {}
    for turn in range(len(others)):
        order = others[turn:] + others[:turn]
        new = {}
        for n in range(len(order) + 1):
            if (level := sum(bit[d] for d in order[n:])) not in marks:
                marks[level] = f"new_{level}"
                known = reduce(lambda a, b: a & b, (F.col(f"last_{d}").eqNullSafe(F.col(d)) for d in order[:n]), F.col("last_customer_key").isNotNull())
                new[marks[level]] = ~known
        by_customer = Window.partitionBy("customer_key").orderBy(*order)
        last = {f"last_{c}": F.lag(c).over(by_customer) for c in ("customer_key", *order)}
        own = own.withColumns(last).withColumns(new).drop(*last)
    cells = own.groupBy(*DIMENSIONS).agg(*[F.count_if(m).alias(m) for m in marks.values()])
    counts = cells.cube(*DIMENSIONS).agg(F.grouping_id().alias("level"), *[F.sum(m).alias(m) for m in marks.values()])
    customers = F.coalesce(*[F.when(F.col("level").isin(level, level + bit["country"]), F.col(m)) for level, m in marks.items()])
    return counts.select("level", *DIMENSIONS, customers.alias("customers"))


def sales_cube(star: Star) -> DataFrame:
    """Revenue, distinct orders and distinct customers for each of the 16 subsets of
    ``DIMENSIONS``, named in ``grouped_by``; dimensions outside the subset are null.

    Counts are exact at every level, never added up from finer ones. An order with one header
    has one row per category: where categories are told apart its rows count, elsewhere its
    first row does. Only orders whose headers differ have to be made distinct.
    """
    rows = stored(_order_categories(star))
    level = F.grouping_id().alias("level")
    one = ~F.col("several")
    totals = rows.cube(*DIMENSIONS).agg(level, F.sum("gross_sales").alias("gross_revenue"), F.sum("net_sales").alias("net_revenue"),
                                        F.count_if(one).alias("by_category"), F.count_if(one & F.col("first")).alias("by_order"))
    others = rows.where("several").cube(*DIMENSIONS).agg(level, F.count_distinct("order_id").alias("more"))

    def same(other: str) -> Column:
        return reduce(lambda a, b: a & b, (F.col(f"o.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in (*DIMENSIONS, "level")))

    # grouping_id sets a bit for each dimension that is not in the subset.
    inside = [F.col("o.level").bitwiseAND(1 << (len(DIMENSIONS) - 1 - i)) == 0 for i in range(len(DIMENSIONS))]
    names = [F.when(i, F.lit(d)) for i, d in zip(inside, DIMENSIONS)]
    orders = F.when(inside[DIMENSIONS.index("category_name")], F.col("by_category")).otherwise(F.col("by_order")) + F.coalesce("more", F.lit(0))
    return totals.alias("o").join(others.alias("m"), same("m"), "left").join(_buyers(rows).alias("b"), same("b"), "left").select(
        F.concat_ws(",", *names).alias("grouped_by"), *[f"o.{d}" for d in DIMENSIONS], "gross_revenue", "net_revenue", orders.alias("orders"),
        (F.col("net_revenue") / orders).alias("avg_order_value"), F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
