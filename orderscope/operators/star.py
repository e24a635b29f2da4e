"""Star schema: product, customer, employee and territory dimensions, the
calendar, the employee-territory bridge and the sales fact.

``Star`` bundles the cleaned inputs and builds every table lazily, so a query
only pays for the tables it touches and Catalyst prunes the columns it does
not read. Besides the line-level fact it offers an order-level fact: lines are
summed per order *before* the join to headers. Lines of one order sit together
in the export, so the partial aggregate collapses them map-side and one row per
order crosses the shuffle instead of one per line; every measure grouped by
header attributes (date, customer, employee, shipper, delivery status) reads
that table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.amounts import shipping_status
from orderscope.functions.dates import date_key, year_month
from orderscope.functions.keys import loose_key
from orderscope.operators.clean import order_details_clean, orders_clean, sales_line

FACT_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "employee_id",
    "shipper_id",
    "order_date",
    "order_date_key",
    "required_date",
    "shipped_date",
    "ship_country",
    "ship_region",
    "ship_city",
    "unit_price",
    "quantity",
    "discount",
    "gross_sales",
    "discount_value",
    "net_sales",
    "shipped_on_time_flag",
    "shipping_delay_days",
    "employee_first_name",
    "employee_last_name",
    "employee_title",
    "shipper_name",
    "shipper_phone",
)


def _c(name: str, dtype: str):
    return F.col(name).try_cast(dtype).alias(name)


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Typed products with list price and their category's name and description."""
    cats = categories.select(
        _c("category_id", "bigint"),
        F.col("category_name").cast("string").alias("category_name"),
        F.col("description").cast("string").alias("category_description"),
    )
    prods = products.select(
        _c("category_id", "bigint"),
        _c("product_id", "bigint"),
        F.col("product_name").cast("string").alias("product_name"),
        _c("supplier_id", "bigint"),
        F.col("quantity_per_unit").cast("string").alias("quantity_per_unit"),
        F.col("unit_price").try_cast("double").alias("list_price"),
        _c("units_in_stock", "bigint"),
        _c("units_on_order", "bigint"),
        _c("reorder_level", "bigint"),
        _c("discontinued", "bigint"),
    )
    return prods.join(cats, "category_id", "left").select(
        "category_id",
        "product_id",
        "product_name",
        "supplier_id",
        "quantity_per_unit",
        "list_price",
        "units_in_stock",
        "units_on_order",
        "reorder_level",
        "discontinued",
        "category_name",
        "category_description",
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Identity, contact and geography of each customer, copied unchanged."""
    cols = ("customer_id", "company_name", "contact_name", "contact_title", "city", "region", "country")
    return customers.select([F.col(c).cast("string").alias(c) for c in cols])


def dim_employee(employees: DataFrame) -> DataFrame:
    """Name, title and geography of each employee."""
    cols = ("first_name", "last_name", "title", "city", "region", "country")
    return employees.select(_c("employee_id", "bigint"), *[F.col(c).cast("string").alias(c) for c in cols])


def dim_territory(territories: DataFrame, sales_regions: DataFrame) -> DataFrame:
    """Each territory with its sales region's description; ids keep their leading zeros."""
    regions = sales_regions.select(
        _c("region_id", "bigint"), F.col("region_description").cast("string").alias("region_description")
    )
    terr = territories.select(
        _c("region_id", "bigint"),
        F.col("territory_id").cast("string").alias("territory_id"),
        F.col("territory_description").cast("string").alias("territory_description"),
    )
    return terr.join(regions, "region_id", "left").select(
        "region_id", "territory_id", "territory_description", "region_description"
    )


def bridge_employee_territory(employee_territories: DataFrame) -> DataFrame:
    """Employee-territory pairs as given, repeats and unknown keys kept."""
    return employee_territories.select(
        _c("employee_id", "bigint"), F.col("territory_id").cast("string").alias("territory_id")
    )


def calendar_days(first: F.Column, last: F.Column) -> F.Column:
    return F.explode(F.sequence(first, last))


def dim_calendar(orders: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest order date of the cleaned
    headers (headers without lines included), with keys and date parts.

    The bounds are one global aggregate; the day sequence is generated from
    that single row, so its size follows the date span, not the data volume."""
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(calendar_days(F.col("lo"), F.col("hi")).alias("date"))
    return calendar_parts(days)


def calendar_parts(days: DataFrame) -> DataFrame:
    d = F.col("date")
    return days.select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).between(2, 6).alias("is_weekday"),
        year_month(d).alias("year_month"),
        F.date_format(d, "yyyyMM").alias("year_month_numeric"),
    )


def _employee_attrs(employees: DataFrame) -> DataFrame:
    return employees.select(
        _c("employee_id", "bigint"),
        F.col("first_name").cast("string").alias("employee_first_name"),
        F.col("last_name").cast("string").alias("employee_last_name"),
        F.col("title").cast("string").alias("employee_title"),
    )


def _shipper_attrs(shippers: DataFrame) -> DataFrame:
    return shippers.select(
        F.col("shipper_id").try_cast("bigint").alias("shipper_id"),
        F.col("company_name").cast("string").alias("shipper_name"),
        F.col("phone").cast("string").alias("shipper_phone"),
    )


def fact_sales(sales: DataFrame, employees: DataFrame, shippers: DataFrame) -> DataFrame:
    """One row per sales line with its order date key and the attributes of its
    employee and shipper (null when unknown; the line stays). Employees and
    shippers are small master tables: the planner broadcasts them when their
    measured size is under the broadcast threshold, and shuffles otherwise."""
    lines = sales.withColumnRenamed("ship_via", "shipper_id").withColumn(
        "order_date_key", date_key("order_date")
    )
    return (
        lines.join(_employee_attrs(employees), "employee_id", "left")
        .join(_shipper_attrs(shippers), "shipper_id", "left")
        .select(*FACT_COLUMNS)
    )


ORDER_ATTRIBUTE_COLUMNS = ("employee_first_name", "employee_last_name", "employee_title", "shipper_name")
ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "employee_id",
    "shipper_id",
    "order_date",
    "required_date",
    "shipped_date",
    "shipped_on_time_flag",
    "shipping_delay_days",
    "lines",
    "quantity",
    "gross_sales",
    "discount_value",
    "net_sales",
    "discount_sum",
)


def order_lines_summary(details: DataFrame) -> DataFrame:
    """Per order id: line count and sums of quantity, amounts and discounts."""
    gross = F.col("unit_price") * F.col("quantity")
    return details.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(gross).alias("gross_sales"),
        F.sum(gross * F.col("discount")).alias("discount_value"),
        F.sum(gross * (F.lit(1.0) - F.col("discount"))).alias("net_sales"),
        F.sum("discount").alias("discount_sum"),
    )


def fact_orders(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order-level fact: one row per cleaned header row that has at least one
    cleaned line, carrying the sums of its lines. Summing any line measure over
    this table equals summing it over ``fact_sales`` (a header present twice
    carries its lines twice, as the line join does); ``lines`` weighs line-level
    means."""
    status = shipping_status()
    header = orders.select(
        "order_id",
        "customer_id",
        "employee_id",
        F.col("ship_via").alias("shipper_id"),
        "order_date",
        "required_date",
        "shipped_date",
        *[c.alias(n) for n, c in status.items()],
    )
    return order_lines_summary(details).join(header, "order_id", "inner").select(*ORDER_FACT_COLUMNS)


def with_order_attributes(order_fact: DataFrame, employees: DataFrame, shippers: DataFrame) -> DataFrame:
    """The order-level fact with its employee's name and title and its shipper's
    name (null when unknown; the row stays). Employee and shipper ids are unique,
    so the left joins never multiply rows."""
    return (
        order_fact.join(_employee_attrs(employees), "employee_id", "left")
        .join(_shipper_attrs(shippers).drop("shipper_phone"), "shipper_id", "left")
        .select(*ORDER_FACT_COLUMNS, *ORDER_ATTRIBUTE_COLUMNS)
    )


LOOKUPS = {
    "customer": ("company_name", "contact_name", "contact_title", "city", "region", "country"),
    "product": ("product_name", "category_name", "category_description", "supplier_id", "list_price", "discontinued"),
    "employee": ("first_name", "last_name", "title", "city", "region", "country"),
}


def star_lookup(fact: DataFrame, star: "Star", attrs: Sequence[str]) -> DataFrame:
    """``fact`` with the requested dimension attributes, named ``<dim>_<attr>``
    from ``"<dim>.<attr>"`` (customer by id ignoring case and trailing spaces,
    product and employee by id). Only the dimensions asked for are joined;
    rows without a match stay, with nulls."""
    wanted: dict[str, list[str]] = {}
    for a in attrs:
        dim, _, col = a.partition(".")
        if dim not in LOOKUPS or col not in LOOKUPS[dim]:
            raise ValueError(f"unknown attribute {a!r}")
        wanted.setdefault(dim, []).append(col)
    out = fact
    if "customer" in wanted:
        from orderscope.operators.measures import customer_lookup

        lookup = customer_lookup(star.dim_customer).select(
            "customer_key", *[F.col(c).alias(f"customer_{c}") for c in wanted["customer"]]
        )
        out = out.withColumn("customer_key", loose_key("customer_id")).join(lookup, "customer_key", "left").drop("customer_key")
    if "product" in wanted:
        lookup = star.dim_product.select("product_id", *[F.col(c).alias(f"product_{c}") for c in wanted["product"]])
        out = out.join(lookup, "product_id", "left")
    if "employee" in wanted:
        lookup = star.dim_employee.select("employee_id", *[F.col(c).alias(f"employee_{c}") for c in wanted["employee"]])
        out = out.join(lookup, "employee_id", "left")
    return out


@dataclass(frozen=True)
class Star:
    """The star schema over a set of source (or raw) tables, built lazily.
    ``cleaned`` may supply already stored ``orders_clean`` and
    ``order_details_clean`` tables, which are then used instead of cleaning
    the order exports again."""

    sources: Mapping[str, DataFrame]
    cleaned: Mapping[str, DataFrame] | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.sources[name]

    @cached_property
    def orders_clean(self) -> DataFrame:
        if self.cleaned is not None:
            return self.cleaned["orders_clean"]
        return orders_clean(self["order_headers"])

    @cached_property
    def order_details_clean(self) -> DataFrame:
        if self.cleaned is not None:
            return self.cleaned["order_details_clean"]
        return order_details_clean(self["order_details"])

    @cached_property
    def sales_line(self) -> DataFrame:
        return sales_line(self.orders_clean, self.order_details_clean)

    @cached_property
    def lines(self) -> DataFrame:
        """The sales fact, one row per line (``fact_sales``)."""
        return fact_sales(self.sales_line, self["employees"], self["shippers"])

    @cached_property
    def orders(self) -> DataFrame:
        """The order-level fact (``fact_orders``)."""
        return fact_orders(self.orders_clean, self.order_details_clean)

    @cached_property
    def orders_attributed(self) -> DataFrame:
        """The order-level fact with employee and shipper attributes."""
        return with_order_attributes(self.orders, self["employees"], self["shippers"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self["products"], self["categories"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self["customers"])

    @cached_property
    def dim_employee(self) -> DataFrame:
        return dim_employee(self["employees"])

    @cached_property
    def dim_territory(self) -> DataFrame:
        return dim_territory(self["territories"], self["sales_regions"])

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dim_calendar(self.orders_clean)

    @cached_property
    def bridge(self) -> DataFrame:
        return bridge_employee_territory(self["employee_territories"])
