"""Money and shipping columns derived for every order line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amounts(
    unit_price: str = "unit_price", quantity: str = "quantity", discount: str = "discount"
) -> dict[str, Column]:
    """gross_sales, discount_value and net_sales of a line, unrounded, freight ignored."""
    gross = F.col(unit_price) * F.col(quantity)
    return {
        "gross_sales": gross,
        "discount_value": gross * F.col(discount),
        "net_sales": gross * (F.lit(1.0) - F.col(discount)),
    }


def shipping_status(shipped: str = "shipped_date", required: str = "required_date") -> dict[str, Column]:
    """Three-valued on-time flag and signed delay in days.

    The flag is null while unshipped, true when shipped on or before the due
    date and false otherwise, also when the due date is unknown. The delay is
    shipped minus due, negative when early, null when either date is null."""
    s, r = F.col(shipped), F.col(required)
    return {
        "shipped_on_time_flag": F.when(s.isNull(), F.lit(None).cast("boolean"))
        .when(s <= r, F.lit(True))
        .otherwise(F.lit(False)),
        "shipping_delay_days": F.datediff(s, r),
    }
