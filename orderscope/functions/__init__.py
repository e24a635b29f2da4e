"""Column-level helpers shared by the operators: date parsing and date parts,
loose key matching, line amounts, shipping status, money labels and
equal-width binning. All are built-in Spark expressions (no Python UDFs)."""

from orderscope.functions.amounts import line_amounts, shipping_status
from orderscope.functions.dates import date_key, parse_date, year_month
from orderscope.functions.keys import loose_key
from orderscope.functions.labels import money_label

__all__ = [
    "date_key",
    "line_amounts",
    "loose_key",
    "money_label",
    "parse_date",
    "shipping_status",
    "year_month",
]
