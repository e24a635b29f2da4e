"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _is_digit(ch: Column) -> Column:
    return ch.between("0", "9")


def parse_date(col: Column | str) -> Column:
    """A text that is a real calendar date written exactly as yyyy-MM-dd becomes
    that date; every other text (other layouts, impossible days such as
    2023-02-30, N/A, 0000-00-00) becomes null instead of failing the job.

    The layout is checked with a few character tests (ten characters, dashes at
    5 and 8, a digit at each end, so no surrounding blanks) and the value with
    Spark's own date cast, which rejects non-digits and impossible days; this
    is several times cheaper per row than a regular expression and a pattern
    parse."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    layout = (
        (F.length(text) == 10)
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & _is_digit(F.substring(text, 1, 1))
        & _is_digit(F.substring(text, 10, 1))
    )
    return F.when(layout, text.try_cast("date"))


def coerce_dates(df, cols):
    """``df`` with each listed column that exists parsed as a date (bad values
    become null); listed columns that are absent are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_date(c) for c in present}) if present else df


def date_key(col: Column | str) -> Column:
    """Integer key yyyymmdd of a date, null for a null date."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def year_month(col: Column | str) -> Column:
    """Month of a date as text yyyy-MM."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def month_index(col: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1): consecutive months differ by one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def month_of_index(col: Column | str) -> Column:
    """First day of the month with the given month index."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))
