"""Loose text matching used by the dashboard measures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_key(col: Column | str) -> Column:
    """Comparison key that ignores case and trailing spaces.

    The dashboard treats ``ABCDEF``, ``abcdef`` and ``ABCDEF `` as one customer,
    and merges names that differ only that way. Null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def loose_in(col: Column, values: Iterable[str | None]) -> Column:
    """Slicer membership: ``col`` matches one of ``values`` ignoring case and
    trailing spaces; ``None`` among the values selects blanks (nulls)."""
    vals = list(values)
    keys = [loose_key(F.lit(v)) for v in vals if v is not None]
    cond = loose_key(col).isin(*keys) if keys else F.lit(False)
    if any(v is None for v in vals):
        cond = cond | col.isNull()
    return cond


def exact_in(col: Column, values: Iterable[object]) -> Column:
    """Slicer membership on exact values; ``None`` among the values selects nulls."""
    vals = list(values)
    present = [v for v in vals if v is not None]
    cond = col.isin(*present) if present else F.lit(False)
    if any(v is None for v in vals):
        cond = cond | col.isNull()
    return cond
