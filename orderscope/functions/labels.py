"""Compact money labels for chart annotations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(col: Column | str, symbol: str = "R$") -> Column:
    """``R$ 1.2M`` from a magnitude of a million, ``R$ 3.4K`` from a thousand,
    otherwise whole units with thousands separators.

    The unit is chosen before rounding, so 999,999 gives ``R$ 1000.0K``.
    ``format_number`` rounds the exact binary value half to even, as Python's
    ``format`` does (1.25 gives 1.2)."""
    c = F.col(col) if isinstance(col, str) else col
    magnitude = F.abs(c)

    def scaled(div: float, unit: str) -> Column:
        return F.concat(F.regexp_replace(F.format_number(c / F.lit(div), 1), ",", ""), F.lit(unit))

    body = (
        F.when(magnitude >= 1_000_000, scaled(1_000_000.0, "M"))
        .when(magnitude >= 1_000, scaled(1_000.0, "K"))
        .otherwise(F.format_number(c, 0))
    )
    return F.when(c.isNotNull(), F.concat(F.lit(symbol + " "), body))
