"""Ratio and integer expressions that never fail on a zero or missing input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def percent(num, den) -> Column:
    """``num / den * 100`` (divide first, then scale); NULL on a zero denominator."""
    return ratio(num, den) * 100.0


def half_toward_zero(c) -> Column:
    """Exact 64-bit ``c div 2``: the integer half, truncated toward zero."""
    x = _col(c).cast("long")
    # x % 2 keeps the sign of x, so x - x % 2 is even and the shift is exact.
    return F.shiftright(x - x % 2, 1)
