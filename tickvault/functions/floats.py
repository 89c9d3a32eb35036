"""NaN-aware tests on double columns.

Spark orders NaN above every number, so ``NaN > x`` is true. The quality rules
treat NaN like a missing value: a comparison with NaN or null is false. These
helpers give that meaning while infinities still compare normally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: str | Column) -> Column:
    """The value, with NaN turned into null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_finite(c: str | Column) -> Column:
    """True for a real, finite number; false for null, NaN and both infinities."""
    v = _col(c)
    return F.coalesce(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), F.lit(False))


def is_bad(c: str | Column) -> Column:
    """Null, NaN, +inf or -inf."""
    return ~is_finite(c)


def gt(a: str | Column, b) -> Column:
    """``a > b`` that is false (null) when either side is null or NaN."""
    bb = b if isinstance(b, Column) else F.lit(b)
    return nan_as_null(a) > nan_as_null(bb)


def lt(a: str | Column, b) -> Column:
    bb = b if isinstance(b, Column) else F.lit(b)
    return nan_as_null(a) < nan_as_null(bb)
