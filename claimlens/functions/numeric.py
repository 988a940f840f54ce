"""Exact rounding and guarded ratios as Column expressions.

Rates and averages are rounded half away from zero on the *exact* ratio of two integers,
so the result never depends on floating-point ties or on the order of a sum.  For a
numerator ``n`` and a positive denominator ``d`` the rounded value at ``p`` places is
``sign(n) * ((2 * |n| * 10^p + d) div (2 * d)) / 10^p``, computed in 38-digit
integers, so totals of any real size fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.schemas import MONEY


WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    zero_value: float | None = None,
) -> Column:
    """``numerator / denominator`` of two integer columns, rounded half away from zero.

    A zero or NULL denominator gives ``zero_value`` (NULL by default).
    """
    n = _col(numerator).cast(WHOLE)
    d = _col(denominator).cast(WHOLE)
    scale = 10**places
    magnitude = F.call_function("div", F.abs(n) * (2 * scale) + d, d + d)
    rounded = (F.signum(n) * magnitude).cast("double") / F.lit(float(scale))
    fallback = F.lit(zero_value).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(rounded)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded ``numerator / denominator`` as a double; NULL when either is NULL or the
    denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def money(c: Column | str) -> Column:
    """Dollars and cents as ``decimal(18,2)``."""
    return _col(c).cast(MONEY)


def count_if(condition: Column) -> Column:
    """Rows where ``condition`` is true; 0 over no rows."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def zero_money(c: Column) -> Column:
    """A money sum that reads 0.00 instead of NULL over no rows."""
    return F.coalesce(c, F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
