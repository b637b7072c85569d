"""Rounding of a double on its exact binary value.

Spark's ``round`` and ``bround`` round the shortest decimal text of a double,
so 1.005 (really 1.00499999999999989...) becomes 1.01. Reports here round the
exact value instead: 1.005 gives 1.0 and 2.675 gives 2.67.

The product x * 10^p is split into a rounded part and its exact error with
Dekker's two-product, so the side of the half-way point is decided exactly,
using only double arithmetic inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1


def _split(x: Column) -> tuple[Column, Column]:
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    return hi, x - hi


def _split_const(v: float) -> tuple[float, float]:
    c = v * _SPLITTER
    hi = c - (c - v)
    return hi, v - hi


def round_exact(c: Column, places: int, half_even: bool = False) -> Column:
    """Round to ``places`` decimals; ties go away from zero, or to even.

    NULL, NaN and infinities pass through unchanged.
    """
    x = c.cast("double")
    scale = float(10 ** places)
    s_hi, s_lo = _split_const(scale)
    a = F.abs(x)
    prod = a * F.lit(scale)
    a_hi, a_lo = _split(a)
    err = ((a_hi * F.lit(s_hi) - prod) + a_hi * F.lit(s_lo) + a_lo * F.lit(s_hi)) + a_lo * F.lit(s_lo)
    low = F.floor(prod)
    # Exact sign of a * 10^p - (low + 0.5): the first difference is exact near a tie.
    side = (prod - (low + F.lit(0.5))) + err
    if half_even:
        tie = low + F.when(low % 2 == 1, F.lit(1)).otherwise(F.lit(0))
    else:
        tie = low + F.lit(1)
    units = F.when(side > 0, low + F.lit(1)).when(side < 0, low).otherwise(tie)
    rounded = F.signum(x) * (units.cast("double") / F.lit(scale))
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(finite, rounded + F.lit(0.0)).otherwise(x)
