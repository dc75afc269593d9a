"""Rounding that matches array-style rounding: scale, round half to even, unscale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """``rint(c * 10^digits) / 10^digits``.

    Spark's ``round``/``bround`` work on the decimal expansion of the double and
    disagree with scale-then-rint on values such as 23/40 (0.575 stored as
    0.57499...).  The scale-then-rint order is what the inventory formulas use.
    """
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def positive_or_zero(c: Column) -> Column:
    """``c`` when positive, else 0.0 (never -0.0, never null for a null input)."""
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def guarded_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``num / den * scale`` when ``den > 0``, else 0 (negative denominators count as none)."""
    return F.when(den > 0, num / den * F.lit(scale)).otherwise(F.lit(0.0))
