"""Percentages and score arithmetic with the rounding the reports use."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole, rounded half-to-even; null when whole is 0 or null."""
    ratio = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.bround(ratio, digits)


def clip(c: Column, lo, hi) -> Column:
    """Clamp into [lo, hi] and truncate to an integer; null stays null."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c).cast("long")


def rescale(c: Column, src: tuple[float, float], dst: tuple[float, float]) -> Column:
    """Linear map of a clamped value from the ``src`` range onto ``dst``; null stays null."""
    (s0, s1), (d0, d1) = src, dst
    clamped = F.least(F.greatest(c.cast("double"), F.lit(float(s0))), F.lit(float(s1)))
    mapped = (clamped - F.lit(float(s0))) * F.lit((d1 - d0) / (s1 - s0)) + F.lit(float(d0))
    return F.when(c.isNotNull(), mapped)
