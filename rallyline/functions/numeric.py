"""Exact rounding helpers for reported shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_ratio(numerator: Column, denominator: Column, decimals: int = 1) -> Column:
    """``numerator / denominator`` rounded half to even at ``decimals`` places, computed on integers.

    Rounding a double product such as ``100 * share`` can land a hair off a
    tie; working on the integer quotient and remainder gives the exact
    half-even result. Null when the denominator is 0 or null.
    """
    scale = 10**decimals
    num = numerator.cast("long") * scale
    den = F.nullif(denominator.cast("long"), F.lit(0))
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("long")
    twice = r * 2
    rounded = F.when(twice > den, q + 1).when((twice == den) & (q % 2 != 0), q + 1).otherwise(q)
    return rounded / F.lit(float(scale))
