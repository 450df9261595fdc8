"""Finite numbers, and report rounding rules.

Summary tables round at 2 decimals with halves away from zero; dashboard
figures round at 1 decimal with halves to even. Both scale in double
arithmetic first, then round the scaled double to an integer exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def round_half_away(col: Column, digits: int) -> Column:
    """x * 10^digits in double, rounded to an integer with halves away from zero."""
    scale = float(10**digits)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column, digits: int) -> Column:
    """x * 10^digits in double, rounded to an integer with halves to even."""
    scale = float(10**digits)
    return F.bround(col * F.lit(scale), 0) / F.lit(scale)
