"""Exact arithmetic helpers for report figures."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def exact_mean(values: Column, places: int) -> Column:
    """Mean of non-null values rounded half away from zero to ``places`` decimals.

    The sum is taken as a decimal and divided once, so the rounding applies to the exact
    quotient rather than to a binary double that may sit just below a half.
    """
    total = F.sum(values.cast("decimal(20,4)"))
    n = F.count(values).cast("decimal(20,0)")
    return F.round(total / F.nullif(n, F.lit(0).cast("decimal(20,0)")), places).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is NULL or zero."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))
