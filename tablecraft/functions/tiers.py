"""Banding expressions: quality tiers and numeric bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Quality tiers of a mean rating: strictly above each cut, highest first; the rest,
# a missing rating included, is the last label.
QUALITY_CUTS = (8.0, 7.0, 6.0)
QUALITY_LABELS = ("star", "good", "average", "bad")


def classify_tiers(value: Column, cuts: Sequence[float] = QUALITY_CUTS,
                   labels: Sequence[str] = QUALITY_LABELS) -> Column:
    """First label whose cut the value exceeds; the final label otherwise (NULL included)."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    expr = F.lit(labels[-1])
    for cut, label in reversed(list(zip(cuts, labels[:-1]))):
        expr = F.when(value > F.lit(cut), F.lit(label)).otherwise(expr)
    return expr


def step_band(value: Column, step: int, top: int) -> Column:
    """Band label 'lo-hi' of integer width ``step`` (lower bound inclusive), and 'top+' from ``top`` up."""
    lo = (F.floor(value / F.lit(step)) * F.lit(step)).cast("long")
    band = F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(step)).cast("string"))
    return F.when(value >= F.lit(top), F.lit(f"{top}+")).otherwise(band)
