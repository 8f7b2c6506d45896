"""Serving layer: settled batch results before a cutoff, fresh streaming results after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F


def merge_batch_and_speed(batch: DataFrame, speed: DataFrame, cutoff: dt.date, date_col: str = "date") -> DataFrame:
    """Rows of ``batch`` dated before ``cutoff`` and rows of ``speed`` from it on, labelled by source.

    Each side is filtered at the cutoff before the union, so no date is served twice.
    """
    old = batch.where(F.col(date_col) < F.lit(cutoff)).withColumn("source", F.lit("batch"))
    new = speed.where(F.col(date_col) >= F.lit(cutoff)).withColumn("source", F.lit("speed"))
    return old.unionByName(new)


def with_peaks(windows: DataFrame, key: str = "host", value: str = "hits") -> DataFrame:
    """Mark the windows in which a key's ``value`` is the highest of all its windows; ties are all peaks."""
    top = windows.groupBy(key).agg(F.max(value).alias("_top"))
    return windows.join(top, key).withColumn("is_peak", F.col(value) == F.col("_top")).drop("_top")
