"""Report building blocks: ranked top-k tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position as ``rank_col``.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each partition keeps
    only its best ``k`` rows, so no full sort or global shuffle happens.  Numbering then
    runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *[c for c in df.columns])
