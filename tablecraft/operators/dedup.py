"""Deduplication of facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are identical copies.

    ``dropDuplicates`` is an aggregate with a map-side partial step, so repeated copies are
    removed before the shuffle and a hot key does not reach the reducer as many rows.
    """
    return df.dropDuplicates(list(keys))


def dedup_redeliveries(df: DataFrame, arrival: str = "received_at") -> DataFrame:
    """Collapse rows equal in every column except ``arrival`` (NULLs equal), keeping the earliest arrival.

    Grouping on all value columns compares them exactly and null-safely; the shuffle is
    hashed on every column, so one busy user or host is spread over all reducers.
    """
    keys = [c for c in df.columns if c != arrival]
    return df.groupBy(*keys).agg(F.min(arrival).alias(arrival)).select(*df.columns)


def distinct_events(web_events: DataFrame) -> DataFrame:
    """Click events: rows with an event time, redeliveries and exact repeats collapsed."""
    return dedup_redeliveries(web_events.where(F.col("event_time").isNotNull()))


def distinct_rows(df: DataFrame, keep: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns of each distinct row; rows that differ only in ``ignore`` are one row.

    Long texts are not shuffled unless kept: rows are compared by a 128-bit fingerprint of all
    other columns.  Two different rows share it with a probability of about 1e-13 in ten trillion
    rows.  NULLs equal each other only.
    """
    compared = [c for c in df.columns if c not in ignore]
    values = [F.col(c) for c in compared] + [F.col(c).isNull() for c in compared]
    prints = [F.xxhash64(F.lit(seed), *values).alias(f"_print{seed}") for seed in (1, 2)]
    return df.select(*keep, *prints).distinct().select(*keep)
