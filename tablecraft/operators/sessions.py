"""Inactivity-gap sessions that stay balanced when one key holds a large share of the events.

A window over a whole key puts all of that key's events into one task.  Here each key's
events are split into fixed time buckets (at least as long as the gap).  Gaps are measured
inside a bucket; the first event of a bucket looks back to the latest event of the key's
previous non-empty bucket, read from a per-bucket summary table.  A session's start is the
latest session-opening event at or before each event: inside the bucket by a running
maximum, otherwise carried from earlier buckets through the same summary table.  Every
event-level window is partitioned by (key, bucket); only the small summary tables are
ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablecraft.runtime import shared_dir

# Default bucket length: at least every gap used here (five minutes), and short enough that a
# key holding a large share of the rows is spread over many tasks.
BUCKET_SECONDS = 900


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def _join_summary(ev: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-(key, bucket) summary to the events; NULL key parts match each other."""
    s = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_bucket").alias("_s_bucket"),
                       *[c for c in summary.columns if c not in (*keys, "_bucket")])
    on = [ev[k].eqNullSafe(s[f"_s_{k}"]) for k in keys] + [ev["_bucket"] == s["_s_bucket"]]
    return ev.join(s, on, "inner").drop(*[f"_s_{k}" for k in keys], "_s_bucket")


def previous_time(events: DataFrame, keys: Sequence[str], ts: str, bucket_seconds: int,
                  order: Sequence[str] = ()) -> DataFrame:
    """Add ``_prev``: the time of the key's previous event in (``ts``, ``order``) order.

    Exact whenever the previous event is less than one bucket earlier; otherwise it may be
    an earlier event of the bucket summary or NULL, which for gap tests up to the bucket
    length gives the same answer ("more than the gap").  Also adds ``_bucket``.
    """
    width = bucket_seconds * 1_000_000
    ev = events.withColumn("_bucket", F.floor(_micros(F.col(ts)) / F.lit(width)).cast("long"))
    summary = ev.groupBy(*keys, "_bucket").agg(F.max(ts).alias("_bucket_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", F.lag("_bucket_last").over(wb).alias("_before_bucket"))
    ev = _join_summary(ev, summary, keys)
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts, *order)
    inner = F.lag(ts).over(w)
    return ev.withColumn("_prev", F.when(inner.isNull(), F.col("_before_bucket")).otherwise(inner)) \
             .drop("_before_bucket")


def assign_sessions(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                    bucket_seconds: int = BUCKET_SECONDS, order: Sequence[str] = ()) -> DataFrame:
    """Add ``session_start`` to each event: a new session opens after more than ``gap_seconds`` idle.

    Two events exactly ``gap_seconds`` apart stay in one session.
    """
    if bucket_seconds < gap_seconds:
        raise ValueError("buckets must be at least as long as the gap")
    ev = previous_time(events, keys, ts, bucket_seconds, order)
    gap = gap_seconds * 1_000_000
    opens = F.col("_prev").isNull() | ((_micros(F.col(ts)) - _micros(F.col("_prev"))) > gap)
    ev = ev.withColumn("_open", F.when(opens, F.col(ts)))
    w = (Window.partitionBy(*keys, "_bucket").orderBy(ts, *order)
         .rowsBetween(Window.unboundedPreceding, 0))
    ev = ev.withColumn("_start_here", F.max("_open").over(w))
    # The event-level rows feed both the per-bucket summary and the final join; a reliable
    # checkpoint in the shared folder computes the deduplication and windows once.
    shared_dir(ev.sparkSession)
    ev = ev.checkpoint(eager=True)
    last_open = ev.groupBy(*keys, "_bucket").agg(F.max("_open").alias("_last_open"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_open.select(*keys, "_bucket", F.last("_last_open", ignorenulls=True).over(wb).alias("_carry"))
    ev = _join_summary(ev, carry, keys)
    return (ev.withColumn("session_start", F.coalesce("_start_here", "_carry"))
              .drop("_bucket", "_prev", "_open", "_start_here", "_carry"))


def session_rows(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                 url: str | None = "url", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per session: keys, start, end (last event plus the gap), event count, URL list.

    The URL list is in event order, ties broken by URL, joined with ','.
    """
    tagged = assign_sessions(events, keys, ts, gap_seconds, bucket_seconds)
    aggs = [F.max(ts).alias("last_event"), F.count(F.lit(1)).alias("event_count")]
    if url:
        aggs.append(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(ts, url))),
                                             lambda x: x[url]), ",").alias("url_list"))
    out = tagged.groupBy(*keys, "session_start").agg(*aggs)
    return out.withColumn("session_end", F.col("last_event") + F.expr(f"INTERVAL {gap_seconds} SECONDS"))
