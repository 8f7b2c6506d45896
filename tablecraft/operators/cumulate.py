"""Cumulative activity tables: date lists per key, maintained daily and rebuilt in one pass.

Every table here has two builders that must agree row for row: a one-pass backfill for a
date, and a daily step that advances the previous date's rows with one day of activity.
The daily step is what runs in production; the backfill seeds a table and checks the step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecraft.operators.dimension import period_spine
from tablecraft.sources.sinks import overwrite_partitions, replace_partition


def as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def active_days(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Distinct (keys, date) activity; the partial aggregate collapses a busy key per task."""
    return df.select(*keys, date_col).distinct()


def datelist_backfill(days: DataFrame, keys: Sequence[str], as_of: dt.date, list_col: str,
                      newest_first: bool, date_col: str = "date") -> DataFrame:
    """Snapshot for ``as_of``: each key's distinct active dates up to it, sorted.

    The list per key is bounded by the number of days in the span, not by event volume.
    """
    upto = days.where(F.col(date_col) <= as_of)
    return (upto.groupBy(*keys)
                .agg(F.sort_array(F.collect_set(date_col), asc=not newest_first).alias(list_col))
                .withColumn("date", as_date(as_of)))


def datelist_snapshots(days: DataFrame, keys: Sequence[str], start: dt.date, end: dt.date, list_col: str,
                       newest_first: bool) -> DataFrame:
    """The snapshots of every date from ``start`` to ``end`` in one pass.

    ``days`` (keys, date) is grouped once per key; each snapshot's list is then cut from the key's
    own list, so the activity is read and shuffled once, whatever the number of snapshots.
    """
    whole = days.where(F.col("date") <= as_date(end)).groupBy(*keys).agg(
        F.sort_array(F.collect_set("date"), asc=not newest_first).alias("_all"))
    first = F.greatest(F.array_min("_all"), as_date(start))
    dated = whole.select(*keys, "_all", F.explode(period_spine(first, as_date(end))).alias("date"))
    return dated.select(*keys, F.filter("_all", lambda d: d <= F.col("date")).alias(list_col), "date")


def write_snapshots(path: str, days: DataFrame, keys: Sequence[str], start: dt.date, end: dt.date, list_col: str,
                    newest_first: bool) -> None:
    """Write one partition per snapshot date from ``start`` to ``end``; other dates stay untouched.

    Dates before the first activity get a partition without rows, also where an earlier run left some.
    """
    snapshots = datelist_snapshots(days, keys, start, end, list_col, newest_first)
    overwrite_partitions(snapshots, path, ["date"])
    first = days.where(F.col("date") <= as_date(end)).agg(F.min("date")).first()[0]
    empty_until = end if first is None else min(first - dt.timedelta(days=1), end)
    for day in range((empty_until - start).days + 1):
        replace_partition(snapshots.limit(0), path, "date", start + dt.timedelta(days=day))


def datelist_step(prev: DataFrame, today: DataFrame, keys: Sequence[str], day: dt.date,
                  list_col: str, newest_first: bool) -> DataFrame:
    """Advance the snapshot of ``day - 1`` by the keys active on ``day``.

    Active keys gain ``day`` at the front (newest first) or back (oldest first); idle keys
    carry their list unchanged.  Only one row per active key meets the previous table.
    """
    p = prev.select(*keys, list_col).alias("p")
    t = today.select(*keys).distinct().withColumn("_active", F.lit(True)).alias("t")
    joined = p.join(t, [F.col(f"p.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys], "full")
    old = F.coalesce(F.col(f"p.{list_col}"), F.array().cast(f"array<date>"))
    new = F.array(as_date(day))
    grown = F.concat(new, old) if newest_first else F.concat(old, new)
    out = [F.coalesce(F.col(f"p.{k}"), F.col(f"t.{k}")).alias(k) for k in keys]
    out.append(F.when(F.col("t._active"), grown).otherwise(F.col(f"p.{list_col}")).alias(list_col))
    out.append(as_date(day).alias("date"))
    return joined.select(*out)


def run_datelist_day(spark: SparkSession, path: str, days: DataFrame, keys: Sequence[str],
                     day: dt.date, list_col: str, newest_first: bool) -> None:
    """Daily job: derive the ``day`` partition from the stored ``day - 1`` partition.

    The previous partition is read with partition pruning; the result replaces only the
    ``day`` partition, so a rerun of the day rewrites identical rows.
    """
    prev = spark.read.parquet(path).where(F.col("date") == as_date(day - dt.timedelta(days=1)))
    today = days.where(F.col("date") == as_date(day))
    overwrite_partitions(datelist_step(prev, today, keys, day, list_col, newest_first), path, ["date"])


def days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def monthly_slots(daily: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Reduced fact: one row per (month, keys) with one array slot per day of the month.

    ``daily`` holds (month, keys, date, metrics).  Slot ``d`` (1-based) holds day ``d``'s
    value and 0 on idle days.  The per-group map has at most 31 entries.
    """
    entry = F.struct(F.dayofmonth("date").alias("d"), *[F.col(m) for m in metrics])
    g = daily.groupBy("month", *keys).agg(F.map_from_entries(
        F.collect_list(F.struct(F.dayofmonth("date"), entry))).alias("_m"))
    cols = [F.col("month"), *[F.col(k) for k in keys]]
    def slot_value(metric: str):
        return lambda d: F.coalesce(F.element_at(F.col("_m"), d)[metric], F.lit(0)).cast("int")

    for m in metrics:
        cols.append(F.transform(F.sequence(F.lit(1), days_in_month(F.col("month"))), slot_value(m))
                    .alias(m + "_array"))
    return g.select(*cols)


def monthly_slots_step(prev: DataFrame, day_rows: DataFrame, keys: Sequence[str], day: dt.date,
                       metrics: Sequence[str]) -> DataFrame:
    """Write one day's values into that day's slot of the month's rows.

    Keys without a row for the month start from a month of zeros; keys idle on the day get a
    zero.  Setting (not adding) the slot makes a rerun change nothing and a corrected reload
    replace what the day held before.
    """
    month = as_date(day.replace(day=1))
    p = prev.where(F.col("month") == month).alias("p")
    t = day_rows.alias("t")
    joined = p.join(t, [F.col(f"p.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys], "full")
    slot = day.day - 1
    zeros = F.array_repeat(F.lit(0), days_in_month(month))
    out = [month.alias("month"), *[F.coalesce(F.col(f"p.{k}"), F.col(f"t.{k}")).alias(k) for k in keys]]
    def put_slot(metric: str):
        return lambda x, i: F.when(i == slot, F.coalesce(F.col(f"t.{metric}"), F.lit(0)).cast("int")).otherwise(x)

    for m in metrics:
        base = F.coalesce(F.col(f"p.{m}_array"), zeros)
        out.append(F.transform(base, put_slot(m)).alias(m + "_array"))
    return joined.select(*out)
