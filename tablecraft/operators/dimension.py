"""Cumulative dimensions and type-0/1/2/3 history.

A cumulative snapshot holds one row per (entity, period) carrying all history so far in an
array.  It is built two ways that must agree: a one-pass backfill over all periods, and a
step that advances the previous period's rows with one new period of facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def period_spine(first: Column, last: Column) -> Column:
    """Every period from ``first`` through ``last`` (empty when ``first`` is later)."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())


def runs_of_equal(df: DataFrame, keys: Sequence[str], order: str, tracked: Sequence[str]) -> DataFrame:
    """Number consecutive runs of equal ``tracked`` values per key (NULLs compare equal).

    Adds ``run_id``: a running count of changes along ``order``.  A gap in ``order`` also
    starts a new run, so a run always covers consecutive periods.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    changed = changed | (F.lag(order).over(w) != F.col(order) - 1)
    flagged = df.withColumn("_changed", F.coalesce(changed, F.lit(True)).cast("int"))
    running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("run_id", F.sum("_changed").over(running)).drop("_changed")


def scd2_backfill(snapshots: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str],
                  as_of: int, carry: Sequence[str] = ()) -> DataFrame:
    """Type-2 history up to ``as_of`` in one pass over dense per-period snapshots.

    One row per key and maximal run of consecutive periods with equal ``tracked`` values;
    ``start_date`` and ``end_date`` are the run's first and last period (inclusive).
    ``carry`` columns take their value from the run's last period.
    """
    upto = snapshots.where(F.col(period) <= as_of)
    runs = runs_of_equal(upto, keys, period, tracked)
    aggs = [F.min(period).alias("start_date"), F.max(period).alias("end_date")]
    aggs += [F.max_by(c, period).alias(c) for c in carry]
    return (runs.groupBy(*keys, "run_id", *tracked).agg(*aggs)
                .drop("run_id")
                .withColumn("current_year", F.lit(as_of)))


def scd2_advance(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                 tracked: Sequence[str], period: int, carry: Sequence[str] = ()) -> DataFrame:
    """Advance a type-2 history by one period.

    Closed rows are carried as they are.  The open row of a key (ending the previous
    period) is extended when the new snapshot's tracked values equal it (NULL-safe);
    otherwise it stays closed and a new one-period run opens.  New keys open a run; keys
    missing from the snapshot keep their rows.  Only open rows meet the snapshot in a join,
    so the join's size follows the number of keys, not the length of history.
    """
    prev = period - 1
    cols = [*carry, *keys, *tracked, "start_date", "end_date"]
    closed = history.where(F.col("end_date") < prev).select(*cols)
    open_rows = history.where(F.col("end_date") == prev).select(*cols)
    o = open_rows.alias("o")
    s = snapshot.select(*keys, *tracked, *carry).alias("s")
    joined = o.join(s, [F.col(f"o.{k}") == F.col(f"s.{k}") for k in keys], "full")

    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    has_o = F.col("o.start_date").isNotNull()
    has_s = F.col(f"s.{keys[0]}").isNotNull()

    def row(src: str, start: Column, end: int, carry_src: str) -> Column:
        fields = [F.coalesce(F.col(f"o.{k}"), F.col(f"s.{k}")).alias(k) for k in keys]
        fields += [F.col(f"{src}.{c}").alias(c) for c in tracked]
        fields += [F.col(f"{carry_src}.{c}").alias(c) for c in carry]
        return F.struct(*fields, start.cast("int").alias("start_date"),
                        F.lit(end).cast("int").alias("end_date"))

    extended = row("o", F.col("o.start_date"), period, "s")
    kept_open = row("o", F.col("o.start_date"), prev, "o")
    opened = row("s", F.lit(period), period, "s")
    versions = (F.when(has_o & has_s & same, F.array(extended))
                 .when(has_o & has_s, F.array(kept_open, opened))
                 .when(has_o, F.array(kept_open))
                 .otherwise(F.array(opened)))
    advanced = joined.select(F.inline(versions)).select(*cols)
    return closed.unionByName(advanced).withColumn("current_year", F.lit(period))


def type013_attributes(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Type 0, 1 and 3 views of an attribute with one value per (key, period).

    ``first_*``: value in the earliest period (type 0); ``current_*``: value in the latest
    period (type 1); ``previous_*``: value in the latest period whose value differs from the
    current one, NULL when there is none (type 3).  All three are aggregates, so no window
    over a key's history is needed.
    """
    agg = df.groupBy(key).agg(
        F.min(period).alias("first_period"), F.max(period).alias("last_period"),
        F.min_by(value, period).alias("first_value"), F.max_by(value, period).alias("current_value"),
    )
    prev = (df.join(agg.select(key, "current_value"), key)
              .where(~F.col(value).eqNullSafe(F.col("current_value")))
              .groupBy(key).agg(F.max_by(value, period).alias("previous_value")))
    return agg.join(prev, key, "left")
