"""Ordered positions and running totals that do not sort a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def bucketed_positions(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                       running: Sequence[str] = ()) -> DataFrame:
    """Add ``pos`` (1-based position per key along ``order``) and ``cum_<c>`` running sums.

    ``bucket`` must not decrease along ``order`` (for example the month of a date ordered by
    date).  Counts and sums per (key, bucket) form a small table whose running totals give
    each bucket's offset; rows are then numbered inside their (key, bucket) only.  A key
    with a long history is thus spread over its buckets instead of one task.
    """
    sums = [F.sum(F.col(c).cast("long")).alias(f"_b_{c}") for c in running]
    per_bucket = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_b_n"), *sums)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, bucket, F.coalesce(F.sum("_b_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in running])
    rows = df.join(offsets, [*keys, bucket], "inner")
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    out = rows.withColumn("pos", F.col("_off_n") + F.row_number().over(inner))
    for c in running:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(F.col(c).cast("long")).over(upto))
    return out.drop("_off_n", *[f"_off_{c}" for c in running])


def best_stretches(df: DataFrame, key: str, bucket: str, order: Sequence[str], flag: str, n: int) -> DataFrame:
    """Per key, the most flagged rows among any ``n`` consecutive ones, and how often that is reached.

    Returns games_played (all rows), max_flagged (NULL with fewer than ``n`` rows) and stretches_at_max.
    The flags of the stretch that ends at position p are the running count at p less that at p - n,
    which an equi-join on the position finds, so no row's stretch is scanned again.
    """
    pos = (bucketed_positions(df.withColumn(flag, F.col(flag).cast("int")), [key], bucket, order, running=[flag])
           .select(key, "pos", F.col(f"cum_{flag}").alias("_cum")))
    before = pos.select(key, (F.col("pos") + n).alias("pos"), F.col("_cum").alias("_before"))
    full = pos.where(F.col("pos") >= n).join(before, [key, "pos"], "left")
    counted = (full.groupBy(key, (F.col("_cum") - F.coalesce("_before", F.lit(0))).alias("_flagged"))
               .agg(F.count(F.lit(1)).alias("_times")))
    best = counted.groupBy(key).agg(F.max("_flagged").cast("int").alias("max_flagged"),
                                    F.max_by("_times", "_flagged").alias("stretches_at_max"))
    played = pos.groupBy(key).agg(F.count(F.lit(1)).alias("games_played"))
    return played.join(best, key, "left").select(
        key, "games_played", "max_flagged", F.coalesce("stretches_at_max", F.lit(0)).cast("long").alias("stretches_at_max"))


def with_rank(df: DataFrame, members: DataFrame, groups: Sequence[str], value: str, rank: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of ``members`` in the row's group whose ``value`` is larger.

    Ranks are computed over the distinct values of a group and joined back, so no task orders all of
    a group's members.  NULL groups are groups like others.
    """
    levels = members.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*groups).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*groups, value]
    ranked = levels.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                           (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank))
    same = [df[k].eqNullSafe(ranked[f"_of_{k}"]) for k in keys]
    return df.join(ranked, same, "left").drop(*[f"_of_{k}" for k in keys])
