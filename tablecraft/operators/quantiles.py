"""Exact percentiles (linear interpolation) without holding a whole group in one task.

``percentile`` keeps every distinct value of a group in one task's buffer.  Here each
requested rank is located by repeated histograms instead: the values still in play for a
rank are counted in ``bins`` equal-width bins, and the bin holding the rank becomes the
next range.  Values of one bin form a contiguous stretch of the sorted order, so a range is
kept as the bin's own minimum and maximum and nothing is lost to rounding.  Once a range
holds at most ``final_rows`` rows (or one value), the rank is read off a window over the
range's distinct values.  Only per-bin counts and per-rank ranges move between rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tablecraft.runtime import new_run_dir


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                      bins: int = 1024, final_rows: int = 200_000, max_rounds: int = 12) -> DataFrame:
    """One row per group with ``p<NN>`` columns: the percentile at position p*(n-1), interpolated.

    NULL values are ignored; a group with no values gets no row.
    """
    g = list(groups)
    data = df.select(*g, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    sizes = data.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ranks = []
    for p in probs:
        pos = F.lit(p) * (F.col("_n") - 1)
        ranks += [F.floor(pos).cast("long"), F.ceil(pos).cast("long")]
    targets = (sizes.select(*g, "_n", "_lo", "_hi", F.explode(F.array_distinct(F.array(*ranks))).alias("_k"))
               .select(*g, "_k", "_lo", "_hi", F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_in")))
    # Stored ranks have a known size: the planner broadcasts them, and the values stay where they are.
    folder = new_run_dir(df.sparkSession, "percentiles")

    def stored(ranges: DataFrame, step: int) -> DataFrame:
        ranges.write.parquet(f"{folder}/{step}")
        return df.sparkSession.read.parquet(f"{folder}/{step}")

    targets = stored(targets, 0)
    for step in range(1, max_rounds + 1):
        open_ = targets.where((F.col("_in") > final_rows) & (F.col("_hi") > F.col("_lo")))
        if open_.isEmpty():
            break
        targets = stored(_refine(data, targets, g, bins), step)
    values = _pick(data, targets, g)
    out = sizes.select(*g, "_n")
    for p in probs:
        pos = F.lit(p) * (F.col("_n") - 1)
        lo_k, hi_k = F.floor(pos).cast("long"), F.ceil(pos).cast("long")
        lo_v = values.select(*g, F.col("_k").alias("_klo"), F.col("_value").alias("_vlo"))
        hi_v = values.select(*g, F.col("_k").alias("_khi"), F.col("_value").alias("_vhi"))
        out = (out.withColumn("_klo", lo_k).withColumn("_khi", hi_k)
                  .join(lo_v, [*g, "_klo"]).join(hi_v, [*g, "_khi"])
                  .withColumn(_name(p), F.col("_vlo") + (pos - F.col("_klo")) * (F.col("_vhi") - F.col("_vlo")))
                  .drop("_klo", "_khi", "_vlo", "_vhi"))
    return out.drop("_n")


def _name(p: float) -> str:
    return "p" + f"{p * 100:g}".replace(".", "_")


def _in_range(data: DataFrame, targets: DataFrame, g: list[str]) -> DataFrame:
    """Rows of ``data`` inside each target's [lo, hi] range, tagged with the target rank."""
    t = targets.select(*g, "_k", "_lo", "_hi", "_below")
    return data.join(t, g).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))


def _refine(data: DataFrame, targets: DataFrame, g: list[str], bins: int) -> DataFrame:
    """Narrow each open target to the bin holding its rank; settled targets pass through."""
    settled = targets.where(~((F.col("_in") > 0) & (F.col("_hi") > F.col("_lo"))))
    open_t = targets.where((F.col("_in") > 0) & (F.col("_hi") > F.col("_lo")))
    rows = _in_range(data, open_t, g)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    b = F.least(F.floor((F.col("_v") - F.col("_lo")) / width).cast("long"), F.lit(bins - 1))
    hist = rows.groupBy(*g, "_k", "_below", b.alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
    w = Window.partitionBy(*g, "_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_before", F.col("_below") + F.coalesce(F.sum("_c").over(w), F.lit(0)))
    chosen = hist.where((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_c")))
    narrowed = chosen.select(*g, "_k", F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                             F.col("_before").alias("_below"), F.col("_c").alias("_in"))
    return settled.unionByName(narrowed)


def _pick(data: DataFrame, targets: DataFrame, g: list[str]) -> DataFrame:
    """The value at each target rank, from a window over its range's distinct values."""
    rows = _in_range(data, targets, g)
    distinct = rows.groupBy(*g, "_k", "_below", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g, "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    distinct = distinct.withColumn("_before", F.col("_below") + F.coalesce(F.sum("_c").over(w), F.lit(0)))
    hit = distinct.where((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_c")))
    return hit.select(*g, "_k", F.col("_v").alias("_value"))


def median_of_counts(df: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """One row per group with the median of a whole-numbered ``value``, the mean of the middle two if even.

    Rows are counted per distinct value first; only those counts are ordered.
    """
    counted = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select("*", F.sum("_n").over(upto).alias("_upto"), F.sum("_n").over(Window.partitionBy(*groups)).alias("_all"))
    lower, upper = (F.min(F.when(2 * F.col("_upto") >= F.col("_all") + more, F.col(value))) for more in (0, 1))
    return ranked.groupBy(*groups).agg(((lower + upper) / 2).alias(name))
