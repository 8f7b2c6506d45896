"""Data-quality checks: each returns rows of (check, observed figure, verdict)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def check_rows(summary: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Turn a one-row summary of counts into one row per check; a check passes at 0."""
    entries = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("observed")) for c in checks]
    return (summary.select(F.inline(F.array(*entries)))
                   .withColumn("passed", F.col("observed") == 0))


def rate_checks(summary: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Turn a one-row summary of rates into rows of (check_name, observed, threshold, passed)."""
    entries = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast("double").alias("observed"),
                        F.lit(t).cast("double").alias("threshold")) for c, t in thresholds.items()]
    return (summary.select(F.inline(F.array(*entries)))
                   .withColumn("passed", F.col("observed") <= F.col("threshold")))


def null_rate(col) -> F.Column:
    """Share of rows where ``col`` is NULL."""
    return F.avg(col.isNull().cast("double"))


def key_audit(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Rows, non-null keys held by more than one row, and rows with a NULL key part."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.sum("n").cast("long").alias("rows"),
        F.count_if(~any_null & (F.col("n") > 1)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
    ).withColumn("passed", (F.col("duplicate_keys") == 0) & (F.col("null_key_rows") == 0))
