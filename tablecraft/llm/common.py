"""Column expressions and distributed running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base in taken:
        base += "_"
    return base


def running_totals(rows: DataFrame, group: str, bucket: str, order: Sequence[Column],
                   values: dict[str, str]) -> DataFrame:
    """Add, for each ``{new: value}``, the sum of ``value`` over the rows before this one in ``group``.

    ``bucket`` cuts each group into consecutive ranges of the order, so a group of any size is
    spread over many tasks: totals are summed inside (group, bucket), and one row per bucket
    carries the sums of the buckets before.  ``group`` and ``bucket`` must not be NULL.
    """
    sums = rows.groupBy(group, bucket).agg(*[F.sum(v).alias(f"_{new}") for new, v in values.items()])
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, bucket, *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}")
                                           for new in values])
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    part = rows.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(new) for new, v in values.items()])
    joined = part.join(offsets, [group, bucket])
    return joined.select(*rows.columns, *[(F.col(new) + F.col(f"_{new}")).alias(new) for new in values])
