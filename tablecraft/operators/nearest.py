"""Nearest-in-time joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

BUCKET_SECONDS = 900


def nearest_in_time(rows: DataFrame, marks: DataFrame, key: str, ts: str, value: str,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Give each row the ``value`` of its key's latest mark at or before it, else of the first after it.

    Adds ``value`` and ``resolution`` ('earlier', 'later' or 'none').  Of marks at one time the
    smallest value counts.  Each row of ``rows`` is returned once; ``key`` and ``ts`` must not be
    NULL in either table.

    Rows and marks are ordered only inside their (key, time bucket).  A table with one row per key
    and bucket carries the last mark of the buckets before, so no task sorts a whole key.  A row
    without an earlier mark comes before all of them, so its first later mark is the key's first.
    """
    width = bucket_seconds * 1_000_000
    bucket = F.floor(F.unix_micros(ts) / F.lit(width)).alias("_bucket")
    mark = F.struct(F.col(ts).alias("at"), F.col("_value").alias("value")).alias("_mark")
    points = (marks.groupBy(key, ts).agg(F.min(value).alias("_value")).select(key, ts, bucket, mark))
    both = rows.select("*", bucket, F.lit(True).alias("_asks")).unionByName(points, allowMissingColumns=True)

    per_bucket = both.groupBy(key, "_bucket").agg(F.min("_mark").alias("_min"), F.max("_mark").alias("_max"))
    of_key = Window.partitionBy(key)
    earlier = of_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_bucket", F.max("_max").over(earlier).alias("_before"),
                                F.min("_min").over(of_key).alias("_first"))
    upto = Window.partitionBy(key, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (both.join(carried, [key, "_bucket"]).withColumn("_here", F.max("_mark").over(upto))
             .where("_asks").withColumn("_last", F.coalesce("_here", "_before")))
    resolution = (F.when(F.col("_last").isNotNull(), "earlier").when(F.col("_first").isNotNull(), "later")
                  .otherwise("none"))
    return found.select(*rows.columns, F.coalesce("_last", "_first")["value"].alias(value),
                        resolution.alias("resolution"))
