"""Table writers: partitioned overwrites, sorted layouts, buckets and host clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], gathered: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a daily load idempotent: rerunning a day rewrites that
    day's folder and leaves every other folder's files untouched.  Rows are rebalanced on the
    partition columns first, so each folder gets few files; adaptive execution splits a
    folder's rows over several tasks when they are many and merges small folders' tasks.
    Rows whose folders are ``gathered`` in few tasks already are written as they lie.
    """
    rows = df if gathered else df.hint("rebalance", *partition_by)
    (rows.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Replace one partition by ``df``, whose ``column`` is ``value`` throughout; no rows empty it."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a Parquet dataset as a whole."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sorted(df: DataFrame, path: str, partitions: int, hash_keys: Sequence[str],
                 sort_by: Sequence[str] = ()) -> None:
    """Hash-partition into ``partitions`` files, optionally sort each file, and write.

    Sorting within partitions groups equal values together, which lets Parquet's
    dictionary and run-length encodings compress the files better.
    """
    out = df.repartition(partitions, *hash_keys)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, key: str) -> None:
    """Store ``df`` as a catalog table in ``buckets`` buckets on ``key``, sorted by ``key``.

    Tables bucketed the same way on the join key are joined without an exchange.  Rows are dealt to
    one task per bucket first, which then writes a single file.
    """
    (df.repartition(buckets, key).write.mode("overwrite")
       .bucketBy(buckets, key).sortBy(key)
       .option("path", path)
       .format("parquet")
       .saveAsTable(table))


def write_clustered(df: DataFrame, path: str, column: str, sort_by: Sequence[str] = ()) -> None:
    """Lay a table out with one folder per value of ``column``.

    A read filtered on ``column`` prunes every other folder, so it opens only that value's
    files.  Rows are rebalanced on the column so that each folder gets few, large files,
    while a very busy value is still split over several tasks.
    """
    out = df.hint("rebalance", column)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").partitionBy(column).parquet(path)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "append", partitions: int | None = None) -> None:
    """Write ``df`` into a relational database table through JDBC.

    ``partitions`` bounds the number of concurrent connections the export opens.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode(mode).jdbc(url, table, properties=properties or {})
