"""Shared inputs of the click-stream jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecraft.functions.web import host_key, utc_date
from tablecraft.operators.dedup import dedup_by_key, distinct_events, distinct_rows
from tablecraft.sources import read_table

# Span of the click data and the as-of date of the daily snapshots.
SPAN_START = dt.date(2023, 1, 1)
AS_OF = dt.date(2023, 3, 31)
UNKNOWN = "unknown"


#: Bytes of event files that one task reads.
EVENT_SPLIT = "32MB"
#: Partitions that shuffled events are dealt into at first, at least; adaptive execution merges small ones.
EVENT_PARTITIONS = 200


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw click events, read in small splits and shuffled in many partitions.

    Event files are about 20 times smaller than their rows in memory, and most jobs fold copies
    where they read them, so the split bounds the memory of a reading task as the table grows.
    Jobs then shuffle the events.  In a session with few partitions each would grow with the table;
    many are merged up to the advisory size (64 MB) and no further.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", EVENT_SPLIT)
    partitions = max(EVENT_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return read_table(spark, tables_dir, "web_events")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct click events (redeliveries collapsed) with lower-cased host and UTC date."""
    return (distinct_events(raw_events(spark, tables_dir))
            .withColumn("host", host_key()).withColumn("date", utc_date()))


def event_values(web_events: DataFrame, **values: Column) -> DataFrame:
    """The given expressions over each distinct event (redeliveries collapsed).

    Only these values and a fingerprint of the event are shuffled, not its URLs, agents and payload.
    """
    named = {f"_{name}": value for name, value in values.items()}
    timed = web_events.where(F.col("event_time").isNotNull()).withColumns(named)
    return distinct_rows(timed, list(named), ignore=["received_at", *named]).toDF(*values)


def daily_host_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per lower-cased host and UTC date."""
    ev = event_values(raw_events(spark, tables_dir), host=host_key(), date=utc_date())
    return ev.groupBy("host", "date").agg(F.count(F.lit(1)).alias("hits"))


def signed_in_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of signed-in users with an event time (repeats kept), with their UTC date."""
    return (raw_events(spark, tables_dir)
            .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .withColumn("date", utc_date()))


def devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device lookup with one row per device (repeated rows are copies)."""
    return dedup_by_key(read_table(spark, tables_dir, "devices"), ["device_id"])


def device_lookup(spark: SparkSession, tables_dir: str, attrs: list[str]) -> DataFrame:
    """Device id with ``attrs``, one row per device; the planner chooses how to join it by its size."""
    return devices(spark, tables_dir).select("device_id", *attrs)


def with_device_attrs(df: DataFrame, lookup: DataFrame, attrs: list[str], default: str | None = UNKNOWN) -> DataFrame:
    """Attach device attributes from ``lookup``; a NULL or unknown device, or a NULL attribute,
    gives ``default``.

    Rows without a device get join keys of their own, which match no device: a shuffle join then
    spreads them over all tasks, where NULL keys would meet in one.
    """
    own = F.concat(F.lit("none "), F.xxhash64(*df.columns).cast("string"))
    keyed = df.withColumn("_device", F.coalesce(F.col("device_id").cast("string"), own))
    known = lookup.select(F.col("device_id").cast("string").alias("_device"), *attrs)
    looked = keyed.join(known, "_device", "left").drop("_device")
    if default is not None:
        for a in attrs:
            looked = looked.withColumn(a, F.coalesce(F.col(a), F.lit(default)))
    return looked


def calendar(spark: SparkSession, start: dt.date = SPAN_START, end: dt.date = AS_OF) -> DataFrame:
    """One row per date of the span; its size is fixed by the span, so it is broadcast."""
    return F.broadcast(spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")))


# DuckDB building blocks for the independent statements of the click-stream jobs.

SQL_DATE = "(event_time AT TIME ZONE 'UTC')::DATE"

# Distinct events: rows with an event time, equal in all columns but received_at collapsed.
SQL_EVENTS = f"""
ev AS (
  SELECT user_id, device_id, ip, lower(host) AS host, url, referrer, user_agent,
         event_time AT TIME ZONE 'UTC' AS event_time, min(received_at) AT TIME ZONE 'UTC' AS received_at,
         payload, {SQL_DATE} AS date
  FROM web_events WHERE event_time IS NOT NULL
  GROUP BY user_id, device_id, ip, host, url, referrer, user_agent, web_events.event_time, payload)
"""

# Raw rows of signed-in users with an event time, repeats kept.
SQL_SIGNED_IN = f"""
si AS (
  SELECT user_id, device_id, ip, host, url, event_time AT TIME ZONE 'UTC' AS event_time, {SQL_DATE} AS date
  FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
"""

SQL_DEVICES = "dv AS (SELECT DISTINCT ON (device_id) * FROM devices)"

SQL_CALENDAR = """
cal AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY))::DATE AS date)
"""
