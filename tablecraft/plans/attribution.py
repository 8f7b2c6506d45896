"""Attribution of anonymous visits to users, so that users are neither missed nor counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.functions.web import utc_date
from tablecraft.operators.dedup import distinct_rows
from tablecraft.operators.nearest import nearest_in_time
from tablecraft.plans.web_common import SQL_EVENTS, raw_events
from tablecraft.runtime import new_run_dir
from tablecraft.sources.sinks import write_parquet

EVENT_COLUMNS = ("device_id", "ip", "host", "url", "event_time")


def attribute_anonymous(web_events: DataFrame) -> DataFrame:
    """Each distinct anonymous event with the user who signed in on its device nearest in time.

    The latest sign-in at or before the event decides, else the first one after it; of users who
    signed in at that same moment the smallest id counts.  Events without a device, or whose device
    nobody signed in on, keep a NULL user.  They never enter the join, so they don't gather in one task.
    """
    timed = web_events.where(F.col("event_time").isNotNull())
    anonymous = distinct_rows(timed.where(F.col("user_id").isNull()), EVENT_COLUMNS, ignore=["received_at"])
    sign_ins = (timed.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
                .select("device_id", "event_time", "user_id"))
    found = nearest_in_time(anonymous.where(F.col("device_id").isNotNull()), sign_ins,
                            "device_id", "event_time", "user_id")
    without = anonymous.where(F.col("device_id").isNull()).select(
        "*", F.lit(None).cast("long").alias("user_id"), F.lit("none").alias("resolution"))
    return found.unionByName(without)


def unattributed_by_day(attributed: DataFrame) -> DataFrame:
    """Per UTC date, the anonymous events and the share of them left without a user."""
    left = F.count_if(F.col("resolution") == "none")
    return attributed.groupBy(utc_date().alias("date")).agg(
        F.count(F.lit(1)).alias("anonymous_events"), left.alias("unattributed_events"),
        (left / F.count(F.lit(1))).alias("unattributed_share"))


def anonymous_event_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the attributed anonymous events and, beside them, the daily share left without a user."""
    root = new_run_dir(spark, "anonymous_attribution")
    write_parquet(attribute_anonymous(raw_events(spark, tables_dir)), f"{root}/events")
    events = spark.read.parquet(f"{root}/events")
    write_parquet(unattributed_by_day(events), f"{root}/unattributed_by_day")
    return events


# DuckDB statement computing the same result independently.
ANONYMOUS_EVENT_ATTRIBUTION_SQL = f"WITH {SQL_EVENTS.replace('lower(host) AS host', 'host')}," + """
s AS (SELECT device_id, event_time, min(user_id) AS u FROM ev
      WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL),
f AS (SELECT device_id, arg_min(u, event_time) AS u FROM s GROUP BY device_id)
SELECT a.device_id, a.ip, a.host, a.url, a.event_time, coalesce(s.u, f.u) AS user_id,
       CASE WHEN s.u IS NOT NULL THEN 'earlier' WHEN f.u IS NOT NULL THEN 'later' ELSE 'none' END AS resolution
FROM (SELECT * FROM ev WHERE user_id IS NULL) a
  ASOF LEFT JOIN s ON s.device_id = a.device_id AND s.event_time <= a.event_time
  LEFT JOIN f ON f.device_id = a.device_id
"""
