"""Loading raw click events: validation, quarantine, deduplication, reloads, upserts and retention.

The clean event table is partitioned by the UTC event date.  Every load replaces only the
partitions it writes (dynamic partition overwrite), so reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecraft.functions.web import parse_payload, payload_amount, payload_field, payload_is_object, utc_date
from tablecraft.operators.dedup import dedup_redeliveries, distinct_events
from tablecraft.plans.web_common import AS_OF, devices, raw_events
from tablecraft.runtime import new_run_dir, work_database
from tablecraft.sources.schemas import WEB_EVENTS
from tablecraft.sources.sinks import overwrite_partitions, replace_partition, write_parquet

SOURCE_COLUMNS = tuple(f.name for f in WEB_EVENTS.fields)
RELOAD_DAY = dt.date(2023, 3, 15)
RETENTION_DAYS = 30
SAMPLE_BUCKETS = 10
REASON_NO_TIME = "missing_event_time"
REASON_BAD_PAYLOAD = "bad_payload"


def with_validation(raw: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid row, else why it is rejected."""
    valid_payload = payload_is_object(parse_payload())
    reason = (F.when(F.col("event_time").isNull(), F.lit(REASON_NO_TIME))
               .when(~valid_payload, F.lit(REASON_BAD_PAYLOAD)))
    return raw.withColumn("reason", reason)


def clean_events(raw: DataFrame) -> DataFrame:
    """Valid rows, redeliveries collapsed to the earliest arrival, with ``event_date``."""
    valid = with_validation(raw).where(F.col("reason").isNull()).drop("reason")
    return dedup_redeliveries(valid).withColumn("event_date", utc_date())


def quarantined(raw: DataFrame) -> DataFrame:
    return with_validation(raw).where(F.col("reason").isNotNull())


def load_events(spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str,
                day: dt.date | None = None) -> None:
    """Batch load: clean rows into their event-date partitions, rejected rows into quarantine.

    With ``day`` only that event date is loaded and only its partitions are replaced, or emptied
    when the day has no such rows any more (rows without an event time belong to no day); the
    date filter becomes a range on ``event_time`` that prunes Parquet row groups.
    """
    raw = raw_events(spark, tables_dir)
    if day is not None:
        start = dt.datetime.combine(day, dt.time())
        raw = raw.where((F.col("event_time") >= F.lit(start))
                        & (F.col("event_time") < F.lit(start + dt.timedelta(days=1))))
    rejected = quarantined(raw).withColumn("event_date", utc_date())
    if day is None:
        overwrite_partitions(clean_events(raw), clean_path, ["event_date"])
        write_parquet(rejected, quarantine_path, ["event_date"])
    else:
        replace_partition(clean_events(raw), clean_path, "event_date", day)
        replace_partition(rejected, quarantine_path, "event_date", day)


def web_events_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, deduplicated, date-partitioned event table after a full load."""
    root = new_run_dir(spark, "web_events_ingest")
    load_events(spark, tables_dir, f"{root}/events", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/events").select(*SOURCE_COLUMNS, "event_date")


def web_events_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows rejected by the load, each with its reason, read back from the quarantine table."""
    root = new_run_dir(spark, "web_events_ingest")
    load_events(spark, tables_dir, f"{root}/events", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select(*SOURCE_COLUMNS, "reason")


def web_events_payload_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns from each event's JSON payload, parsed once per row."""
    raw = raw_events(spark, tables_dir).withColumn("_p", parse_payload())
    p = F.col("_p")
    return raw.select("user_id", "event_time", "url", payload_is_object(p).alias("payload_valid"),
                      payload_field(p, "country").alias("country"),
                      payload_field(p, "content_type").alias("content_type"),
                      payload_amount(p).alias("amount"), payload_field(p, "currency").alias("currency"))


def daily_partition_reload(spark: SparkSession, tables_dir: str, day: dt.date = RELOAD_DAY) -> DataFrame:
    """Load every date, reload ``day`` twice, and count the rows of each date partition."""
    root = new_run_dir(spark, "daily_partition_reload")
    clean, quarantine = f"{root}/events", f"{root}/quarantine"
    load_events(spark, tables_dir, clean, quarantine)
    load_events(spark, tables_dir, clean, quarantine, day)
    load_events(spark, tables_dir, clean, quarantine, day)
    return (spark.read.parquet(clean).groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- device dimension upsert

DEVICE_DIM_COLUMNS = ("device_id", "first_seen", "last_seen", "days_seen", "browser_type", "device_type",
                      "in_lookup")


def device_day_activity(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
               .withColumn("date", utc_date()))


def device_batch(activity: DataFrame) -> DataFrame:
    """First and last event and distinct active days per device, over all given days."""
    return activity.groupBy("device_id").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.countDistinct("date").cast("int").alias("days_seen"))


def merge_device_day(target: DataFrame, activity: DataFrame, day: dt.date) -> DataFrame:
    """Merge one day into the device table: update seen devices, insert new ones.

    A day already merged changes nothing: it only counts as a new active day when it is
    after the device's last seen date, and first/last seen are minima and maxima.
    """
    d = activity.where(F.col("date") == F.lit(day)).groupBy("device_id").agg(
        F.min("event_time").alias("d_first"), F.max("event_time").alias("d_last")).alias("d")
    t = target.select("device_id", "first_seen", "last_seen", "days_seen").alias("t")
    j = t.join(d, "device_id", "full")
    new_day = F.col("d_first").isNotNull() & (F.col("last_seen").isNull() | (F.to_date("last_seen") < F.lit(day)))
    return j.select(
        "device_id",
        F.least("first_seen", "d_first").alias("first_seen"),
        F.greatest("last_seen", "d_last").alias("last_seen"),
        (F.coalesce("days_seen", F.lit(0)) + F.when(new_day, 1).otherwise(0)).cast("int").alias("days_seen"))


def with_device_lookup(dim: DataFrame, devs: DataFrame) -> DataFrame:
    look = devs.select("device_id", "browser_type", "device_type", F.lit(True).alias("in_lookup"))
    return (dim.join(look, "device_id", "left")
               .withColumn("in_lookup", F.coalesce("in_lookup", F.lit(False)))
               .select(*DEVICE_DIM_COLUMNS))


def device_activity_upsert(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Device dimension seeded from all days before ``as_of``, then ``as_of`` merged in twice.

    Each merge writes a new version of the table, which the next merge reads; the lineage
    is cut at every version.
    """
    root = new_run_dir(spark, "device_dim")
    activity = device_day_activity(raw_events(spark, tables_dir))
    devs = devices(spark, tables_dir)
    write_parquet(with_device_lookup(device_batch(activity.where(F.col("date") < F.lit(as_of))), devs),
                  f"{root}/v0")
    current = f"{root}/v0"
    for i in (1, 2):
        merged = merge_device_day(spark.read.parquet(current), activity, as_of)
        write_parquet(with_device_lookup(merged, devs), f"{root}/v{i}")
        current = f"{root}/v{i}"
    return spark.read.parquet(current).select(*DEVICE_DIM_COLUMNS)


# ---------------------------------------------------------------- hourly dedup

#: Tasks that share the merge of one event date.
TASKS_PER_DATE = 8
#: Order in which hourly files keep the events of a visit together, so that they compress well.
VISIT_ORDER = ("ip", "device_id", "event_time")


def hourly_dedup(raw: DataFrame) -> DataFrame:
    """Deduplicate each arrival hour on its own: one row per event per hour of ``received_at``.

    One shuffle brings each hour into one task, where its copies are folded and its partition is written.
    """
    values = [c for c in SOURCE_COLUMNS if c != "received_at"]
    ev = raw.where(F.col("event_time").isNotNull()).withColumn(
        "arrival_hour", F.date_format("received_at", "yyyy-MM-dd-HH"))
    folded = ev.repartition("arrival_hour").groupBy("arrival_hour", *values).agg(F.min("received_at").alias("received_at"))
    return folded.sortWithinPartitions("arrival_hour", *VISIT_ORDER)


def load_arrival_hour(raw: DataFrame, path: str, hour: dt.datetime) -> None:
    """Hourly job: deduplicate one hour of arrivals and replace only that hour's partition."""
    start = hour.replace(minute=0, second=0, microsecond=0)
    rows = raw.where((F.col("received_at") >= F.lit(start))
                     & (F.col("received_at") < F.lit(start + dt.timedelta(hours=1))))
    overwrite_partitions(hourly_dedup(rows), path, ["arrival_hour"], gathered=True)


def merge_hours(hours: DataFrame) -> DataFrame:
    """Merge hourly partitions into event-date partitions, keeping each event's earliest arrival.

    One shuffle deals the rows by date and by a hash of the visitor, so that copies meet and a date
    is merged and written by a few tasks.
    """
    share = F.pmod(F.xxhash64("ip", "device_id"), F.lit(TASKS_PER_DATE))
    rows = hours.select(*SOURCE_COLUMNS, utc_date().alias("event_date"), share.alias("_share"))
    return dedup_redeliveries(rows.repartition("event_date", "_share")).drop("_share")


def web_events_hourly_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly deduplicated arrival partitions, merged into deduplicated event-date partitions."""
    root = new_run_dir(spark, "hourly_dedup")
    overwrite_partitions(hourly_dedup(raw_events(spark, tables_dir)), f"{root}/hours", ["arrival_hour"], gathered=True)
    overwrite_partitions(merge_hours(spark.read.parquet(f"{root}/hours")), f"{root}/events", ["event_date"],
                         gathered=True)
    return spark.read.parquet(f"{root}/events").select(*SOURCE_COLUMNS, "event_date")


# ---------------------------------------------------------------- sampling and retention

def in_repeatable_sample(buckets: int = SAMPLE_BUCKETS) -> Column:
    """True for about 1/``buckets`` of events, chosen by a hash of each event's own values."""
    values = [c for c in SOURCE_COLUMNS if c != "received_at"]
    return F.pmod(F.xxhash64(*values), F.lit(buckets)) == 0


def event_sample_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event counts estimated from a repeatable 10% sample of distinct events."""
    events = distinct_events(raw_events(spark, tables_dir))
    return (events.groupBy(utc_date().alias("date")).agg(F.count_if(in_repeatable_sample()).alias("sampled_events"))
                  .withColumn("estimated_events", (F.col("sampled_events") * SAMPLE_BUCKETS).cast("double")))


def event_retention_purge(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                          days: int = RETENTION_DAYS) -> DataFrame:
    """Store events partitioned by date in a managed table, then drop partitions past the horizon.

    Dropping a partition of a managed table deletes its folder; retained partitions keep
    their files.  Only partition names (one per day) are listed on the driver.
    """
    table = f"{work_database(spark)}.event_retention_" + new_run_dir(spark, "retention").rsplit("/", 1)[-1]
    rows = raw_events(spark, tables_dir).where(F.col("event_time").isNotNull()).withColumn("event_date", utc_date())
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").format("parquet").saveAsTable(table)
    oldest = as_of - dt.timedelta(days=days - 1)
    for part in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = part[0].split("=", 1)[1]
        if not oldest <= dt.date.fromisoformat(value) <= as_of:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (event_date = DATE'{value}')")
    spark.catalog.refreshTable(table)
    return spark.table(table).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))



# DuckDB statements computing the same results independently, over the source tables
# registered as views under their own names.

_VALID_JSON = "(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT')"
_SOURCE = ("user_id, device_id, ip, host, url, referrer, user_agent, event_time AT TIME ZONE 'UTC' AS event_time, "
           "received_at AT TIME ZONE 'UTC' AS received_at, payload")

_CLEAN = f"""
WITH v AS (SELECT * FROM web_events WHERE event_time IS NOT NULL AND {_VALID_JSON}),
clean AS (
  SELECT user_id, device_id, ip, host, url, referrer, user_agent, event_time AT TIME ZONE 'UTC' AS event_time,
         min(received_at) AT TIME ZONE 'UTC' AS received_at, payload, (event_time AT TIME ZONE 'UTC')::DATE AS event_date
  FROM v GROUP BY user_id, device_id, ip, host, url, referrer, user_agent, v.event_time, payload)
"""

WEB_EVENTS_INGEST_SQL = _CLEAN + "SELECT * FROM clean"

WEB_EVENTS_QUARANTINE_SQL = f"""
SELECT {_SOURCE}, CASE WHEN event_time IS NULL THEN 'missing_event_time' ELSE 'bad_payload' END AS reason
FROM web_events WHERE event_time IS NULL OR NOT coalesce({_VALID_JSON}, false)
"""

WEB_EVENTS_PAYLOAD_FLATTEN_SQL = f"""
WITH r AS (SELECT *, coalesce({_VALID_JSON}, false) AS ok FROM web_events)
SELECT user_id, event_time AT TIME ZONE 'UTC' AS event_time, url, ok AS payload_valid,
       CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN payload END, '$.country') END AS country,
       CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN payload END, '$.content_type') END AS content_type,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(CASE WHEN ok THEN payload END, '$.amount') AS DECIMAL(10,2)) END
         AS amount,
       CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN payload END, '$.currency') END AS currency
FROM r
"""

DAILY_PARTITION_RELOAD_SQL = _CLEAN + "SELECT event_date, count(*) AS rows FROM clean GROUP BY event_date"

DEVICE_ACTIVITY_UPSERT_SQL = """
WITH a AS (SELECT device_id, min(event_time) AT TIME ZONE 'UTC' AS first_seen,
                  max(event_time) AT TIME ZONE 'UTC' AS last_seen,
                  count(DISTINCT (event_time AT TIME ZONE 'UTC')::DATE)::INT AS days_seen
           FROM web_events WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY device_id),
dv AS (SELECT DISTINCT ON (device_id) * FROM devices)
SELECT a.*, dv.browser_type, dv.device_type, dv.device_id IS NOT NULL AS in_lookup
FROM a LEFT JOIN dv USING (device_id)
"""

WEB_EVENTS_HOURLY_DEDUP_SQL = """
SELECT user_id, device_id, ip, host, url, referrer, user_agent, event_time AT TIME ZONE 'UTC' AS event_time,
       min(received_at) AT TIME ZONE 'UTC' AS received_at, payload, (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM web_events WHERE event_time IS NOT NULL
GROUP BY user_id, device_id, ip, host, url, referrer, user_agent, web_events.event_time, payload
"""

EVENT_RETENTION_PURGE_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS rows FROM web_events
WHERE event_time IS NOT NULL AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-03-02' AND DATE '2023-03-31'
GROUP BY 1
"""
