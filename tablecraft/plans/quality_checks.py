"""Data-quality checks over the raw tables and the click stream.

Each check is an aggregate job that reports an observed figure next to its threshold and a
pass/fail verdict, so a pipeline can stop before publishing bad data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.functions.numbers import safe_ratio
from tablecraft.functions.web import host_key, parse_payload, payload_field, url_path, utc_date
from tablecraft.operators.quality import key_audit, null_rate, rate_checks
from tablecraft.operators.sessions import BUCKET_SECONDS, previous_time
from tablecraft.plans.web_common import (AS_OF, SPAN_START, SQL_CALENDAR, SQL_DEVICES, SQL_EVENTS, calendar,
                                         devices, event_values, events, raw_events)
from tablecraft.sources import read_table
from tablecraft.sources.schemas import KEYS

AUDITED_TABLES = ("game_details", "actor_films", "player_seasons", "games", "devices", "match_details", "matches")
# Thresholds: share of NULLs allowed per checked field.
NULL_RATE_LIMITS = {"ip": 0.0, "url": 0.0, "event_time": 0.0, "country": 0.02, "content_type": 0.03}
FRESHNESS_AS_OF = dt.datetime(2023, 4, 1)
FRESHNESS_LIMIT_HOURS = 48.0
NEAR_DUPLICATE_SECONDS = 300
NEAR_DUPLICATE_LIMIT = 0.01
VOLUME_DROP = 0.85
ROW_COUNT_CHANGE_LIMIT = 0.05
BASELINE_END = dt.date(2023, 1, 8)
OUTLIER_EVENTS = 1000
STALE_CHANGE = 0.0001
CHECKOUT_RATIO_FLOOR = 0.01
CADENCE_SECONDS = 300
CADENCE_MIN_GAPS = 3
# User-agent fragments of automated clients, matched without regard to case.
BOT_AGENT_WORDS = ("bot", "crawler", "spider", "probe", "uptime", "headless", "python-requests")
HEARTBEAT_PATH = "/api/v1/heartbeat"


def primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate and NULL declared keys of the raw tables, one row per table."""
    out = None
    for name in AUDITED_TABLES:
        r = key_audit(read_table(spark, tables_dir, name), name, KEYS[name])
        out = r if out is None else out.unionByName(r)
    return out


def event_null_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL shares of who (ip), what (url), when (event_time), country and content type."""
    raw = raw_events(spark, tables_dir).withColumn("_p", parse_payload())
    summary = raw.agg(
        null_rate(F.col("ip")).alias("ip"), null_rate(F.col("url")).alias("url"),
        null_rate(F.col("event_time")).alias("event_time"),
        null_rate(payload_field(F.col("_p"), "country")).alias("country"),
        null_rate(payload_field(F.col("_p"), "content_type")).alias("content_type"))
    return rate_checks(summary, NULL_RATE_LIMITS)


def event_freshness_check(spark: SparkSession, tables_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF,
                          limit_hours: float = FRESHNESS_LIMIT_HOURS) -> DataFrame:
    """Age of the newest event against an explicit as-of time."""
    agg = raw_events(spark, tables_dir).agg(F.max("event_time").alias("latest_event_time"),
                                            F.max("received_at").alias("latest_received_at"))
    age = (F.unix_micros(F.lit(as_of)) - F.unix_micros("latest_event_time")) / 3.6e9
    return agg.select("latest_event_time", "latest_received_at", age.alias("age_hours"),
                      (age <= limit_hours).alias("passed"))


def event_day_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct UTC hours per expected date; a complete day has all 24 hours."""
    rows = raw_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    per = rows.groupBy(utc_date().alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(F.hour("event_time")).cast("int").alias("hours_present"))
    out = calendar(spark).join(per, "date", "left").select(
        "date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("hours_present", F.lit(0)).cast("int").alias("hours_present"))
    return out.withColumn("passed", (F.col("rows") > 0) & (F.col("hours_present") == 24))


def event_near_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, share of a user's repeat hits on one URL within five minutes of the previous hit.

    The previous hit comes from windows over (user, url, 15-minute bucket) plus a per-bucket
    summary, so a busy user-URL pair is not sorted in one task.
    """
    ev = events(spark, tables_dir).where(F.col("user_id").isNotNull()).select("user_id", "url", "event_time", "date")
    prev = previous_time(ev, ["user_id", "url"], "event_time", BUCKET_SECONDS)
    gap = F.unix_micros("event_time") - F.unix_micros("_prev")
    near = F.col("_prev").isNotNull() & (gap > 0) & (gap <= NEAR_DUPLICATE_SECONDS * 1_000_000)
    per = prev.groupBy("date").agg(F.count(F.lit(1)).alias("events"), F.count_if(near).alias("near_duplicates"))
    observed = F.col("near_duplicates") / F.col("events")
    return per.select("date", "events", "near_duplicates", observed.alias("observed"),
                      F.lit(NEAR_DUPLICATE_LIMIT).alias("threshold"), (observed <= NEAR_DUPLICATE_LIMIT).alias("passed"))


def daily_counts(spark: SparkSession, tables_dir: str, by_host: bool) -> DataFrame:
    """Zero-filled daily raw row counts over the span, per lower-cased host or overall ('ALL')."""
    rows = raw_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    seg = host_key() if by_host else F.lit("ALL")
    counts = rows.groupBy(seg.alias("segment"), utc_date().alias("date")).agg(F.count(F.lit(1)).alias("rows"))
    spine = (counts.select("segment").distinct()
             .select("segment", F.explode(F.sequence(F.lit(SPAN_START), F.lit(AS_OF))).alias("date")))
    return (spine.join(counts, ["segment", "date"], "left")
                 .select("segment", "date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def event_volume_drop_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose volume is 15% or more under the previous seven days' mean, overall and per host."""
    counts = daily_counts(spark, tables_dir, False).unionByName(daily_counts(spark, tables_dir, True))
    w = Window.partitionBy("segment").orderBy("date").rowsBetween(-7, -1)
    out = counts.withColumn("avg_prev_7", F.avg("rows").over(w).cast("double"))
    out = out.where(F.col("date") >= F.lit(BASELINE_END))
    passed = (F.col("rows") > VOLUME_DROP * F.col("avg_prev_7")) | (F.col("avg_prev_7") == 0)
    return out.select("date", "segment", "rows", "avg_prev_7", passed.alias("passed"))


def event_row_count_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of the raw row count; more than 5% either way fails."""
    counts = daily_counts(spark, tables_dir, False)
    prev = counts.select((F.date_add("date", 1)).alias("date"), F.col("rows").alias("previous_rows"))
    out = counts.join(prev, "date").where(F.col("date") > F.lit(SPAN_START))
    change = safe_ratio(F.col("rows") - F.col("previous_rows"), F.col("previous_rows"))
    return out.select("date", "rows", "previous_rows", change.alias("change"),
                      (change.isNotNull() & (F.abs(change) <= ROW_COUNT_CHANGE_LIMIT)).alias("passed"))


def device_orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids of the click stream without a row in the device lookup."""
    per_id = (raw_events(spark, tables_dir).where(F.col("device_id").isNotNull())
              .groupBy("device_id").agg(F.count(F.lit(1)).alias("n")))
    known = devices(spark, tables_dir).select("device_id", F.lit(True).alias("known"))
    j = per_id.join(known, "device_id", "left")
    orphan = F.col("known").isNull()
    agg = j.agg(F.count(F.lit(1)).alias("distinct_ids"), F.count_if(orphan).alias("orphan_ids"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"))
    return agg.select("distinct_ids", "orphan_ids", safe_ratio(F.col("orphan_ids"), F.col("distinct_ids"))
                      .alias("orphan_share"), "orphan_rows")


def new_url_path_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL paths first seen after the first week of the period."""
    rows = raw_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    per = rows.groupBy(url_path().alias("path")).agg(F.min("event_time").alias("first_seen"),
                                                     F.count(F.lit(1)).alias("rows"))
    start = dt.datetime.combine(BASELINE_END, dt.time())
    return per.withColumn("is_new", F.col("first_seen") >= F.lit(start))


def outlier_user_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: user-days, mean and median events per user-day, the maximum, and users over 1,000."""
    rows = raw_events(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    per_user = rows.groupBy(utc_date().alias("date"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("user_days"), F.avg("n").alias("mean_events"),
        F.percentile("n", 0.5).alias("median_events"), F.max("n").alias("max_events"),
        F.count_if(F.col("n") > OUTLIER_EVENTS).alias("outlier_user_days"))


def user_count_additivity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether distinct users per host add up to distinct users per day."""
    rows = (raw_events(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .select(utc_date().alias("date"), host_key().alias("host"), "user_id").distinct())
    per_host = rows.groupBy("date", "host").agg(F.count(F.lit(1)).alias("u"))
    total = rows.groupBy("date").agg(F.countDistinct("user_id").alias("total_users"))
    summed = per_host.groupBy("date").agg(F.sum("u").cast("long").alias("sum_of_host_users"))
    return total.join(summed, "date").withColumn("additive", F.col("total_users") == F.col("sum_of_host_users"))


def is_bot_agent() -> Column:
    """True for the user agents of robots, scripts and probes."""
    words = "|".join(w.replace("-", r"\-") for w in BOT_AGENT_WORDS)
    return F.lower(F.coalesce("user_agent", F.lit(""))).rlike(words)


def automated_traffic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (ip, host): robot agents, exact five-minute cadence gaps and heartbeat calls."""
    ev = events(spark, tables_dir).select("ip", "host", "event_time", "url", "user_agent")
    prev = previous_time(ev, ["ip", "host"], "event_time", BUCKET_SECONDS)
    cadence = (F.unix_micros("event_time") - F.unix_micros("_prev")) == CADENCE_SECONDS * 1_000_000
    agg = prev.groupBy("ip", "host").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_bot_agent()).alias("bot_agent_events"),
        F.count_if(F.coalesce(cadence, F.lit(False))).alias("cadence_gaps"),
        F.count_if(url_path() == HEARTBEAT_PATH).alias("heartbeat_events"))
    flagged = ((F.col("bot_agent_events") > 0) | (F.col("cadence_gaps") >= CADENCE_MIN_GAPS)
               | (F.col("heartbeat_events") > 0))
    return agg.withColumn("flagged", flagged)


def stale_value_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-days whose hits barely moved from the day before (a stuck feed)."""
    counts = daily_counts(spark, tables_dir, True).withColumnRenamed("segment", "host")
    prev = counts.select("host", F.date_add("date", 1).alias("date"), F.col("rows").alias("previous_hits"))
    out = counts.withColumnRenamed("rows", "hits").join(prev, ["host", "date"]).where(F.col("date") > F.lit(SPAN_START))
    stale = (F.col("previous_hits") > 0) & (
        F.abs(F.col("hits") - F.col("previous_hits")) / F.col("previous_hits") < STALE_CHANGE)
    return out.select("host", "date", "hits", "previous_hits", stale.alias("stale"))


def checkout_completion_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed checkouts over checkout page views per day; under 1% fails."""
    ev = event_values(raw_events(spark, tables_dir), date=utc_date(), path=url_path())
    per = ev.groupBy("date").agg(F.count_if(F.col("path") == "/checkout").alias("checkout_views"),
                                 F.count_if(F.col("path") == "/checkout/complete").alias("completions"))
    per = per.where(F.col("checkout_views") > 0)
    ratio = F.col("completions") / F.col("checkout_views")
    return per.select("date", "checkout_views", "completions", ratio.alias("ratio"),
                      (ratio >= CHECKOUT_RATIO_FLOOR).alias("passed"))


# DuckDB statements computing the same results independently, over the source tables
# registered as views under their own names.


SQL_PATH = ("CASE WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)', 1) = '' THEN '/' "
            "ELSE regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)', 1) END")
_VALID_JSON = "(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT')"

PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, sum(n)::BIGINT AS rows,
       count(*) FILTER ({' AND '.join(k + ' IS NOT NULL' for k in KEYS[t])} AND n > 1) AS duplicate_keys,
       coalesce(sum(n) FILTER ({' OR '.join(k + ' IS NULL' for k in KEYS[t])}), 0)::BIGINT AS null_key_rows,
       count(*) FILTER ({' AND '.join(k + ' IS NOT NULL' for k in KEYS[t])} AND n > 1) = 0
         AND coalesce(sum(n) FILTER ({' OR '.join(k + ' IS NULL' for k in KEYS[t])}), 0) = 0 AS passed
FROM (SELECT {', '.join(KEYS[t])}, count(*) AS n FROM {t} GROUP BY ALL)""" for t in AUDITED_TABLES)

EVENT_NULL_RATE_CHECK_SQL = f"""
WITH r AS (SELECT *, CASE WHEN coalesce({_VALID_JSON}, false)
                          THEN json_extract_string(CASE WHEN coalesce({_VALID_JSON}, false) THEN payload END, '$.country')
                          END AS country,
                     CASE WHEN coalesce({_VALID_JSON}, false)
                          THEN json_extract_string(CASE WHEN coalesce({_VALID_JSON}, false) THEN payload END,
                                                   '$.content_type') END AS content_type
           FROM web_events),
s AS (SELECT avg((ip IS NULL)::DOUBLE) AS ip, avg((url IS NULL)::DOUBLE) AS url,
             avg((event_time IS NULL)::DOUBLE) AS et, avg((country IS NULL)::DOUBLE) AS country,
             avg((content_type IS NULL)::DOUBLE) AS ct FROM r)
SELECT 'ip' AS check_name, ip AS observed, 0.0 AS threshold, ip <= 0 AS passed FROM s
UNION ALL SELECT 'url', url, 0.0, url <= 0 FROM s
UNION ALL SELECT 'event_time', et, 0.0, et <= 0 FROM s
UNION ALL SELECT 'country', country, 0.02, country <= 0.02 FROM s
UNION ALL SELECT 'content_type', ct, 0.03, ct <= 0.03 FROM s
"""

EVENT_FRESHNESS_CHECK_SQL = """
SELECT max(event_time) AT TIME ZONE 'UTC' AS latest_event_time, max(received_at) AT TIME ZONE 'UTC' AS latest_received_at,
       (epoch_us(TIMESTAMPTZ '2023-04-01 00:00:00+00') - epoch_us(max(event_time))) / 3600000000.0 AS age_hours,
       (epoch_us(TIMESTAMPTZ '2023-04-01 00:00:00+00') - epoch_us(max(event_time))) / 3600000000.0 <= 48 AS passed
FROM web_events
"""

EVENT_DAY_COMPLETENESS_CHECK_SQL = f"WITH {SQL_CALENDAR}," + """
p AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date, count(*) AS rows,
             count(DISTINCT hour(event_time AT TIME ZONE 'UTC'))::INT AS hours_present
      FROM web_events WHERE event_time IS NOT NULL GROUP BY 1)
SELECT cal.date, coalesce(rows, 0) AS rows, coalesce(hours_present, 0)::INT AS hours_present,
       coalesce(rows, 0) > 0 AND coalesce(hours_present, 0) = 24 AS passed
FROM cal LEFT JOIN p USING (date)
"""

EVENT_NEAR_DUPLICATE_CHECK_SQL = f"WITH {SQL_EVENTS}," + """
u AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id, url ORDER BY event_time) AS prev
      FROM ev WHERE user_id IS NOT NULL),
d AS (SELECT date, count(*) AS events,
             count(*) FILTER (prev IS NOT NULL AND event_time > prev AND event_time - prev <= INTERVAL 5 MINUTE)
               AS near_duplicates FROM u GROUP BY date)
SELECT date, events, near_duplicates, near_duplicates / events AS observed, 0.01 AS threshold,
       near_duplicates / events <= 0.01 AS passed FROM d
"""

_DAILY_COUNTS = f"WITH {SQL_CALENDAR}," + """
r AS (SELECT lower(host) AS host, (event_time AT TIME ZONE 'UTC')::DATE AS date FROM web_events
      WHERE event_time IS NOT NULL),
seg AS (SELECT DISTINCT host AS segment FROM r UNION ALL SELECT 'ALL'),
c AS (SELECT host AS segment, date, count(*) AS n FROM r GROUP BY ALL
      UNION ALL SELECT 'ALL', date, count(*) FROM r GROUP BY ALL),
z AS (SELECT seg.segment, cal.date, coalesce(c.n, 0) AS rows
      FROM seg JOIN cal ON true LEFT JOIN c ON c.segment = seg.segment AND c.date = cal.date)
"""

EVENT_VOLUME_DROP_CHECK_SQL = _DAILY_COUNTS + """,
a AS (SELECT *, avg(rows) OVER (PARTITION BY segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
                  AS avg_prev_7 FROM z)
SELECT date, segment, rows, avg_prev_7, rows > 0.85 * avg_prev_7 OR avg_prev_7 = 0 AS passed
FROM a WHERE date >= DATE '2023-01-08'
"""

EVENT_ROW_COUNT_CHANGE_CHECK_SQL = _DAILY_COUNTS + """,
a AS (SELECT date, rows, lag(rows) OVER (ORDER BY date) AS previous_rows FROM z WHERE segment = 'ALL')
SELECT date, rows, previous_rows, (rows - previous_rows) / nullif(previous_rows, 0)::DOUBLE AS change,
       coalesce(abs((rows - previous_rows) / nullif(previous_rows, 0)::DOUBLE) <= 0.05, false) AS passed
FROM a WHERE date >= DATE '2023-01-02'
"""

STALE_VALUE_CHECK_SQL = _DAILY_COUNTS + """,
a AS (SELECT segment AS host, date, rows AS hits, lag(rows) OVER (PARTITION BY segment ORDER BY date) AS previous_hits
      FROM z WHERE segment <> 'ALL' OR segment IS NULL)
SELECT host, date, hits, previous_hits,
       previous_hits > 0 AND abs(hits - previous_hits) / previous_hits < 0.0001 AS stale
FROM a WHERE date >= DATE '2023-01-02'
"""

DEVICE_ORPHAN_CHECK_SQL = f"WITH {SQL_DEVICES}," + """
p AS (SELECT device_id, count(*) AS n FROM web_events WHERE device_id IS NOT NULL GROUP BY device_id),
j AS (SELECT p.*, dv.device_id IS NULL AS orphan FROM p LEFT JOIN dv USING (device_id))
SELECT count(*) AS distinct_ids, count(*) FILTER (orphan) AS orphan_ids,
       (count(*) FILTER (orphan)) / nullif(count(*), 0)::DOUBLE AS orphan_share,
       coalesce(sum(n) FILTER (orphan), 0)::BIGINT AS orphan_rows FROM j
"""

NEW_URL_PATH_CHECK_SQL = f"""
SELECT {SQL_PATH} AS path, min(event_time) AT TIME ZONE 'UTC' AS first_seen, count(*) AS rows,
       min(event_time) >= TIMESTAMPTZ '2023-01-08 00:00:00+00' AS is_new
FROM web_events WHERE event_time IS NOT NULL GROUP BY 1
"""

OUTLIER_USER_CHECK_SQL = """
WITH u AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date, user_id, count(*) AS n FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT date, count(*) AS user_days, avg(n) AS mean_events, quantile_cont(n, 0.5) AS median_events,
       max(n) AS max_events, count(*) FILTER (n > 1000) AS outlier_user_days FROM u GROUP BY date
"""

USER_COUNT_ADDITIVITY_CHECK_SQL = """
WITH r AS (SELECT DISTINCT (event_time AT TIME ZONE 'UTC')::DATE AS date, lower(host) AS host, user_id FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
t AS (SELECT date, count(DISTINCT user_id) AS total_users, count(*) AS sum_of_host_users FROM r GROUP BY date)
SELECT date, total_users, sum_of_host_users, total_users = sum_of_host_users AS additive FROM t
"""

AUTOMATED_TRAFFIC_FLAGS_SQL = f"WITH {SQL_EVENTS}," + f"""
p AS (SELECT *, lag(event_time) OVER (PARTITION BY ip, host ORDER BY event_time) AS prev FROM ev),
a AS (SELECT ip, host, count(*) AS events,
             count(*) FILTER (regexp_matches(lower(coalesce(user_agent, '')),
                                             'bot|crawler|spider|probe|uptime|headless|python-requests'))
               AS bot_agent_events,
             count(*) FILTER (event_time - prev = INTERVAL 300 SECOND) AS cadence_gaps,
             count(*) FILTER ({SQL_PATH} = '/api/v1/heartbeat') AS heartbeat_events
      FROM p GROUP BY ip, host)
SELECT *, bot_agent_events > 0 OR cadence_gaps >= 3 OR heartbeat_events > 0 AS flagged FROM a
"""

CHECKOUT_COMPLETION_RATIO_CHECK_SQL = f"WITH {SQL_EVENTS}," + f"""
p AS (SELECT date, count(*) FILTER ({SQL_PATH} = '/checkout') AS checkout_views,
             count(*) FILTER ({SQL_PATH} = '/checkout/complete') AS completions FROM ev GROUP BY date)
SELECT date, checkout_views, completions, completions / checkout_views AS ratio,
       completions / checkout_views >= 0.01 AS passed FROM p WHERE checkout_views > 0
"""
