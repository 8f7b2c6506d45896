"""Reports on site traffic: what drove its changes, days out of the ordinary, and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecraft.functions.numbers import safe_ratio
from tablecraft.functions.web import host_key, parse_payload, payload_field, payload_string, url_path, utc_date
from tablecraft.operators.quantiles import median_of_counts
from tablecraft.operators.sessions import assign_sessions
from tablecraft.plans.quality_checks import HEARTBEAT_PATH, SQL_PATH, is_bot_agent
from tablecraft.plans.sessions import GAP_SECONDS
from tablecraft.plans.web_common import (SQL_DEVICES, SQL_EVENTS, UNKNOWN, device_lookup, event_values, raw_events,
                                         with_device_attrs)
from tablecraft.runtime import new_run_dir
from tablecraft.sources.sinks import write_parquet

DIMENSIONS = ("host", "country", "device_type", "browser_type")
BAND_DAYS = 7


def change_drivers(counts: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Split each week's change in hits over the values of every dimension, largest drivers first.

    ``counts`` holds week_start, the dimensions and ``n``.  It is spread over the dimensions after it
    has been counted, so the events are shuffled once, whatever the number of dimensions.
    """
    value = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]))
    # Each count is this week's hits and, a week later, the hits before.
    week = F.explode(F.array(F.struct("week_start", F.col("n").alias("hits"), F.lit(0).cast("long").alias("hits_before")),
                             F.struct(F.date_add("week_start", 7).alias("week_start"),
                                      F.lit(0).cast("long").alias("hits"), F.col("n").alias("hits_before"))))
    per_value = counts.select(value.alias("v"), "week_start", "n").groupBy("v", "week_start").agg(F.sum("n").alias("n"))
    weeks = (per_value.select("v.dimension", "v.value", week.alias("w")).groupBy("w.week_start", "dimension", "value")
             .agg(F.sum("w.hits").alias("hits"), F.sum("w.hits_before").alias("hits_before"))
             .withColumn("change", F.col("hits") - F.col("hits_before")))
    whole = Window.partitionBy("week_start", "dimension")
    return weeks.select("*", safe_ratio(F.col("change"), F.sum("change").over(whole)).alias("share_of_change"),
                        F.rank().over(whole.orderBy(F.desc(F.abs("change")))).cast("int").alias("driver_rank"))


def traffic_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hosts, countries, device types and browsers drove each whole week's change in traffic."""
    raw = raw_events(spark, tables_dir)
    country = F.coalesce(payload_field(parse_payload(), "country"), F.lit(UNKNOWN))
    events = event_values(raw, date=utc_date(), host=host_key(), country=country, device_id=F.col("device_id"))
    attrs = ["device_type", "browser_type"]
    typed = with_device_attrs(events, device_lookup(spark, tables_dir, attrs), attrs)
    week = F.to_date(F.date_trunc("week", "date")).alias("week_start")
    counts = typed.groupBy(week, *DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    first, last = raw.agg(F.to_date(F.min("event_time")), F.to_date(F.max("event_time"))).first()
    inside = counts.where((F.col("week_start") >= F.lit(first)) & (F.date_add("week_start", 6) <= F.lit(last)))
    drivers = change_drivers(inside, DIMENSIONS)
    # The first whole week has none before it; the week after the last has no hits of its own.
    return drivers.where((F.date_sub("week_start", 7) >= F.lit(first)) & (F.date_add("week_start", 6) <= F.lit(last)))


def anomaly_bands(hits: DataFrame) -> DataFrame:
    """Compare each day's hits with the mean and spread of the ``BAND_DAYS`` days before.

    ``hits`` holds every host and date.  Whether a day lies outside of two standard deviations is
    decided in whole numbers, so a day exactly on the edge is normal.
    """
    before = Window.partitionBy("host").orderBy("date").rowsBetween(-BAND_DAYS, -1)
    n, exact = BAND_DAYS, F.col("hits").cast("decimal(18,0)")
    full = F.count(F.lit(1)).over(before) == n
    rows = hits.select("host", "date", "hits", F.when(full, F.sum(exact).over(before)).cast("decimal(28,0)").alias("s"),
                       F.when(full, F.sum(exact * exact).over(before)).alias("q"))
    # n times the distance from the mean, and n * (n - 1) times the variance
    off, spread = n * exact - F.col("s"), (n * F.col("q") - F.col("s") * F.col("s")).cast("double")
    outside = (n - 1) * off * off > 4 * n * (n * F.col("q") - F.col("s") * F.col("s"))
    status = F.when(outside & (off > 0), "above").when(outside, "below").when(F.col("s").isNotNull(), "normal")
    return rows.select("host", "date", "hits", (F.col("s").cast("double") / n).alias("mean_prev_7"),
                       F.sqrt(spread / (n * (n - 1))).alias("stddev_prev_7"), status.alias("status"))


def host_hits_anomaly_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits per host, idle days included, marked where they leave the band of the week before."""
    counts = (event_values(raw_events(spark, tables_dir), host=host_key(), date=utc_date())
              .groupBy("host", "date").agg(F.count(F.lit(1)).alias("n")))
    path = new_run_dir(spark, "host_hits") + "/daily"
    write_parquet(counts, path)
    counts = spark.read.parquet(path)
    first, last = counts.agg(F.min("date"), F.max("date")).first()
    days = counts.select("host").distinct().select("host", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    hits = days.join(counts, ["host", "date"], "left")
    return anomaly_bands(hits.select("host", "date", F.coalesce("n", F.lit(0)).cast("long").alias("hits")))


def engagement_periods(sessions: DataFrame) -> DataFrame:
    """Engagement per month and quarter.

    ``sessions`` has one row per user, session and content type: user_id, session_start, content_type,
    events and last_event.  A session belongs to the month and quarter in which it starts.
    """
    start = F.to_date("session_start")
    period = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.trunc(start, level).alias("period_start"))
                                 for level in ("month", "quarter")]))
    per_session = sessions.groupBy("user_id", "session_start").agg(F.sum("events").alias("events"), F.max("last_event").alias("last"))
    seconds = (F.unix_micros("last") - F.unix_micros("session_start")) / 1e6
    per_user = (per_session.select("user_id", period.alias("p"), "events", seconds.alias("seconds"))
                .groupBy("p.level", "p.period_start", "user_id")
                .agg(F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"), F.sum("seconds").alias("active_seconds")))
    keys = ["level", "period_start"]
    totals = per_user.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"), *[
        F.sum(c).alias(c) for c in ("sessions", "events", "active_seconds")])
    content = (sessions.select(period.alias("p"), "content_type", "events").groupBy("p.level", "p.period_start", "content_type")
               .agg(F.sum("events").alias("n")).groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(F.struct("content_type", "n"))).alias("content_events")))
    return totals.join(median_of_counts(per_user, keys, "events", "median_events_per_user"), keys).join(content, keys).select(
        *keys, "users", "sessions", "events", "active_seconds", safe_ratio(F.col("sessions"), F.col("users")).alias("sessions_per_user"),
        "median_events_per_user", "content_events")


def engagement_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, time spent and content use of signed-in users, without robots and heartbeats, as a table."""
    people = raw_events(spark, tables_dir).where(
        F.col("user_id").isNotNull() & ~is_bot_agent() & (url_path() != HEARTBEAT_PATH))
    events = event_values(people, user_id=F.col("user_id"), event_time=F.col("event_time"),
                          content_type=F.coalesce(payload_string("content_type"), F.lit(UNKNOWN)))
    root = new_run_dir(spark, "engagement")
    sessions = (assign_sessions(events, ["user_id"], "event_time", GAP_SECONDS)
                .groupBy("user_id", "session_start", "content_type")
                .agg(F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_event")))
    write_parquet(sessions, f"{root}/sessions")
    write_parquet(engagement_periods(spark.read.parquet(f"{root}/sessions")), f"{root}/report")
    return spark.read.parquet(f"{root}/report")


# DuckDB statements computing the same results independently.
_VALID = "(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT')"
_OBJECT = f"CASE WHEN coalesce({_VALID}, false) THEN payload END"

TRAFFIC_CHANGE_DRIVERS_SQL = f"WITH {SQL_EVENTS}, {SQL_DEVICES}," + f"""
e AS (SELECT date_trunc('week', date)::DATE AS w, host, coalesce(json_extract_string({_OBJECT}, '$.country'), 'unknown') AS country,
             coalesce(dv.device_type, 'unknown') AS device_type, coalesce(dv.browser_type, 'unknown') AS browser_type
      FROM ev LEFT JOIN dv USING (device_id)),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM ev),
u AS (SELECT w, 'host' AS dimension, host AS value FROM e UNION ALL SELECT w, 'country', country FROM e
      UNION ALL SELECT w, 'device_type', device_type FROM e UNION ALL SELECT w, 'browser_type', browser_type FROM e),
c AS (SELECT w, dimension, value, count(*) AS n FROM u, b WHERE w >= lo AND w + 6 <= hi GROUP BY ALL),
k AS (SELECT w, dimension, value FROM c UNION SELECT w + 7, dimension, value FROM c),
d AS (SELECT k.*, coalesce(a.n, 0) AS hits, coalesce(p.n, 0) AS hits_before
      FROM k LEFT JOIN c a USING (w, dimension, value)
             LEFT JOIN c p ON p.w = k.w - 7 AND p.dimension = k.dimension AND p.value = k.value, b
      WHERE k.w - 7 >= lo AND k.w + 6 <= hi)
SELECT w AS week_start, dimension, value, hits, hits_before, hits - hits_before AS change,
       (hits - hits_before) / nullif(sum(hits - hits_before) OVER (PARTITION BY w, dimension), 0)::DOUBLE AS share_of_change,
       (rank() OVER (PARTITION BY w, dimension ORDER BY abs(hits - hits_before) DESC))::INT AS driver_rank
FROM d
"""

HOST_HITS_ANOMALY_BANDS_SQL = f"WITH {SQL_EVENTS}," + """
c AS (SELECT host, date, count(*) AS n FROM ev GROUP BY ALL),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM ev),
h AS (SELECT s.host, cal.date, coalesce(c.n, 0) AS hits FROM (SELECT DISTINCT host FROM ev) s CROSS JOIN cal
      LEFT JOIN c ON c.host = s.host AND c.date = cal.date),
w AS (SELECT *, count(*) OVER p AS k, avg(hits) OVER p AS m, stddev_samp(hits) OVER p AS sd
      FROM h WINDOW p AS (PARTITION BY host ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT host, date, hits, CASE WHEN k = 7 THEN m END AS mean_prev_7, CASE WHEN k = 7 THEN sd END AS stddev_prev_7,
       CASE WHEN k < 7 THEN NULL WHEN hits - m > 2 * sd + 1e-9 THEN 'above' WHEN m - hits > 2 * sd + 1e-9 THEN 'below'
            ELSE 'normal' END AS status
FROM w
"""

ENGAGEMENT_MONTHLY_REPORT_SQL = f"WITH {SQL_EVENTS}," + f"""
e AS (SELECT user_id, event_time, CASE WHEN json_type({_OBJECT}, '$.content_type') = 'VARCHAR'
                                       THEN json_extract_string({_OBJECT}, '$.content_type') ELSE 'unknown' END AS ct
      FROM ev WHERE user_id IS NOT NULL AND {SQL_PATH} <> '/api/v1/heartbeat'
        AND NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|probe|uptime|headless|python-requests')),
o AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE, true)::INT AS opens
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS sid FROM o),
t AS (SELECT *, min(event_time) OVER (PARTITION BY user_id, sid) AS st FROM s),
p AS (SELECT 'month' AS level, date_trunc('month', st)::DATE AS ps, * FROM t
      UNION ALL SELECT 'quarter', date_trunc('quarter', st)::DATE, * FROM t),
x AS (SELECT level, ps, user_id, sid, count(*) AS n, epoch(max(event_time) - min(event_time)) AS sec FROM p GROUP BY ALL),
u AS (SELECT level, ps, user_id, count(*) AS k, sum(n) AS n, sum(sec) AS sec FROM x GROUP BY ALL),
c AS (SELECT level, ps, map(list(ct), list(n)) AS m FROM (SELECT level, ps, ct, count(*) AS n FROM p GROUP BY ALL) GROUP BY ALL)
SELECT level, ps AS period_start, count(*) AS users, sum(k)::BIGINT AS sessions, sum(n)::BIGINT AS events, sum(sec) AS active_seconds,
       sum(k) / count(*) AS sessions_per_user, median(n) AS median_events_per_user, any_value(c.m) AS content_events
FROM u JOIN c USING (level, ps) GROUP BY level, ps
"""
