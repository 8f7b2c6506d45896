"""Click-stream sessions: batch sessionization, session reports, layouts and publishing.

A session is a run of one (ip, host)'s events with no idle stretch longer than five
minutes; it ends five minutes after its last event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.functions.web import host_key
from tablecraft.operators.quality import check_rows
from tablecraft.operators.quantiles import exact_percentiles
from tablecraft.operators.sessions import session_rows
from tablecraft.plans.web_common import (SQL_DEVICES, SQL_EVENTS, device_lookup, event_values, events, raw_events,
                                         with_device_attrs)
from tablecraft.runtime import new_run_dir, shared_dir
from tablecraft.sources.sinks import export_jdbc, write_clustered, write_parquet

GAP_SECONDS = 300
SESSION_COLUMNS = ("ip", "host", "session_start", "session_end", "event_count", "url_list")
# Hosts of the site whose sessions are compared.
SITE_SUFFIX = "learnhub.example"
COMPARED_HOSTS = ("www.learnhub.example", "ana.learnhub.example", "www.quarrydata.example")


def sessionize_events(ev: DataFrame) -> DataFrame:
    """Sessions per (ip, lower-cased host) of distinct events."""
    return session_rows(ev, ["ip", "host"], "event_time", GAP_SECONDS).select(*SESSION_COLUMNS)


def session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IP, lower-cased host, time and URL of each distinct event."""
    return event_values(raw_events(spark, tables_dir), ip=F.col("ip"), host=host_key(), event_time=F.col("event_time"),
                        url=F.col("url"))


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionize_events(session_events(spark, tables_dir))


def web_sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch sessions per IP and host, written as the sessions table."""
    path = new_run_dir(spark, "sessions") + "/sessions"
    write_parquet(sessions(spark, tables_dir), path)
    return spark.read.parquet(path).select(*SESSION_COLUMNS)


def host_sessions(spark: SparkSession, tables_dir: str, wanted: Column) -> DataFrame:
    """Event counts of the sessions of some hosts.  A session has one host, so others are left out first."""
    ev = event_values(raw_events(spark, tables_dir), ip=F.col("ip"), host=host_key(), event_time=F.col("event_time"))
    return session_rows(ev.where(wanted), ["ip", "host"], "event_time", GAP_SECONDS, url=None)


def session_avg_by_host_suffix(spark: SparkSession, tables_dir: str, suffix: str = SITE_SUFFIX) -> DataFrame:
    """Mean events per session for each host ending with ``suffix``, plus an 'ALL' row."""
    sess = host_sessions(spark, tables_dir, F.col("host").endswith(suffix))
    g = sess.rollup("host").agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("sessions"),
                                F.avg("event_count").alias("avg_events_per_session"))
    out = g.select(F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col("host")).alias("host"),
                   "sessions", "avg_events_per_session")
    # The grand total row exists even with no sessions; keep it only when there are some.
    return out.where(F.col("sessions") > 0)


def session_compare_hosts(spark: SparkSession, tables_dir: str, hosts=COMPARED_HOSTS) -> DataFrame:
    """Average events per session for the listed hosts, ranked most engaged first."""
    sess = host_sessions(spark, tables_dir, F.col("host").isin(*hosts))
    per = sess.groupBy("host").agg(F.count(F.lit(1)).alias("sessions"),
                                   F.avg("event_count").alias("avg_events_per_session"))
    # At most len(hosts) rows reach this window.
    w = Window.orderBy(F.desc("avg_events_per_session"), F.asc("host"))
    return per.withColumn("engagement_rank", F.row_number().over(w).cast("int"))


def sessions_clustered_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions stored with one folder per host, so a one-host read opens only that host's files."""
    path = new_run_dir(spark, "sessions_by_host") + "/sessions"
    write_clustered(sessions(spark, tables_dir), path, "host", sort_by=("ip", "session_start"))
    return spark.read.parquet(path).select(*SESSION_COLUMNS)


def user_engagement_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signed-in user across hosts: sessions, active seconds, events, hosts, events per session."""
    ev = events(spark, tables_dir).where(F.col("user_id").isNotNull()).select("user_id", "host", "event_time")
    sess = session_rows(ev, ["user_id"], "event_time", GAP_SECONDS, url=None)
    seconds = (F.unix_micros("last_event") - F.unix_micros("session_start")) / 1e6
    per = sess.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"), F.sum(seconds).alias("active_seconds"),
                                      F.sum("event_count").cast("long").alias("events"))
    hosts = ev.groupBy("user_id").agg(F.countDistinct("host").alias("distinct_hosts"))
    return per.join(hosts, "user_id").select(
        "user_id", "sessions", "active_seconds", "events", "distinct_hosts",
        (F.col("events") / F.col("sessions")).alias("events_per_session"))


def session_duration_by_device_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session duration distribution (count, mean, median, 90th percentile) per device type.

    Device types are few and their sessions many, so the percentiles come from the
    distributed exact-percentile operator rather than a per-group buffer of all durations.
    """
    ev = events(spark, tables_dir).where(F.col("device_id").isNotNull()).select("device_id", "event_time")
    sess = session_rows(ev, ["device_id"], "event_time", GAP_SECONDS, url=None)
    sess = sess.withColumn("seconds", (F.unix_micros("last_event") - F.unix_micros("session_start")) / 1e6)
    lookup = device_lookup(spark, tables_dir, ["device_type"])
    typed = with_device_attrs(sess, lookup, ["device_type"]).select("device_type", "seconds")
    shared_dir(spark)
    typed = typed.checkpoint(eager=True)
    summary = typed.groupBy("device_type").agg(F.count(F.lit(1)).alias("sessions"),
                                               F.avg("seconds").alias("mean_seconds"))
    pct = exact_percentiles(typed, ["device_type"], "seconds", [0.5, 0.9])
    return summary.join(pct, "device_type").select(
        "device_type", "sessions", "mean_seconds", F.col("p50").alias("p50_seconds"),
        F.col("p90").alias("p90_seconds"))


def sessions_database_export(spark: SparkSession, tables_dir: str, url: str, table: str,
                             properties: dict[str, str] | None = None, connections: int = 8) -> None:
    """Append finished sessions to a relational table over JDBC, in host order.

    Rows are range-partitioned and sorted by host, so each connection inserts a contiguous
    run of hosts and an index on host (created by the database owner) is filled in order.
    ``connections`` bounds the concurrent inserts the database sees.
    """
    ordered = sessions(spark, tables_dir).repartitionByRange(connections, "host").sortWithinPartitions(
        "host", "ip", "session_start")
    export_jdbc(ordered, url, table, properties, mode="append")


def sessions_audit_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write sessions to staging, audit them, and publish to production only if every check passes."""
    root = new_run_dir(spark, "sessions_publish")
    staging, production = f"{root}/staging", f"{root}/production"
    write_parquet(sessions(spark, tables_dir), staging)
    staged = spark.read.parquet(staging)
    n_events = session_events(spark, tables_dir).count()
    checks = audit_sessions(staged, n_events)
    if all(r.passed for r in checks.collect()):
        write_parquet(staged, production)
    return checks


def audit_sessions(staged: DataFrame, n_events: int) -> DataFrame:
    """Key, bound and total checks of a sessions table, one row each (observed 0 passes)."""
    keys = ["ip", "host", "session_start"]
    per_key = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    key_checks = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("ip").isNull() | F.col("host").isNull()
                                | F.col("session_start").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).alias("duplicate_keys"))
    row_checks = staged.agg(
        F.count_if(F.col("session_end") <= F.col("session_start")).alias("bad_bounds"),
        F.abs(F.coalesce(F.sum("event_count"), F.lit(0)) - F.lit(n_events)).alias("event_total"))
    return check_rows(key_checks, ["null_keys", "duplicate_keys"]).unionByName(
        check_rows(row_checks, ["bad_bounds", "event_total"]))


# DuckDB statements computing the same results independently, over the source tables
# registered as views under their own names.


_SESSIONS = f"WITH {SQL_EVENTS}," + """
o AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS op
      FROM ev WINDOW w AS (PARTITION BY ip, host ORDER BY event_time, url)),
s AS (SELECT *, sum(op) OVER (PARTITION BY ip, host ORDER BY event_time, url
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
sess AS (SELECT ip, host, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
                count(*) AS event_count, string_agg(url, ',' ORDER BY event_time, url) AS url_list
         FROM s GROUP BY ip, host, sid)
"""

WEB_SESSIONIZE_SQL = _SESSIONS + "SELECT * FROM sess"

SESSION_AVG_BY_HOST_SUFFIX_SQL = _SESSIONS + """,
q AS (SELECT * FROM sess WHERE host LIKE '%learnhub.example')
SELECT host, count(*) AS sessions, avg(event_count) AS avg_events_per_session FROM q GROUP BY host
UNION ALL
SELECT 'ALL', count(*), avg(event_count) FROM q HAVING count(*) > 0
"""

SESSION_COMPARE_HOSTS_SQL = _SESSIONS + """,
q AS (SELECT host, count(*) AS sessions, avg(event_count) AS avg_events_per_session FROM sess
      WHERE host IN ('www.learnhub.example', 'ana.learnhub.example', 'www.quarrydata.example') GROUP BY host)
SELECT *, (row_number() OVER (ORDER BY avg_events_per_session DESC, host))::INT AS engagement_rank FROM q
"""

SESSIONS_CLUSTERED_BY_HOST_SQL = WEB_SESSIONIZE_SQL

USER_ENGAGEMENT_KPIS_SQL = f"WITH {SQL_EVENTS}," + """
u AS (SELECT * FROM ev WHERE user_id IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS op
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(op) OVER (PARTITION BY user_id ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
ss AS (SELECT user_id, sid, count(*) AS n,
              (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS secs FROM s GROUP BY user_id, sid)
SELECT user_id, count(*) AS sessions, sum(secs)::DOUBLE AS active_seconds, sum(n)::BIGINT AS events,
       (SELECT count(DISTINCT host) FROM u WHERE u.user_id = ss.user_id) AS distinct_hosts,
       sum(n) / count(*) AS events_per_session
FROM ss GROUP BY user_id
"""

SESSION_DURATION_BY_DEVICE_TYPE_SQL = f"WITH {SQL_EVENTS}, {SQL_DEVICES}," + """
u AS (SELECT * FROM ev WHERE device_id IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS op
      FROM u WINDOW w AS (PARTITION BY device_id ORDER BY event_time)),
s AS (SELECT *, sum(op) OVER (PARTITION BY device_id ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
ss AS (SELECT device_id, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS secs FROM s GROUP BY device_id, sid)
SELECT coalesce(dv.device_type, 'unknown') AS device_type, count(*) AS sessions, avg(secs) AS mean_seconds,
       quantile_cont(secs, 0.5) AS p50_seconds, quantile_cont(secs, 0.9) AS p90_seconds
FROM ss LEFT JOIN dv USING (device_id) GROUP BY 1
"""

SESSIONS_AUDIT_PUBLISH_SQL = """
SELECT * FROM (VALUES ('null_keys', 0::BIGINT, true), ('duplicate_keys', 0, true), ('bad_bounds', 0, true),
                      ('event_total', 0, true)) t(check_name, observed, passed)
"""
