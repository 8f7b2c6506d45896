"""Click-stream fact modelling: cumulative date lists, bitmaps, reduced monthly arrays and daily jobs.

Daily tables are partitioned by date and maintained by daily steps that read the previous
day's partition; one-pass backfills seed them and must produce the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecraft.functions.bits import any_bit_in, bit_string, datelist_bitmap
from tablecraft.functions.web import utc_date
from tablecraft.operators.cumulate import (active_days, as_date, datelist_backfill, monthly_slots,
                                           monthly_slots_step, run_datelist_day, write_snapshots)
from tablecraft.operators.skew import heaviest_keys, salted_join
from tablecraft.plans.web_common import (AS_OF, SPAN_START, SQL_CALENDAR, SQL_DEVICES, SQL_EVENTS, SQL_SIGNED_IN,
                                         calendar, device_lookup, events, raw_events, signed_in_rows,
                                         with_device_attrs)
from tablecraft.runtime import new_run_dir
from tablecraft.sources.sinks import overwrite_partitions

DAY = dt.timedelta(days=1)


def _datelist_table(spark: SparkSession, job: str, days: DataFrame, keys: list[str], list_col: str,
                    newest_first: bool, start: dt.date = SPAN_START, as_of: dt.date = AS_OF) -> DataFrame:
    """Write every snapshot from ``start`` to the day before ``as_of``, run the daily job for ``as_of``, read it."""
    path = new_run_dir(spark, job) + "/" + job
    write_snapshots(path, days, keys, start, as_of - DAY, list_col, newest_first)
    run_datelist_day(spark, path, days, keys, as_of, list_col, newest_first)
    return spark.read.parquet(path).where(F.col("date") == as_date(as_of)).select(*keys, list_col, "date")


def user_browser_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, browser type, date) activity of signed-in users."""
    rows = signed_in_rows(spark, tables_dir).select("user_id", "device_id", "date")
    rows = with_device_attrs(rows, device_lookup(spark, tables_dir, ["browser_type"]), ["browser_type"])
    return active_days(rows, ["user_id", "browser_type"])


def user_devices_cumulated(spark: SparkSession, tables_dir: str, start: dt.date = SPAN_START,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """Per (user, browser type): active dates newest first, snapshot as of the last day."""
    return _datelist_table(spark, "user_devices_cumulated", user_browser_days(spark, tables_dir),
                           ["user_id", "browser_type"], "dates_active", True, start, as_of)


def user_devices_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return datelist_backfill(user_browser_days(spark, tables_dir), ["user_id", "browser_type"], as_of,
                             "dates_active", newest_first=True)


def device_activity_datelist_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 31 days of each user-browser's activity packed into an integer and a bit string."""
    snap = user_devices_snapshot(spark, tables_dir)
    bits = datelist_bitmap(F.col("dates_active"), F.col("date"))
    return snap.select("user_id", "browser_type", bits.alias("datelist_int"),
                       bit_string(bits).alias("datelist_bits"), "date")


def user_activity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly activity flags and the active-day count, read from the bitmap."""
    b = device_activity_datelist_int(spark, tables_dir)
    x = F.col("datelist_int")
    return b.select("user_id", "browser_type",
                    any_bit_in(x, 31, 31).alias("is_daily_active"),
                    any_bit_in(x, 31, 25).alias("is_weekly_active"),
                    any_bit_in(x, 31, 1).alias("is_monthly_active"),
                    F.bit_count(x).cast("int").alias("days_active_31"))


def user_browser_datelist_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: browser type mapped to its active dates (the map layout of the date list)."""
    snap = user_devices_snapshot(spark, tables_dir)
    return snap.groupBy("user_id", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("browser_type", "dates_active"))).alias("browser_dates")
    ).select("user_id", "browser_dates", "date")


def host_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (lower-cased host, date) traffic."""
    return active_days(signed_any_rows(spark, tables_dir).select(F.lower("host").alias("host"), "date"), ["host"])


def hosts_cumulated(spark: SparkSession, tables_dir: str, start: dt.date = SPAN_START,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Per lower-cased host: dates with traffic, newest first, as of the last day."""
    return _datelist_table(spark, "hosts_cumulated", host_days(spark, tables_dir), ["host"],
                           "host_activity_datelist", True, start, as_of)


def snapshot_report(spark: SparkSession, path: str, name: str, list_col: str, start: dt.date,
                    end: dt.date) -> DataFrame:
    """Per date of the range, the rows of its stored snapshot, those active that day and all dates listed."""
    stored = spark.read.parquet(path).where(F.col("date").between(as_date(start), as_date(end)))
    per_date = stored.groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.array_contains(list_col, F.col("date"))).alias("active_rows"),
        F.sum(F.size(list_col)).alias("listed_dates"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "active_rows", "listed_dates")]
    return calendar(spark, start, end).join(per_date, "date", "left").select(
        F.lit(name).alias("snapshot_table"), "date", *counts)


def activity_snapshots_backfill(spark: SparkSession, tables_dir: str, start_date: dt.date | None = None,
                                end_date: dt.date | None = None, folder: str | None = None) -> DataFrame:
    """Build the user-browser and host activity tables for every date of a range, and report what was written.

    The range defaults to the dates of the events.  ``folder`` holds the two tables; a range that is
    run again there replaces its own partitions only.  By default each run has a folder of its own.
    """
    hosts = host_days(spark, tables_dir)
    if start_date is None or end_date is None:
        first, last = hosts.agg(F.min("date"), F.max("date")).first()
        start_date, end_date = start_date or first or AS_OF, end_date or last or AS_OF
    root = folder or new_run_dir(spark, "activity_snapshots")
    reports = []
    for name, days, keys, list_col in (
            ("user_devices", user_browser_days(spark, tables_dir), ["user_id", "browser_type"], "dates_active"),
            ("hosts", hosts, ["host"], "host_activity_datelist")):
        write_snapshots(f"{root}/{name}", days, keys, start_date, end_date, list_col, newest_first=True)
        reports.append(snapshot_report(spark, f"{root}/{name}", name, list_col, start_date, end_date))
    return reports[0].unionByName(reports[1])


def signed_any_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with an event time, whoever the user, with their UTC date."""
    return raw_events(spark, tables_dir).where(F.col("event_time").isNotNull()).withColumn("date", utc_date())


def users_cumulated_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signed-in user: active dates oldest first, carried across idle days, as of the last day."""
    days = active_days(signed_in_rows(spark, tables_dir), ["user_id"])
    return _datelist_table(spark, "users_cumulated", days, ["user_id"], "dates_active", newest_first=False)


def daily_site_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, date): that day's hits in slot ``day`` of a month-to-date float array."""
    counts = signed_in_rows(spark, tables_dir).groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("n"))
    arr = F.concat(F.array_repeat(F.lit(0.0).cast("float"), F.dayofmonth("date") - 1),
                   F.array(F.col("n").cast("float")))
    return counts.select("user_id", "date", F.trunc("date", "month").alias("month_start"),
                         F.lit("site_hits").alias("metric_name"), arr.alias("metric_array"))


def run_daily_site_hits(spark: SparkSession, tables_dir: str, path: str, run_date: dt.date) -> None:
    """Daily job: compute one run date and replace only that date's partition."""
    day = daily_site_hits(spark, tables_dir).where(F.col("date") == as_date(run_date))
    overwrite_partitions(day, path, ["date"])


def daily_site_hits_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All days of the daily hits-array job, written partitioned by date."""
    path = new_run_dir(spark, "daily_site_hits") + "/daily_site_hits"
    overwrite_partitions(daily_site_hits(spark, tables_dir), path, ["date"])
    return spark.read.parquet(path).select("user_id", "date", "month_start", "metric_name", "metric_array")


def host_day_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (month, host, date): distinct events and distinct signed-in visitors."""
    ev = events(spark, tables_dir)
    return ev.groupBy(F.trunc("date", "month").alias("month"), "host", "date").agg(
        F.count(F.lit(1)).alias("hit"), F.countDistinct("user_id").alias("unique_visitors"))


def host_activity_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reduced fact per host: per-day hits and distinct visitors in day slots.

    The months are built in one pass through the day before the last; the last day is then
    loaded by the daily step into its slot, the way the table is maintained.
    """
    daily = host_day_metrics(spark, tables_dir)
    path = new_run_dir(spark, "host_activity_reduced") + "/host_activity_reduced"
    seed = monthly_slots(daily.where(F.col("date") < as_date(AS_OF)), ["host"], ["hit", "unique_visitors"])
    overwrite_partitions(seed.withColumnRenamed("unique_visitors_array", "unique_visitors"), path, ["month"])
    load_reduced_day(spark, path, daily, AS_OF)
    return read_reduced(spark, path)


def load_reduced_day(spark: SparkSession, path: str, daily: DataFrame, day: dt.date) -> None:
    """Daily load: set ``day``'s slot of its month; rewrites only that month's partition."""
    prev = spark.read.parquet(path).withColumnRenamed("unique_visitors", "unique_visitors_array")
    rows = daily.where(F.col("date") == as_date(day)).select("host", "hit", "unique_visitors")
    nxt = monthly_slots_step(prev, rows, ["host"], day, ["hit", "unique_visitors"])
    nxt = nxt.withColumnRenamed("unique_visitors_array", "unique_visitors")
    # The month partition is both read and replaced, so the new rows are staged first.
    staged = path + f"_staged_{day.isoformat()}"
    overwrite_partitions(nxt, staged, ["month"])
    overwrite_partitions(spark.read.parquet(staged), path, ["month"])


def read_reduced(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("month", "host", "hit_array", "unique_visitors")


def host_daily_hits_from_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand the monthly arrays back to daily totals across hosts, zero-filled over the span."""
    reduced = host_activity_reduced(spark, tables_dir)
    slots = reduced.select(F.posexplode("hit_array").alias("i", "h"), "month").select(
        F.date_add("month", F.col("i")).alias("date"), "h")
    per_day = slots.groupBy("date").agg(F.sum("h").cast("long").alias("hits"),
                                        F.count_if(F.col("h") > 0).cast("long").alias("active_hosts"))
    return calendar(spark).join(per_day, "date", "left").select(
        "date", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("active_hosts", F.lit(0)).cast("long").alias("active_hosts"))


def events_with_user_snapshot(spark: SparkSession, tables_dir: str, hot_keys: int = 64) -> DataFrame:
    """Each signed-in event with its user's activity history as of the previous day.

    The history as of ``e - 1`` is summarised per (user, active date) with a window over the
    user's active dates (bounded by the span), then joined on (user, date).  The busiest
    user-days are salted so that no single user-day lands in one task; the result equals
    the plain join.
    """
    rows = signed_in_rows(spark, tables_dir)
    per_day = rows.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id").orderBy("date")
    hist = per_day.select("user_id", "date", (F.row_number().over(w) - 1).cast("int").alias("prior_active_days"),
                          F.lag("date").over(w).alias("last_active_before"))
    hot = heaviest_keys(per_day, ["user_id", "date"], "n", hot_keys)
    joined = salted_join(rows.select("user_id", "date", "event_time", "url"), hist, ["user_id", "date"], "left",
                         hot)
    return joined.select("user_id", "event_time", "url",
                         F.coalesce("prior_active_days", F.lit(0)).alias("prior_active_days"), "last_active_before")


def events_with_user_first_seen(spark: SparkSession, tables_dir: str, hot_keys: int = 64) -> DataFrame:
    """Each signed-in event with its user's first-seen date, joined without a hot-key straggler.

    The per-user table carries each user's row count from the same aggregate; the heaviest
    users' events are spread over as many tasks as their number needs, and the result equals the plain join.
    """
    rows = signed_in_rows(spark, tables_dir).select("user_id", "event_time", "url", "date")
    first = rows.groupBy("user_id").agg(F.min("date").alias("first_seen_date"), F.count(F.lit(1)).alias("n"))
    hot = heaviest_keys(first, ["user_id"], "n", hot_keys)
    joined = salted_join(rows, first.drop("n"), ["user_id"], "inner", hot)
    return joined.select("user_id", "event_time", "url", "first_seen_date",
                         F.datediff("date", "first_seen_date").alias("days_since_first_seen"))


# DuckDB statements computing the same results independently, over the source tables
# registered as views under their own names.


_USER_BROWSER_DAYS = f"WITH {SQL_SIGNED_IN}, {SQL_DEVICES}," + """
ub AS (SELECT DISTINCT si.user_id, coalesce(dv.browser_type, 'unknown') AS browser_type, si.date
       FROM si LEFT JOIN dv USING (device_id) WHERE si.date <= DATE '2023-03-31'),
snap AS (SELECT user_id, browser_type, list(date ORDER BY date DESC) AS dates_active,
                DATE '2023-03-31' AS date FROM ub GROUP BY user_id, browser_type),
bits AS (SELECT user_id, browser_type,
                coalesce(sum(CASE WHEN DATE '2023-03-31' - date BETWEEN 0 AND 30
                                  THEN 1::BIGINT << (31 - greatest(0, least(31, DATE '2023-03-31' - date))) END),
                         0)::BIGINT AS datelist_int
         FROM ub GROUP BY user_id, browser_type)
"""

USER_DEVICES_CUMULATED_SQL = _USER_BROWSER_DAYS + "SELECT * FROM snap"

DEVICE_ACTIVITY_DATELIST_INT_SQL = _USER_BROWSER_DAYS + """
SELECT user_id, browser_type, datelist_int, lpad(bin(datelist_int), 32, '0') AS datelist_bits,
       DATE '2023-03-31' AS date FROM bits
"""

USER_ACTIVITY_FLAGS_SQL = _USER_BROWSER_DAYS + """
SELECT user_id, browser_type, (datelist_int & 2147483648) <> 0 AS is_daily_active,
       (datelist_int & 4261412864) <> 0 AS is_weekly_active, datelist_int <> 0 AS is_monthly_active,
       bit_count(datelist_int)::INT AS days_active_31
FROM bits
"""

USER_BROWSER_DATELIST_MAP_SQL = _USER_BROWSER_DAYS + """
SELECT user_id, map(list(browser_type), list(dates_active)) AS browser_dates, DATE '2023-03-31' AS date
FROM snap GROUP BY user_id
"""

HOSTS_CUMULATED_SQL = """
SELECT lower(host) AS host, list(DISTINCT (event_time AT TIME ZONE 'UTC')::DATE
                                 ORDER BY (event_time AT TIME ZONE 'UTC')::DATE DESC) AS host_activity_datelist,
       DATE '2023-03-31' AS date
FROM web_events WHERE event_time IS NOT NULL AND event_time < TIMESTAMPTZ '2023-04-01 00:00:00+00'
GROUP BY lower(host)
"""

USERS_CUMULATED_DAILY_SQL = f"WITH {SQL_SIGNED_IN}" + """
SELECT user_id, list(DISTINCT date ORDER BY date) AS dates_active, DATE '2023-03-31' AS date
FROM si WHERE date <= DATE '2023-03-31' GROUP BY user_id
"""

DAILY_SITE_HITS_ARRAY_SQL = f"WITH {SQL_SIGNED_IN}" + """
SELECT user_id, date, date_trunc('month', date)::DATE AS month_start, 'site_hits' AS metric_name,
       list_concat(list_transform(range(dayofmonth(date) - 1), lambda x: 0.0::FLOAT), [count(*)::FLOAT]) AS metric_array
FROM si GROUP BY user_id, date
"""

_HOST_REDUCED = f"WITH {SQL_EVENTS}, {SQL_CALENDAR}," + """
d AS (SELECT date_trunc('month', date)::DATE AS month, host, date, count(*) AS hit,
             count(DISTINCT user_id) AS uv FROM ev GROUP BY ALL),
mh AS (SELECT DISTINCT month, host FROM d),
slots AS (SELECT month, host, unnest(range(0, dayofmonth(last_day(month)))) AS i FROM mh),
red AS (SELECT s.month, s.host, list(coalesce(d.hit, 0)::INT ORDER BY s.i) AS hit_array,
               list(coalesce(d.uv, 0)::INT ORDER BY s.i) AS unique_visitors
        FROM slots s LEFT JOIN d ON d.month = s.month AND d.host = s.host AND d.date = s.month + s.i::INT
        GROUP BY s.month, s.host)
"""

HOST_ACTIVITY_REDUCED_SQL = _HOST_REDUCED + "SELECT * FROM red"

HOST_DAILY_HITS_FROM_REDUCED_SQL = _HOST_REDUCED + """
SELECT cal.date, coalesce(sum(d.hit), 0)::BIGINT AS hits, count(d.host) AS active_hosts
FROM cal LEFT JOIN d USING (date) GROUP BY cal.date
"""

EVENTS_WITH_USER_SNAPSHOT_SQL = f"WITH {SQL_SIGNED_IN}" + """,
ud AS (SELECT DISTINCT user_id, date FROM si)
SELECT si.user_id, si.event_time, si.url,
       (SELECT count(*) FROM ud WHERE ud.user_id = si.user_id AND ud.date < si.date)::INT AS prior_active_days,
       (SELECT max(date) FROM ud WHERE ud.user_id = si.user_id AND ud.date < si.date) AS last_active_before
FROM si
"""

EVENTS_WITH_USER_FIRST_SEEN_SQL = f"WITH {SQL_SIGNED_IN}" + """,
f AS (SELECT user_id, min(date) AS first_seen_date FROM si GROUP BY user_id)
SELECT si.user_id, si.event_time, si.url, f.first_seen_date, (si.date - f.first_seen_date)::INT AS days_since_first_seen
FROM si JOIN f USING (user_id)
"""

ACTIVITY_SNAPSHOTS_BACKFILL_SQL = f"WITH {SQL_SIGNED_IN}, {SQL_DEVICES}," + """
a AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date, lower(host) AS host FROM web_events WHERE event_time IS NOT NULL),
k AS (SELECT DISTINCT 'hosts' AS t, host AS k, date FROM a
      UNION ALL
      SELECT DISTINCT 'user_devices', user_id || ' ' || coalesce(dv.browser_type, 'unknown'), si.date
      FROM si LEFT JOIN dv USING (device_id)),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM a)
SELECT t.t AS snapshot_table, cal.date, count(DISTINCT k.k) AS row_count,
       count(*) FILTER (k.date = cal.date) AS active_rows, count(k.k) AS listed_dates
FROM cal CROSS JOIN (VALUES ('hosts'), ('user_devices')) t(t) LEFT JOIN k ON k.t = t.t AND k.date <= cal.date
GROUP BY ALL
"""
