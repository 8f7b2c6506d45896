"""Product analytics over the click stream: growth accounting, retention, funnels, period
comparisons, share shifts, active-user KPIs, dashboard marts, link reachability and more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.functions.numbers import safe_ratio
from tablecraft.functions.web import http_page, parse_payload, payload_field, url_path
from tablecraft.operators.cumulate import active_days
from tablecraft.operators.dedup import dedup_by_key
from tablecraft.operators.dimension import period_spine
from tablecraft.operators.skew import heaviest_keys, salted_join
from tablecraft.plans.basketball import box_rows
from tablecraft.plans.quality_checks import SQL_PATH
from tablecraft.plans.web_common import (AS_OF, SPAN_START, SQL_CALENDAR, SQL_DEVICES, SQL_EVENTS,
                                         SQL_SIGNED_IN, UNKNOWN, calendar, daily_host_hits, device_lookup, events,
                                         raw_events, signed_in_rows, with_device_attrs)
from tablecraft.runtime import new_run_dir
from tablecraft.sources import read_table
from tablecraft.sources.sinks import overwrite_partitions, write_parquet

DAY = dt.timedelta(days=1)
# Ordered steps of the sign-up funnel, by URL path.
FUNNEL_STEPS = ("/", "/signup", "/onboarding", "/courses", "/checkout", "/checkout/complete")
START_PAGE = "www.learnhub.example/"
MAU_DAYS = 30


# ---------------------------------------------------------------- growth accounting

def growth_state(first: Column, day: Column, active: Column, prev_active: Column) -> Column:
    return (F.when(day == first, F.lit("New"))
             .when(active & prev_active, F.lit("Retained"))
             .when(active, F.lit("Resurrected"))
             .when(prev_active, F.lit("Churned"))
             .otherwise(F.lit("Stale")))


def growth_backfill(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Every user's state on each date from its first active date through ``as_of``, in one pass.

    A user's active dates are collected into a set bounded by the span, and the date spine
    is expanded inside the row, so there is no window or join.
    """
    per_user = (days.where(F.col("date") <= F.lit(as_of)).groupBy("user_id")
                .agg(F.collect_set("date").alias("dates"), F.min("date").alias("first")))
    spine = per_user.select("user_id", "dates", "first",
                            F.explode(period_spine(F.col("first"), F.lit(as_of))).alias("date"))
    active = F.array_contains("dates", F.col("date"))
    prev = F.array_contains("dates", F.date_sub("date", 1))
    return spine.select("user_id", "date", active.alias("is_active"),
                        growth_state(F.col("first"), F.col("date"), active, prev).alias("state"))


def growth_step(prev: DataFrame, active_today: DataFrame, day: dt.date) -> DataFrame:
    """States of ``day`` from the states of ``day - 1`` and the users active on ``day``."""
    p = prev.select("user_id", F.col("is_active").alias("was_active"))
    t = active_today.select("user_id").distinct().withColumn("active", F.lit(True))
    j = p.join(t, "user_id", "full")
    active = F.coalesce("active", F.lit(False))
    was = F.coalesce("was_active", F.lit(False))
    state = (F.when(F.col("was_active").isNull(), F.lit("New"))
              .when(active & was, "Retained").when(active, "Resurrected")
              .when(was, "Churned").otherwise("Stale"))
    return j.select("user_id", F.lit(day).alias("date"), active.alias("is_active"), state.alias("state"))


def user_growth_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily growth state per signed-in user; the last day is derived from the stored day before."""
    days = active_days(signed_in_rows(spark, tables_dir), ["user_id"])
    path = new_run_dir(spark, "growth") + "/growth"
    overwrite_partitions(growth_backfill(days, AS_OF - DAY), path, ["date"])
    prev = spark.read.parquet(path).where(F.col("date") == F.lit(AS_OF - DAY))
    overwrite_partitions(growth_step(prev, days.where(F.col("date") == F.lit(AS_OF)), AS_OF), path, ["date"])
    return spark.read.parquet(path).select("user_id", "date", "is_active", "state")


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-seen weekly cohort (weeks start Monday) active in each later week."""
    days = active_days(signed_in_rows(spark, tables_dir), ["user_id"])
    weeks = days.select("user_id", F.to_date(F.date_trunc("week", "date")).alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    last_week = F.to_date(F.date_trunc("week", F.lit(AS_OF)))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohort, "user_id")
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    spine = sizes.select("cohort_week", "cohort_size", F.explode(
        F.sequence(F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int"))).alias("weeks_since"))
    out = spine.join(active, ["cohort_week", "weeks_since"], "left")
    users = F.coalesce("active_users", F.lit(0)).cast("long")
    return out.select("cohort_week", F.col("weeks_since").cast("int"), "cohort_size", users.alias("active_users"),
                      (users / F.col("cohort_size")).alias("retention"))


def signup_funnel(spark: SparkSession, tables_dir: str, steps=FUNNEL_STEPS, hot_keys: int = 64) -> DataFrame:
    """Users reaching each ordered step at non-decreasing times, with step conversion rates.

    Step ``k`` keeps, per user, the earliest step-``k`` hit not before the user's time at
    step ``k - 1`` (the greedy earliest choice reaches every step any order could).  The hits and each
    step's users are stored, so every step is computed once, however many follow.  The busiest users
    are salted, and the per-user minimum is partially aggregated before its shuffle.
    """
    root = new_run_dir(spark, "funnel")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = signed_in_rows(spark, tables_dir).select("user_id", "event_time", url_path().alias("path"))
    rows = stored(rows.where(F.col("path").isin(*steps)), "hits")
    hot = heaviest_keys(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), ["user_id"], "n", hot_keys)
    reached = stored(rows.where(F.col("path") == steps[0]).groupBy("user_id").agg(F.min("event_time").alias("t")), "step_1")
    counts = [reached.agg(F.lit(1).alias("step_no"), F.count(F.lit(1)).alias("users_reached"))]
    for k, step in enumerate(steps[1:], start=2):
        hits = rows.where(F.col("path") == step).select("user_id", F.col("event_time").alias("h"))
        joined = salted_join(hits, reached.withColumnRenamed("t", "prev_t"), ["user_id"], "inner", hot)
        reached = stored(joined.where(F.col("h") >= F.col("prev_t")).groupBy("user_id").agg(F.min("h").alias("t")), f"step_{k}")
        counts.append(reached.agg(F.lit(k).alias("step_no"), F.count(F.lit(1)).alias("users_reached")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    names = F.create_map(*[x for i, s in enumerate(steps, start=1) for x in (F.lit(i), F.lit(s))])
    # At most len(steps) rows reach these windows.
    w = Window.orderBy("step_no")
    prev = F.lag("users_reached").over(w)
    first = F.first("users_reached").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return out.select(
        F.col("step_no").cast("int"), names[F.col("step_no")].alias("step_path"), "users_reached",
        F.when(F.col("step_no") == 1, F.lit(1.0)).otherwise(safe_ratio(F.col("users_reached"), prev))
         .alias("conversion_from_previous"),
        safe_ratio(F.col("users_reached"), first).alias("conversion_from_first"))


def host_traffic_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits per host against the same weekday one week earlier."""
    hits = daily_host_hits(spark, tables_dir)
    before = hits.select("host", F.date_add("date", 7).alias("date"), F.col("hits").alias("_before"))
    out = hits.join(before, ["host", "date"], "left")
    week_before = (F.when(F.date_sub("date", 7) < F.lit(SPAN_START), F.lit(None))
                    .otherwise(F.coalesce("_before", F.lit(0))).cast("long"))
    out = out.withColumn("hits_week_before", week_before)
    return out.select("host", "date", "hits", "hits_week_before",
                      safe_ratio(F.col("hits") - F.col("hits_week_before"), F.col("hits_week_before"))
                      .alias("change_ratio"))


def browser_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of events per browser type and its change from the previous month."""
    ev = with_device_attrs(events(spark, tables_dir).select("device_id", "date"),
                           device_lookup(spark, tables_dir, ["browser_type"]), ["browser_type"])
    per = ev.groupBy(F.trunc("date", "month").alias("month"), "browser_type").agg(F.count(F.lit(1)).alias("events"))
    totals = per.groupBy("month").agg(F.sum("events").alias("_total"))
    share = per.join(totals, "month").withColumn("share", F.col("events") / F.col("_total")).drop("_total")
    prev = share.select(F.add_months("month", 1).alias("month"), "browser_type", F.col("share").alias("_prev"))
    out = share.join(prev, ["month", "browser_type"], "left")
    first_month = F.trunc(F.lit(SPAN_START), "month")
    previous = F.when(F.col("month") == first_month, F.lit(None)).otherwise(F.coalesce("_prev", F.lit(0.0)))
    out = out.withColumn("previous_share", previous.cast("double"))
    return out.select("month", "browser_type", "events", "share", "previous_share",
                      (F.col("share") - F.col("previous_share")).alias("share_change"))


def daily_monthly_active_users(spark: SparkSession, tables_dir: str, window_days: int = MAU_DAYS) -> DataFrame:
    """DAU, 30-day active users, new users and stickiness per date, written one partition per date.

    Each active user-day covers the dates up to ``window_days - 1`` later, cut where the
    user's next active day takes over, so coverage intervals never overlap and 30-day
    actives are a running sum of +1/-1 boundary counts over the calendar: no per-date
    distinct count and no row expansion.
    """
    days = active_days(signed_in_rows(spark, tables_dir), ["user_id"])
    w = Window.partitionBy("user_id").orderBy("date")
    spans = days.select("user_id", "date", F.lead("date").over(w).alias("next"),
                        (F.row_number().over(w) == 1).alias("first"))
    end = F.least(F.date_add("date", window_days), F.coalesce("next", F.date_add("date", window_days)))
    bounds = (spans.select(F.col("date").alias("d"), F.lit(1).alias("delta"))
              .unionByName(spans.select(end.alias("d"), F.lit(-1).alias("delta"))))
    deltas = bounds.groupBy(F.col("d").alias("date")).agg(F.sum("delta").alias("delta"))
    per_day = spans.groupBy("date").agg(F.count(F.lit(1)).alias("dau"), F.count_if("first").alias("new_users"))
    cal = calendar(spark, SPAN_START, AS_OF)
    # Boundaries before the span cannot occur: activity starts inside it.
    joined = cal.join(deltas, "date", "left").join(per_day, "date", "left")
    run = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        "date", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.sum(F.coalesce("delta", F.lit(0))).over(run).cast("long").alias("mau"),
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"))
    out = out.withColumn("stickiness", safe_ratio(F.col("dau"), F.col("mau")))
    path = new_run_dir(spark, "active_users") + "/active_users"
    overwrite_partitions(out, path, ["date"])
    return spark.read.parquet(path).select("date", "dau", "mau", "new_users", "stickiness")


def traffic_dashboard_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits and users by host, by country and in total, in one grouping-sets scan."""
    ev = events(spark, tables_dir)
    country = F.coalesce(payload_field(parse_payload(), "country"), F.lit(UNKNOWN))
    ev = ev.select("date", "host", country.alias("country"), "user_id")
    g = ev.groupingSets([["date", "host"], ["date", "country"], ["date"]], "date", "host", "country").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("hits"), F.countDistinct("user_id").alias("users"))
    # grouping_id bits: date 4, host 2, country 1.
    level = F.when(F.col("gid") == 1, "date_host").when(F.col("gid") == 2, "date_country").otherwise("date")
    mart = g.select(level.alias("level"), "date", "host", "country", "hits", "users")
    path = new_run_dir(spark, "dashboard") + "/traffic_mart"
    write_parquet(mart, path, ["level"])
    return spark.read.parquet(path).select("level", "date", "host", "country", "hits", "users")


def event_traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and users for every subset of (host, device type, browser type)."""
    ev = with_device_attrs(events(spark, tables_dir).select("device_id", "host", "user_id"),
                           device_lookup(spark, tables_dir, ["device_type", "browser_type"]),
                           ["device_type", "browser_type"])
    # Counted per user first: the cube then copies these counts, not the events, to its eight levels.
    per_user = ev.groupBy("host", "device_type", "browser_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.cube("host", "device_type", "browser_type").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("n").alias("hits"),
        F.countDistinct("user_id").alias("users")).select(
        "host", "device_type", "browser_type", "grouping_id", "hits", "users")


def page_links(raw: DataFrame) -> DataFrame:
    """Distinct referrer-page to page links (self-links dropped)."""
    links = raw.select(http_page("referrer").alias("src"), http_page("url").alias("dst"))
    return links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()


def page_link_reachability(spark: SparkSession, tables_dir: str, start: str = START_PAGE) -> DataFrame:
    """Pages reachable from ``start`` along referrer links, with the fewest hops (breadth-first).

    Each round joins the newly reached pages to the link table and keeps pages not seen
    before.  Rounds write their results to the shared folder, cutting the lineage, and the
    loop ends when a round reaches nothing new.  The number of rounds is the largest hop
    count; no depth limit applies.
    """
    root = new_run_dir(spark, "reachability")
    write_parquet(page_links(raw_events(spark, tables_dir)), f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    frontier = spark.range(1).select(F.lit(start).alias("page"), F.lit(0).alias("hops"))
    write_parquet(frontier, f"{root}/reached_0")
    reached_paths = [f"{root}/reached_0"]
    hops = 0
    while True:
        seen = spark.read.parquet(*reached_paths).select("page")
        frontier = spark.read.parquet(reached_paths[-1])
        step = (frontier.join(links, frontier["page"] == links["src"]).select(F.col("dst").alias("page"))
                .distinct().join(seen, "page", "left_anti"))
        hops += 1
        path = f"{root}/reached_{hops}"
        write_parquet(step.select("page", F.lit(hops).alias("hops")), path)
        if spark.read.parquet(path).isEmpty():
            break
        reached_paths.append(path)
    return spark.read.parquet(*reached_paths).select("page", F.col("hops").cast("int"))


def shared_ip_user_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of signed-in users seen on one IP on one day, with shared days and IPs.

    Repeats are removed first, so each (ip, day) contributes each pair once; the pair list
    itself is the result.
    """
    seen = signed_in_rows(spark, tables_dir).select("ip", "date", "user_id").distinct()
    a, b = seen.alias("a"), seen.alias("b")
    pairs = a.join(b, (F.col("a.ip") == F.col("b.ip")) & (F.col("a.date") == F.col("b.date"))
                   & (F.col("a.user_id") < F.col("b.user_id")))
    return pairs.groupBy(F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b")).agg(
        F.countDistinct("a.date").alias("shared_days"), F.countDistinct("a.ip").alias("shared_ips"))


def unified_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web, match and basketball activity in one schema with a source label and a property map."""
    web = (signed_in_rows(spark, tables_dir).groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("n"))
           .select(F.lit("web").alias("source"), F.col("user_id").cast("string").alias("entity_id"),
                   F.col("date").alias("activity_date"),
                   F.create_map(F.lit("events"), F.col("n").cast("string")).alias("properties")))
    details = dedup_by_key(read_table(spark, tables_dir, "match_details"), ["match_id", "player_gamertag"])
    matches = read_table(spark, tables_dir, "matches").where(F.col("completion_date").isNotNull()) \
        .select("match_id", F.to_date("completion_date").alias("activity_date"))
    match = (details.join(matches, "match_id").groupBy("player_gamertag", "activity_date")
             .agg(F.countDistinct("match_id").alias("n"))
             .select(F.lit("match").alias("source"), F.col("player_gamertag").alias("entity_id"), "activity_date",
                     F.create_map(F.lit("matches"), F.col("n").cast("string")).alias("properties")))
    game = (box_rows(spark, tables_dir).groupBy("player_id", "game_date_est").agg(F.countDistinct("game_id").alias("n"))
            .select(F.lit("game").alias("source"), F.col("player_id").cast("string").alias("entity_id"),
                    F.col("game_date_est").alias("activity_date"),
                    F.create_map(F.lit("games"), F.col("n").cast("string")).alias("properties")))
    return web.unionByName(match).unionByName(game)


# DuckDB statements computing the same results independently, over the source tables
# registered as views under their own names.


_VALID_JSON = "(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT')"
_JSON_FIELD = ("CASE WHEN coalesce({v}, false) THEN json_extract_string(CASE WHEN coalesce({v}, false) "
               "THEN payload END, '$.{f}') END")
_ACTIVE = f"WITH {SQL_SIGNED_IN}, d AS (SELECT DISTINCT user_id, date FROM si WHERE date <= DATE '2023-03-31')"

USER_GROWTH_ACCOUNTING_SQL = _ACTIVE + """,
f AS (SELECT user_id, min(date) AS first FROM d GROUP BY user_id),
sp AS (SELECT user_id, first, unnest(generate_series(first::TIMESTAMP, TIMESTAMP '2023-03-31', INTERVAL 1 DAY))::DATE
              AS date FROM f)
SELECT sp.user_id, sp.date, a.user_id IS NOT NULL AS is_active,
       CASE WHEN sp.date = sp.first THEN 'New'
            WHEN a.user_id IS NOT NULL AND p.user_id IS NOT NULL THEN 'Retained'
            WHEN a.user_id IS NOT NULL THEN 'Resurrected'
            WHEN p.user_id IS NOT NULL THEN 'Churned' ELSE 'Stale' END AS state
FROM sp LEFT JOIN d a ON a.user_id = sp.user_id AND a.date = sp.date
        LEFT JOIN d p ON p.user_id = sp.user_id AND p.date = sp.date - 1
"""

USER_RETENTION_COHORTS_SQL = _ACTIVE + """,
w AS (SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM d),
c AS (SELECT user_id, min(week) AS cw FROM w GROUP BY user_id),
sz AS (SELECT cw, count(*) AS n FROM c GROUP BY cw),
sp AS (SELECT cw, n, unnest(range(0, (date_trunc('week', DATE '2023-03-31')::DATE - cw) // 7 + 1)) AS k FROM sz),
act AS (SELECT c.cw, (w.week - c.cw) // 7 AS k, count(*) AS a FROM w JOIN c USING (user_id) GROUP BY ALL)
SELECT sp.cw AS cohort_week, sp.k::INT AS weeks_since, sp.n AS cohort_size, coalesce(act.a, 0) AS active_users,
       coalesce(act.a, 0) / sp.n AS retention
FROM sp LEFT JOIN act USING (cw, k)
"""

SIGNUP_FUNNEL_SQL = f"WITH {SQL_SIGNED_IN}, r AS (SELECT user_id, event_time, {SQL_PATH} AS path FROM si)," + """
s1 AS (SELECT user_id, min(event_time) AS t FROM r WHERE path = '/' GROUP BY 1),
s2 AS (SELECT r.user_id, min(r.event_time) AS t FROM r JOIN s1 USING (user_id)
       WHERE path = '/signup' AND r.event_time >= s1.t GROUP BY 1),
s3 AS (SELECT r.user_id, min(r.event_time) AS t FROM r JOIN s2 USING (user_id)
       WHERE path = '/onboarding' AND r.event_time >= s2.t GROUP BY 1),
s4 AS (SELECT r.user_id, min(r.event_time) AS t FROM r JOIN s3 USING (user_id)
       WHERE path = '/courses' AND r.event_time >= s3.t GROUP BY 1),
s5 AS (SELECT r.user_id, min(r.event_time) AS t FROM r JOIN s4 USING (user_id)
       WHERE path = '/checkout' AND r.event_time >= s4.t GROUP BY 1),
s6 AS (SELECT r.user_id, min(r.event_time) AS t FROM r JOIN s5 USING (user_id)
       WHERE path = '/checkout/complete' AND r.event_time >= s5.t GROUP BY 1),
c AS (SELECT 1 AS step_no, '/' AS step_path, (SELECT count(*) FROM s1) AS n
      UNION ALL SELECT 2, '/signup', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, '/onboarding', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, '/courses', (SELECT count(*) FROM s4)
      UNION ALL SELECT 5, '/checkout', (SELECT count(*) FROM s5)
      UNION ALL SELECT 6, '/checkout/complete', (SELECT count(*) FROM s6))
SELECT step_no::INT AS step_no, step_path, n AS users_reached,
       CASE WHEN step_no = 1 THEN 1.0 ELSE n / nullif(lag(n) OVER (ORDER BY step_no), 0) END AS conversion_from_previous,
       n / nullif(first_value(n) OVER (ORDER BY step_no), 0) AS conversion_from_first
FROM c
"""

HOST_TRAFFIC_PERIOD_CHANGE_SQL = f"WITH {SQL_EVENTS}," + """
h AS (SELECT host, date, count(*) AS hits FROM ev GROUP BY ALL),
j AS (SELECT a.host, a.date, a.hits,
             CASE WHEN a.date - 7 < DATE '2023-01-01' THEN NULL ELSE coalesce(b.hits, 0) END AS hits_week_before
      FROM h a LEFT JOIN h b ON b.host = a.host AND b.date = a.date - 7)
SELECT *, (hits - hits_week_before) / nullif(hits_week_before, 0)::DOUBLE AS change_ratio FROM j
"""

BROWSER_SHARE_SHIFT_SQL = f"WITH {SQL_EVENTS}, {SQL_DEVICES}," + """
e AS (SELECT date_trunc('month', date)::DATE AS month, coalesce(dv.browser_type, 'unknown') AS browser_type
      FROM ev LEFT JOIN dv USING (device_id)),
p AS (SELECT month, browser_type, count(*) AS events FROM e GROUP BY ALL),
s AS (SELECT *, events / sum(events) OVER (PARTITION BY month) AS share FROM p),
j AS (SELECT s.*, CASE WHEN s.month = DATE '2023-01-01' THEN NULL ELSE coalesce(q.share, 0) END AS previous_share
      FROM s LEFT JOIN s q ON q.browser_type = s.browser_type AND q.month = (s.month - INTERVAL 1 MONTH)::DATE)
SELECT month, browser_type, events, share, previous_share, share - previous_share AS share_change FROM j
"""

DAILY_MONTHLY_ACTIVE_USERS_SQL = _ACTIVE + f", {SQL_CALENDAR}," + """
f AS (SELECT user_id, min(date) AS first FROM d GROUP BY user_id),
k AS (SELECT cal.date,
             (SELECT count(*) FROM d WHERE d.date = cal.date) AS dau,
             (SELECT count(DISTINCT user_id) FROM d WHERE d.date BETWEEN cal.date - 29 AND cal.date) AS mau,
             (SELECT count(*) FROM f WHERE f.first = cal.date) AS new_users
      FROM cal)
SELECT date, dau, mau, new_users, dau / nullif(mau, 0)::DOUBLE AS stickiness FROM k
"""

TRAFFIC_DASHBOARD_MART_SQL = f"WITH {SQL_EVENTS}," + f"""
e AS (SELECT date, host, user_id, coalesce({_JSON_FIELD.format(v=_VALID_JSON, f='country')}, 'unknown') AS country
      FROM ev)
SELECT CASE WHEN GROUPING(country) = 1 AND GROUPING(host) = 0 THEN 'date_host'
            WHEN GROUPING(host) = 1 AND GROUPING(country) = 0 THEN 'date_country' ELSE 'date' END AS level,
       date, host, country, count(*) AS hits, count(DISTINCT user_id) AS users
FROM e GROUP BY GROUPING SETS ((date, host), (date, country), (date))
"""

EVENT_TRAFFIC_CUBE_SQL = f"WITH {SQL_EVENTS}, {SQL_DEVICES}," + """
e AS (SELECT ev.host, coalesce(dv.device_type, 'unknown') AS device_type,
             coalesce(dv.browser_type, 'unknown') AS browser_type, ev.user_id FROM ev LEFT JOIN dv USING (device_id))
SELECT host, device_type, browser_type,
       (GROUPING(host) * 4 + GROUPING(device_type) * 2 + GROUPING(browser_type))::INT AS grouping_id,
       count(*) AS hits, count(DISTINCT user_id) AS users
FROM e GROUP BY CUBE (host, device_type, browser_type)
"""

_PAGE = ("CASE WHEN regexp_matches({c}, '^(?i:https?)://') THEN lower(regexp_extract({c}, '^(?i:https?)://([^/?]*)', 1))"
         " || CASE WHEN regexp_extract({c}, '^(?i:https?)://[^/?]*([^?]*)', 1) = '' THEN '/'"
         " ELSE regexp_extract({c}, '^(?i:https?)://[^/?]*([^?]*)', 1) END END")

PAGE_LINK_REACHABILITY_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT {_PAGE.format(c='referrer')} AS src, {_PAGE.format(c='url')} AS dst FROM web_events),
l AS (SELECT * FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
n AS (SELECT count(DISTINCT dst) AS pages FROM l),
r(page, hops) AS (
  SELECT 'www.learnhub.example/', 0
  UNION
  SELECT l.dst, r.hops + 1 FROM r JOIN l ON l.src = r.page WHERE r.hops < (SELECT pages FROM n))
SELECT page, min(hops)::INT AS hops FROM r GROUP BY page
"""

SHARED_IP_USER_PAIRS_SQL = f"WITH {SQL_SIGNED_IN}, s AS (SELECT DISTINCT ip, date, user_id FROM si)" + """
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT a.date) AS shared_days, count(DISTINCT a.ip) AS shared_ips
FROM s a JOIN s b ON a.ip = b.ip AND a.date = b.date AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id
"""

UNIFIED_ACTIVITY_LOG_SQL = f"WITH {SQL_SIGNED_IN}" + """
SELECT 'web' AS source, user_id::VARCHAR AS entity_id, date AS activity_date,
       MAP {'events': count(*)::VARCHAR} AS properties FROM si GROUP BY user_id, date
UNION ALL
SELECT 'match', d.player_gamertag, (m.completion_date AT TIME ZONE 'UTC')::DATE,
       MAP {'matches': count(DISTINCT d.match_id)::VARCHAR}
FROM (SELECT DISTINCT * FROM match_details) d JOIN matches m USING (match_id)
WHERE m.completion_date IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'game', g.player_id::VARCHAR, s.game_date_est, MAP {'games': count(DISTINCT g.game_id)::VARCHAR}
FROM (SELECT DISTINCT ON (game_id, player_id) * FROM game_details) g JOIN games s USING (game_id) GROUP BY 2, 3
"""
