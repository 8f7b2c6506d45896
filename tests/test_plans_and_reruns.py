import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.cumulate import datelist_backfill, run_datelist_day
from tablecraft.plans import basketball, ingest, matches, quality_checks, sessions, web_analytics, web_facts
from tablecraft.plans.web_common import events
from tablecraft.runtime import new_run_dir
from tablecraft.sources.schemas import WEB_EVENTS
from tablecraft.sources.sinks import overwrite_partitions

LAZY_BATCH_JOBS = [
    basketball.player_state_transitions, basketball.game_details_grouping_sets, basketball.longest_scoring_streaks,
    basketball.best_90_game_win_stretch, basketball.player_graph_edges, web_facts.device_activity_datelist_int,
    web_facts.events_with_user_first_seen, web_facts.events_with_user_snapshot, ingest.web_events_payload_flatten,
    quality_checks.event_near_duplicate_check, quality_checks.automated_traffic_flags,
    web_analytics.signup_funnel, web_analytics.event_traffic_cube, web_analytics.browser_share_shift,
    matches.match_star_join, matches.top_map_for_killing_spree,
]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", LAZY_BATCH_JOBS, ids=[j.__name__ for j in LAZY_BATCH_JOBS])
def test_batch_plans_stay_in_the_jvm(spark, small, job):
    plan = _plan(job(spark, small))
    assert "EvalPython" not in plan and "InPandas" not in plan and "PythonUDF" not in plan


def test_session_plan_stays_in_the_jvm(spark, small):
    assert "Python" not in _plan(sessions.sessions(spark, small))


def _files(spark, path):
    return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}


def test_daily_datelist_rerun_is_idempotent(spark, small):
    days = web_facts.user_browser_days(spark, small)
    keys = ["user_id", "browser_type"]
    path = new_run_dir(spark, "rerun_test") + "/t"
    day = dt.date(2023, 3, 10)
    overwrite_partitions(datelist_backfill(days, keys, day - dt.timedelta(days=1), "dates_active", True), path, ["date"])
    run_datelist_day(spark, path, days, keys, day, "dates_active", True)
    first = spark.read.parquet(path).where(F.col("date") == F.lit(day))
    first_rows = first.collect()
    before = {f for f in _files(spark, path) if "2023-03-10" not in f}
    run_datelist_day(spark, path, days, keys, day, "dates_active", True)
    again = spark.read.parquet(path).where(F.col("date") == F.lit(day))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first_rows), key=str)
    assert {f for f in _files(spark, path) if "2023-03-10" not in f} == before


def test_reduced_day_reload_is_idempotent(spark, small):
    daily = web_facts.host_day_metrics(spark, small)
    path = new_run_dir(spark, "reduced_rerun") + "/t"
    from tablecraft.operators.cumulate import monthly_slots
    seed = monthly_slots(daily.where(F.col("date") < F.lit(dt.date(2023, 3, 31))), ["host"], ["hit", "unique_visitors"])
    overwrite_partitions(seed.withColumnRenamed("unique_visitors_array", "unique_visitors"), path, ["month"])
    web_facts.load_reduced_day(spark, path, daily, dt.date(2023, 3, 31))
    once = sorted(map(tuple, web_facts.read_reduced(spark, path).collect()), key=str)
    web_facts.load_reduced_day(spark, path, daily, dt.date(2023, 3, 31))
    twice = sorted(map(tuple, web_facts.read_reduced(spark, path).collect()), key=str)
    assert once == twice


def test_shuffled_events_are_split_by_size(spark, tmp_path):
    # Made-up events in a session with two shuffle partitions, of which small ones are merged up to 16 KB.
    times = [dt.datetime(2023, 1, 3) + dt.timedelta(seconds=i) for i in range(5000)]
    rows = [(i, i, f"10.0.0.{i}", "h", f"https://h/{i}", None, None, t, t, "{}") for i, t in enumerate(times)]
    spark.createDataFrame(rows, WEB_EVENTS).write.parquet(str(tmp_path / "web_events.parquet"))
    few = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
           "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}
    before = {key: spark.conf.get(key) for key in few}
    try:
        for key, value in few.items():
            spark.conf.set(key, value)
        assert events(spark, str(tmp_path)).rdd.getNumPartitions() > 2
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _shuffles(df):
    return "\n".join(line for line in _plan(df).splitlines() if "Exchange" in line)


def test_checkout_ratio_shuffles_no_payloads(spark, small):
    assert "payload" not in _shuffles(quality_checks.checkout_completion_ratio_check(spark, small))


def test_host_traffic_shuffles_no_payloads(spark, small):
    assert "payload" not in _shuffles(web_analytics.host_traffic_period_change(spark, small))


def test_sessions_shuffle_no_payloads(spark, small, monkeypatch):
    monkeypatch.setattr(sessions, "sessionize_events", lambda ev: ev)
    assert "payload" not in _shuffles(sessions.sessions(spark, small))
