import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.cumulate import datelist_backfill, datelist_step
from tablecraft.plans import web_common, web_facts as w
from tablecraft.sources.schemas import WEB_EVENTS
from tests.oracle import assert_matches_sql

CASES = [
    (w.user_devices_cumulated, w.USER_DEVICES_CUMULATED_SQL),
    (w.device_activity_datelist_int, w.DEVICE_ACTIVITY_DATELIST_INT_SQL),
    (w.user_activity_flags, w.USER_ACTIVITY_FLAGS_SQL),
    (w.user_browser_datelist_map, w.USER_BROWSER_DATELIST_MAP_SQL),
    (w.hosts_cumulated, w.HOSTS_CUMULATED_SQL),
    (w.users_cumulated_daily, w.USERS_CUMULATED_DAILY_SQL),
    (w.daily_site_hits_array, w.DAILY_SITE_HITS_ARRAY_SQL),
    (w.host_activity_reduced, w.HOST_ACTIVITY_REDUCED_SQL),
    (w.host_daily_hits_from_reduced, w.HOST_DAILY_HITS_FROM_REDUCED_SQL),
    (w.events_with_user_snapshot, w.EVENTS_WITH_USER_SNAPSHOT_SQL),
    (w.events_with_user_first_seen, w.EVENTS_WITH_USER_FIRST_SEEN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_daily_steps_equal_backfill(spark, small):
    days = w.user_browser_days(spark, small)
    keys = ["user_id", "browser_type"]
    for day in (dt.date(2023, 1, 2), dt.date(2023, 2, 15), dt.date(2023, 3, 31)):
        prev = datelist_backfill(days, keys, day - dt.timedelta(days=1), "dates_active", True)
        stepped = datelist_step(prev, days.where(F.col("date") == day), keys, day, "dates_active", True)
        want = datelist_backfill(days, keys, day, "dates_active", True)
        assert stepped.exceptAll(want).count() == 0 and want.exceptAll(stepped).count() == 0


def test_oldest_first_append_example(spark):
    # Made-up user: active 2023-01-30, one event on 2023-01-31 -> both dates, oldest first.
    prev = spark.createDataFrame([(444502572952128450, [dt.date(2023, 1, 30)])], "user_id long, dates_active array<date>")
    today = spark.createDataFrame([(444502572952128450,)], "user_id long")
    out = datelist_step(prev, today, ["user_id"], dt.date(2023, 1, 31), "dates_active", False).collect()
    assert out[0].dates_active == [dt.date(2023, 1, 30), dt.date(2023, 1, 31)]
    assert out[0].date == dt.date(2023, 1, 31)


def test_snapshot_backfill_matches_sql(spark, small):
    assert_matches_sql(w.activity_snapshots_backfill(spark, small), small, w.ACTIVITY_SNAPSHOTS_BACKFILL_SQL)


def test_narrower_range_replaces_its_own_partitions(spark, small, tmp_path):
    folder = str(tmp_path)
    first = w.activity_snapshots_backfill(spark, small, dt.date(2022, 12, 30), dt.date(2023, 1, 9), folder).collect()
    assert {r.row_count for r in first if r.date.year == 2022} == {0} and len(first) == 22
    kept = {f for f in spark.read.parquet(f"{folder}/hosts").inputFiles() if "=2023-01-05" not in f}
    again = w.activity_snapshots_backfill(spark, small, dt.date(2023, 1, 5), dt.date(2023, 1, 5), folder).collect()
    assert len(again) == 2 and set(again) <= set(first)
    assert kept == {f for f in spark.read.parquet(f"{folder}/hosts").inputFiles() if "=2023-01-05" not in f}


def test_every_snapshot_date_has_its_partition(spark, small):
    days = w.host_days(spark, small)
    path = w.new_run_dir(spark, "snapshots_test")
    span = dt.date(2023, 1, 1), dt.date(2023, 3, 31)
    w.write_snapshots(path, days, ["host"], *span, "dates", True)
    stored = spark.read.parquet(path)
    assert stored.select("date").distinct().count() == 90
    for day in (dt.date(2023, 1, 1), dt.date(2023, 2, 14)):
        want = datelist_backfill(days, ["host"], day, "dates", True)
        got = stored.where(F.col("date") == F.lit(day)).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_site_hits_job_writes_the_run_date_alone(spark, tmp_path):
    # Made-up visits: user 1 twice and user 2 once on the run date, user 1 once on the day after.
    from tablecraft.sources.schemas import WEB_EVENTS

    times = [(1, 3), (1, 3), (2, 3), (1, 4)]
    rows = [(u, None, "1.1.1.1", "h", "u", None, None, dt.datetime(2023, 1, d, 12), dt.datetime(2023, 1, d, 12), "{}") for u, d in times]
    spark.createDataFrame(rows, WEB_EVENTS).write.parquet(f"{tmp_path}/web_events.parquet")
    for day in (3, 3, 4):
        w.run_daily_site_hits(spark, str(tmp_path), f"{tmp_path}/hits", dt.date(2023, 1, day))
    got = {(r.user_id, r.date.day): (r.month_start, r.metric_name, r.metric_array) for r in spark.read.parquet(f"{tmp_path}/hits").collect()}
    start = dt.date(2023, 1, 1), "site_hits"
    assert got == {(1, 3): (*start, [0.0, 0.0, 2.0]), (2, 3): (*start, [0.0, 0.0, 1.0]), (1, 4): (*start, [0.0, 0.0, 0.0, 1.0])}


def test_events_are_read_in_small_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_common, "EVENT_SPLIT", "1KB")
    columns = [F.col("id").alias("user_id")] + [F.lit(None).cast(f.dataType).alias(f.name) for f in WEB_EVENTS.fields[1:]]
    spark.range(4000).select(*columns).coalesce(1).write.parquet(str(tmp_path / "web_events.parquet"))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        assert web_common.raw_events(spark, str(tmp_path)).rdd.getNumPartitions() >= 4
    finally:
        spark.conf.set(key, before)
