import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import ingest as g
from tablecraft.sources import read_table
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (g.web_events_ingest, g.WEB_EVENTS_INGEST_SQL),
    (g.web_events_quarantine, g.WEB_EVENTS_QUARANTINE_SQL),
    (g.web_events_payload_flatten, g.WEB_EVENTS_PAYLOAD_FLATTEN_SQL),
    (g.daily_partition_reload, g.DAILY_PARTITION_RELOAD_SQL),
    (g.device_activity_upsert, g.DEVICE_ACTIVITY_UPSERT_SQL),
    (g.web_events_hourly_dedup, g.WEB_EVENTS_HOURLY_DEDUP_SQL),
    (g.event_retention_purge, g.EVENT_RETENTION_PURGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_clean_plus_quarantine_accounts_for_every_row(spark, small):
    raw = g.raw_events(spark, small)
    clean = g.clean_events(raw)
    valid = g.with_validation(raw).where(F.col("reason").isNull()).count()
    assert valid + g.quarantined(raw).count() == raw.count()
    assert clean.count() <= valid


def test_sample_estimate_within_bound(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    est = {r.date: r.estimated_events for r in g.event_sample_estimate(spark, tables).collect()}
    exact = dict(duckdb_rows(tables, """
        SELECT d, count(*) FROM (SELECT DISTINCT user_id, device_id, ip, host, url, referrer, user_agent,
               event_time, payload, (event_time AT TIME ZONE 'UTC')::DATE AS d FROM web_events
               WHERE event_time IS NOT NULL) GROUP BY d"""))
    checked = 0
    for day, n in exact.items():
        if n >= 2000:
            checked += 1
            assert abs(est.get(day, 0) - n) <= 0.25 * n, day
    assert checked > 0
    again = {r.date: r.estimated_events for r in g.event_sample_estimate(spark, tables).collect()}
    assert again == est


def test_reload_leaves_other_partitions_untouched(spark, small):
    from tablecraft.runtime import new_run_dir
    root = new_run_dir(spark, "reload_test")
    g.load_events(spark, small, f"{root}/e", f"{root}/q")
    def files():
        return {r[0] for r in spark.read.parquet(f"{root}/e").select(F.input_file_name()).distinct().collect()}

    before = files()
    g.load_events(spark, small, f"{root}/e", f"{root}/q", dt.date(2023, 3, 15))
    after = files()
    assert {f for f in before if "2023-03-15" not in f} == {f for f in after if "2023-03-15" not in f}


def test_retention_deletes_old_partition_folders(spark, small):
    import os
    from urllib.parse import urlparse

    g.event_retention_purge(spark, small)
    tables = [r.tableName for r in spark.sql("SHOW TABLES IN tablecraft_work").collect()
              if r.tableName.startswith("event_retention_")]
    assert tables
    for t in tables:
        loc = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED tablecraft_work.{t}").collect()
               if r.col_name == "Location"][0]
        folders = [f for f in os.listdir(urlparse(loc).path) if f.startswith("event_date=")]
        assert folders and min(folders) >= "event_date=2023-03-02"


def test_rerunning_an_arrival_hour_changes_nothing(spark, small):
    from tablecraft.runtime import new_run_dir

    raw = g.raw_events(spark, small)
    path = new_run_dir(spark, "hour_rerun") + "/hours"
    hour = dt.datetime(2023, 2, 14, 10)
    g.load_arrival_hour(raw, path, hour)
    once = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    g.load_arrival_hour(raw, path, hour)
    twice = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    assert once == twice and once
    assert {r.arrival_hour for r in spark.read.parquet(path).select("arrival_hour").distinct().collect()} == {
        "2023-02-14-10"}


def test_devices_merged_day_by_day_equal_one_batch(spark, small):
    activity = g.device_day_activity(read_table(spark, small, "web_events"))
    days = [dt.date(2023, 1, d) for d in range(1, 6)]
    table = g.device_batch(activity.where(F.col("date") == F.lit(days[0])))
    for day in days[1:]:
        for _ in range(2):  # a day that is merged again changes nothing
            table = spark.createDataFrame(g.merge_device_day(table, activity, day).toArrow())
    want = g.device_batch(activity.where(F.col("date") <= F.lit(days[-1])))
    assert table.exceptAll(want).isEmpty() and want.exceptAll(table).isEmpty() and want.count() > 10


def test_hourly_dedup_shuffles_each_row_once_per_step(spark, small, tmp_path):
    raw = g.raw_events(spark, small)
    path = str(tmp_path / "hours")
    hours = g.hourly_dedup(raw)
    g.overwrite_partitions(hours, path, ["arrival_hour"], gathered=True)
    for step in (hours, g.merge_hours(spark.read.parquet(path))):
        assert step._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
