import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.sessions import session_rows
from tablecraft.plans import sessions as s
from tests.oracle import assert_matches_sql

CASES = [
    (s.web_sessionize, s.WEB_SESSIONIZE_SQL),
    (s.session_avg_by_host_suffix, s.SESSION_AVG_BY_HOST_SUFFIX_SQL),
    (s.session_compare_hosts, s.SESSION_COMPARE_HOSTS_SQL),
    (s.sessions_clustered_by_host, s.SESSIONS_CLUSTERED_BY_HOST_SQL),
    (s.user_engagement_kpis, s.USER_ENGAGEMENT_KPIS_SQL),
    (s.session_duration_by_device_type, s.SESSION_DURATION_BY_DEVICE_TYPE_SQL),
    (s.sessions_audit_publish, s.SESSIONS_AUDIT_PUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def _ts(h, m, s=0, day=1):
    return dt.datetime(2023, 1, day, h, m, s)


def test_exact_gap_stays_in_session(spark):
    rows = [("a", "h", _ts(0, 0), "u1"), ("a", "h", _ts(0, 5), "u2"), ("a", "h", _ts(0, 10, 30), "u3")]
    df = spark.createDataFrame(rows, "ip string, host string, event_time timestamp, url string")
    out = sorted((r.session_start, r.event_count) for r in session_rows(df, ["ip", "host"], "event_time", 300).collect())
    assert out == [(_ts(0, 0), 2), (_ts(0, 10, 30), 1)]


def test_sessions_cross_bucket_boundaries(spark):
    # A made-up crawler hitting every 4 minutes for 5 hours is one session spanning many hourly buckets;
    # a 6-minute pause then opens a second one.  Small buckets force many bucket boundaries.
    base = dt.datetime(2023, 1, 1, 0, 0)
    times = [base + dt.timedelta(minutes=4 * i) for i in range(75)]
    times += [times[-1] + dt.timedelta(minutes=6), times[-1] + dt.timedelta(minutes=9)]
    df = spark.createDataFrame([("ip", "h", t, f"/p{i}") for i, t in enumerate(times)],
                               "ip string, host string, event_time timestamp, url string")
    for bucket in (300, 600, 3600, 86400):
        out = sorted((r.session_start, r.event_count) for r in
                     session_rows(df, ["ip", "host"], "event_time", 300, bucket_seconds=bucket).collect())
        assert out == [(times[0], 75), (times[75], 2)], bucket


def test_sessions_clustered_read_prunes_hosts(spark, small):
    df = s.sessions_clustered_by_host(spark, small)
    one = df.where(F.col("host") == "www.learnhub.example")
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert files and all("host=www.learnhub.example" in f for f in files)


def test_null_keys_form_their_own_sessions(spark):
    rows = [(None, "h", _ts(0, 0), "u1"), (None, "h", _ts(0, 3), "u2"), ("a", "h", _ts(0, 1), "u3")]
    df = spark.createDataFrame(rows, "ip string, host string, event_time timestamp, url string")
    out = sorted((r.ip or "", r.event_count) for r in session_rows(df, ["ip", "host"], "event_time", 300).collect())
    assert out == [("", 2), ("a", 1)]


def test_database_export_writes_host_ordered_sessions(spark, small, monkeypatch):
    captured = {}

    def fake_export(df, url, table, properties=None, mode="append", partitions=None):
        captured.update(df=df, url=url, table=table, mode=mode)

    monkeypatch.setattr(s, "export_jdbc", fake_export)
    s.sessions_database_export(spark, small, "jdbc:example://sessions", "sessionized_events", connections=4)
    df = captured["df"]
    assert captured["table"] == "sessionized_events" and captured["mode"] == "append"
    assert df.rdd.getNumPartitions() <= 4
    per_part = df.rdd.mapPartitions(lambda rows: [[r.host for r in rows]]).collect()
    assert all(p == sorted(p) for p in per_part)
    non_empty = [p for p in per_part if p]
    assert all(a[-1] <= b[0] for a, b in zip(non_empty, non_empty[1:]))
    assert df.count() == s.sessions(spark, small).count()
