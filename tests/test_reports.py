"""Traffic and match reports against SQL and hand-made rows."""

import datetime as dt

import pytest

from tablecraft.operators.quantiles import median_of_counts
from tablecraft.operators.windows import best_stretches
from tablecraft.plans import basketball, match_reports, traffic_reports
from tests.oracle import assert_matches_sql

CASES = [
    (traffic_reports.traffic_change_drivers, traffic_reports.TRAFFIC_CHANGE_DRIVERS_SQL),
    (traffic_reports.host_hits_anomaly_bands, traffic_reports.HOST_HITS_ANOMALY_BANDS_SQL),
    (traffic_reports.engagement_monthly_report, traffic_reports.ENGAGEMENT_MONTHLY_REPORT_SQL),
    (match_reports.match_dashboard_mart, match_reports.MATCH_DASHBOARD_MART_SQL),
    (match_reports.match_medal_leaderboard, match_reports.MATCH_MEDAL_LEADERBOARD_SQL),
    (basketball.best_90_game_scoring_stretch, basketball.BEST_90_GAME_SCORING_STRETCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_edge_of_the_band_is_normal(spark):
    def rows(host, hits):
        return [(host, dt.date(2023, 1, 1) + dt.timedelta(days=i), n) for i, n in enumerate(hits)]

    # Made-up hosts: a flat week, and weeks whose eighth day lies exactly on, above and below the edge.
    week = [1, 1, 1, 4, 7, 7, 7]  # mean 4, standard deviation 3
    table = rows("flat", [4] * 8 + [5]) + rows("on", [*week, 10]) + rows("over", [*week, 11]) + rows("under", [8, 8, 8, 11, 14, 14, 14, 4])
    out = traffic_reports.anomaly_bands(spark.createDataFrame(table, "host string, date date, hits long")).collect()
    last = {(r.host, r.date.day): (r.mean_prev_7, r.stddev_prev_7, r.status) for r in out if r.date.day > 7}
    assert last == {("flat", 8): (4.0, 0.0, "normal"), ("flat", 9): (4.0, 0.0, "above"), ("on", 8): (4.0, 3.0, "normal"),
                    ("over", 8): (4.0, 3.0, "above"), ("under", 8): (11.0, 3.0, "below")}
    assert {(r.mean_prev_7, r.status) for r in out if r.date.day <= 7} == {(None, None)}


def test_change_adds_up_in_every_dimension(spark):
    a, b = dt.date(2023, 1, 2), dt.date(2023, 1, 9)
    # Made-up counts: host x falls by 4 and y rises by 1, all on one device.
    counts = spark.createDataFrame([(a, "x", "d", 5), (b, "x", "d", 1), (b, "y", "d", 1)], "week_start date, host string, device string, n long")
    out = {(r.dimension, r.value): (r.hits, r.hits_before, r.change, r.share_of_change, r.driver_rank)
           for r in traffic_reports.change_drivers(counts, ("host", "device")).collect() if r.week_start == b}
    assert out == {("host", "x"): (1, 5, -4, 4 / 3, 1), ("host", "y"): (1, 0, 1, -1 / 3, 2), ("device", "d"): (2, 5, -3, 1.0, 1)}


def test_facts_of_different_grain_repeat_nothing(spark):
    noon = dt.datetime(2016, 1, 1, 12)
    # Made-up matches: two players and two awards in the first, nobody in the second, no date in the third.
    matches = spark.createDataFrame([("a", noon, "p", None), ("b", noon, None, "m"), ("c", None, "p", "m")],
                                    "match_id string, completion_date timestamp, playlist_id string, mapid string")
    details = spark.createDataFrame([("a", "X", 3, None), ("a", "Y", 4, 2), ("c", "Z", 9, 9)],
                                    "match_id string, player_gamertag string, player_total_kills int, player_total_deaths int")
    awards = spark.createDataFrame([("a", 5), ("a", 6), ("c", 7)], "match_id string, count int")
    maps = spark.createDataFrame([("m", "Map")], "mapid string, name string")
    rows = match_reports.dashboard_mart(matches, details, awards, maps).collect()
    assert {(r.level, r.playlist_id, r.mapid, r.map_name): (r.matches, r.players, r.kills, r.deaths, r.medals) for r in rows} == {
        ("date", None, None, None): (2, 2, 7, 2, 11), ("date_playlist", "p", None, None): (1, 2, 7, 2, 11),
        ("date_playlist", None, None, None): (1, 0, 0, 0, 0), ("date_map", None, None, None): (1, 2, 7, 2, 11),
        ("date_map", None, "m", "Map"): (1, 0, 0, 0, 0)}


def test_median_of_even_and_odd_groups(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 4), ("b", 5), ("b", 5), ("b", 9), ("c", 2), ("c", 2), ("c", 4), ("c", 9)], "g string, n long")
    assert {r.g: r.m for r in median_of_counts(rows, ["g"], "n", "m").collect()} == {"a": 2.5, "b": 5.0, "c": 3.0}


def test_stretches_of_any_flag(spark):
    flags = {1: [1, 0, 1, 1, 0], 2: [1]}
    rows = spark.createDataFrame([(k, i // 2, i, bool(f)) for k, fs in flags.items() for i, f in enumerate(fs)],
                                 "k int, bucket int, at int, hit boolean")
    out = {r.k: (r.games_played, r.max_flagged, r.stretches_at_max) for r in best_stretches(rows, "k", "bucket", ["at"], "hit", 3).collect()}
    assert out == {1: (5, 2, 3), 2: (1, None, 0)}
