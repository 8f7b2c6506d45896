"""Career snapshots, states and survival."""

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import careers
from tablecraft.runtime import new_run_dir
from tablecraft.sources import read_table
from tablecraft.sources.sinks import overwrite_partitions
from tests.oracle import assert_matches_sql

CASES = [(careers.player_scoring_class_snapshot, careers.PLAYER_SCORING_CLASS_SNAPSHOT_SQL),
         (careers.player_transition_state_totals, careers.PLAYER_TRANSITION_STATE_TOTALS_SQL),
         (careers.player_career_survival, careers.PLAYER_CAREER_SURVIVAL_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_survival_with_open_careers(spark):
    # Made-up careers: lengths 1 (ended), 1 (open), 3 (ended), and one of length 2 without a group.
    rows = [("1", 1, True), ("1", 1, False), ("1", 3, True), (None, 2, True)]
    out = careers.survival_curve(spark.createDataFrame(rows, "g string, years int, ended boolean"), "g").collect()
    assert sorted(((r.g or "", r.year_no, r.players_at_risk, r.careers_ended, round(r.survival, 6)) for r in out)) == [
        ("", 1, 4, 1, 0.75), ("", 2, 2, 1, 0.375), ("", 3, 1, 1, 0.0),
        ("1", 1, 3, 1, 0.666667), ("1", 2, 1, 0, 0.666667), ("1", 3, 1, 1, 0.0)]


def test_season_job_equals_full_build_and_replaces_its_season_alone(spark, small):
    seasons = read_table(spark, small, "player_seasons")
    path = new_run_dir(spark, "players_test") + "/t"
    overwrite_partitions(careers.player_snapshots(seasons, 2009), path, ["current_season"])
    files = set(spark.read.parquet(path).inputFiles())
    for season in (2010, 2011, 2011):
        careers.run_player_season(spark, path, seasons, season)
    got = spark.read.parquet(path).select(*careers.SNAPSHOT_COLUMNS)
    want = careers.player_snapshots(seasons, 2011)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert files <= set(spark.read.parquet(path).where(F.col("current_season") < 2010).inputFiles())
