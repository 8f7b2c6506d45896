from pyspark.sql import functions as F

from tablecraft.plans import actors
from tablecraft.sources import read_table
from tests.oracle import assert_matches_sql


def test_snapshot_matches_oracle(spark, small):
    assert_matches_sql(actors.actors_cumulative_snapshot(spark, small), small, actors.ACTOR_SNAPSHOT_SQL)


def test_step_equals_backfill(spark, small):
    creds = actors.credits(read_table(spark, small, "actor_films"))
    full = actors.cumulate_backfill(creds, 2021)
    for year in (1995, 2010, 2021):
        prev = full.where(F.col("current_year") == year - 1)
        stepped = actors.cumulate_step(prev, creds, year)
        want = full.where(F.col("current_year") == year)
        assert stepped.exceptAll(want).count() == 0
        assert want.exceptAll(stepped).count() == 0


def test_history_backfill_and_incremental(spark, small):
    back = actors.actors_history_scd_backfill(spark, small)
    assert_matches_sql(back, small, actors.ACTOR_HISTORY_SQL)
    inc = actors.actors_history_scd_incremental(spark, small)
    assert inc.exceptAll(back).count() == 0 and back.exceptAll(inc).count() == 0


def test_explode_and_point_in_time(spark, small):
    assert_matches_sql(actors.actor_films_from_snapshot(spark, small), small, actors.ACTOR_CREDITS_SQL)
    assert_matches_sql(actors.film_credits_with_class_at_year(spark, small), small,
                       actors.FILM_CREDIT_CLASS_SQL)
