"""Experiment readout with hand-made users."""

import datetime as dt
import math

from tablecraft.plans import experiments
from tests.oracle import assert_matches_sql


def test_matches_sql(spark, small):
    assert_matches_sql(experiments.experiment_daily_readout(spark, small), small, experiments.EXPERIMENT_DAILY_READOUT_SQL)


def test_z_score_waits_for_both_arms_and_a_spread(spark):
    def day(n):
        return dt.date(2023, 1, n)

    # Made-up users: one control user from day 1, treatment from day 2, idle day 3, conversions on days 2 and 4.
    users = [("control", day(1), None, day(1)), ("treatment", day(2), day(2), day(2)), ("treatment", day(2), day(4), day(4)),
             ("control", day(4), None, day(4))]
    rows = experiments.daily_readout(spark.createDataFrame(
        users, "arm string, exposed date, converted date, last_seen date")).orderBy("date", "arm").collect()
    assert [(r.date.day, r.arm[0], r.new_users, r.users_exposed, r.users_converted) for r in rows] == [
        (1, "c", 1, 1, 0), (1, "t", 0, 0, 0), (2, "c", 0, 1, 0), (2, "t", 2, 2, 1), (3, "c", 0, 1, 0), (3, "t", 0, 2, 1),
        (4, "c", 1, 2, 0), (4, "t", 0, 2, 2)]
    assert [r.z_score and round(r.z_score, 6) for r in rows] == [
        None, None, None, round(0.5 / math.sqrt(2 / 9 * 1.5), 6), None, round(0.5 / math.sqrt(2 / 9 * 1.5), 6),
        None, 2.0]
    assert rows[1].conversion_rate is None
