import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import web_analytics as a
from tests.oracle import assert_matches_sql

NAMES = ["user_growth_accounting", "user_retention_cohorts", "signup_funnel", "host_traffic_period_change",
         "browser_share_shift", "daily_monthly_active_users", "traffic_dashboard_mart", "event_traffic_cube",
         "page_link_reachability", "shared_ip_user_pairs", "unified_activity_log"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, small, name):
    assert_matches_sql(getattr(a, name)(spark, small), small, getattr(a, name.upper() + "_SQL"))


def test_growth_step_equals_backfill(spark, small):
    from tablecraft.operators.cumulate import active_days
    from tablecraft.plans.web_common import signed_in_rows
    days = active_days(signed_in_rows(spark, small), ["user_id"])
    for day in (dt.date(2023, 1, 2), dt.date(2023, 2, 20)):
        prev = a.growth_backfill(days, day - dt.timedelta(days=1)).where(F.col("date") == F.lit(day - dt.timedelta(days=1)))
        stepped = a.growth_step(prev, days.where(F.col("date") == F.lit(day)), day)
        want = a.growth_backfill(days, day).where(F.col("date") == F.lit(day))
        assert stepped.exceptAll(want).count() == 0 and want.exceptAll(stepped).count() == 0
