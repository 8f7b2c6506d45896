import pytest

from tablecraft.plans import quality_checks as q
from tests.oracle import assert_matches_sql

NAMES = ["primary_key_audit", "event_null_rate_check", "event_freshness_check", "event_day_completeness_check",
         "event_near_duplicate_check", "event_volume_drop_check", "event_row_count_change_check",
         "device_orphan_check", "new_url_path_check", "outlier_user_check", "user_count_additivity_check",
         "automated_traffic_flags", "stale_value_check", "checkout_completion_ratio_check"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, small, name):
    assert_matches_sql(getattr(q, name)(spark, small), small, getattr(q, name.upper() + "_SQL"))


def test_checks_fail_on_bad_input(spark, tmp_path):
    # Made-up events: one day only, no ip on one row, and a truncated payload.
    import datetime as dt
    from tablecraft.sources.schemas import WEB_EVENTS
    t = dt.datetime(2023, 3, 1, 12)
    rows = [(1, 1, None, "h", "https://h/", None, "ua", t, t, '{"country":"NG","content_type":"x"}'),
            (1, 1, "1.1.1.1", "h", "https://h/a", None, "ua", t, t, '{"country":"NG"')]
    spark.createDataFrame(rows, WEB_EVENTS).write.parquet(str(tmp_path / "web_events.parquet"))
    nulls = {r.check_name: r.passed for r in q.event_null_rate_check(spark, str(tmp_path)).collect()}
    assert nulls["ip"] is False and nulls["country"] is False and nulls["event_time"] is True
    fresh = q.event_freshness_check(spark, str(tmp_path)).collect()[0]
    assert fresh.passed is False and fresh.age_hours == 31 * 24 - 12
    days = q.event_day_completeness_check(spark, str(tmp_path)).collect()
    assert len(days) == 90 and not any(r.passed for r in days)
