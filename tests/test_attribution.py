"""Anonymous events meet the sign-in nearest in time on their device."""

import datetime as dt
import random

from tablecraft.operators.dedup import distinct_rows
from tablecraft.operators.nearest import nearest_in_time
from tablecraft.plans import attribution
from tablecraft.sources.schemas import WEB_EVENTS
from tests.oracle import assert_matches_sql


def _at(seconds):
    return dt.datetime(2023, 1, 1) + dt.timedelta(seconds=seconds)


def _event(user, device, seconds, url="u", late=0):
    return (user, device, "1.1.1.1", "H", url, None, None, seconds if seconds is None else _at(seconds),
            _at((seconds or 0) + late), "{}")


def test_matches_sql(spark, small):
    assert_matches_sql(attribution.anonymous_event_attribution(spark, small), small,
                       attribution.ANONYMOUS_EVENT_ATTRIBUTION_SQL)


def test_earlier_sign_in_wins_then_the_first_later_one(spark):
    # Made-up visits on device 1 (users 5, 9 and 3), device 2 (nobody signs in) and no device.
    rows = [_event(9, 1, 1000), _event(5, 1, 1000), _event(3, 1, 90_000),
            _event(None, 1, 10, "before"), _event(None, 1, 1000, "same moment"), _event(None, 1, 89_999, "days later"),
            _event(None, 1, 90_001, "after"), _event(None, 1, 90_001, "after", late=7), _event(None, 2, 5, "nobody"),
            _event(None, None, 5, "no device"), _event(None, 1, None, "no time")]
    out = attribution.attribute_anonymous(spark.createDataFrame(rows, WEB_EVENTS))
    assert {r.url: (r.user_id, r.resolution) for r in out.collect()} == {
        "before": (5, "later"), "same moment": (5, "earlier"), "days later": (5, "earlier"), "after": (3, "earlier"),
        "nobody": (None, "none"), "no device": (None, "none")}
    assert out.count() == 6
    day = {r.date: (r.anonymous_events, r.unattributed_share) for r in attribution.unattributed_by_day(out).collect()}
    assert day == {dt.date(2023, 1, 1): (4, 0.5), dt.date(2023, 1, 2): (2, 0.0)}


def test_bucket_edges_change_nothing(spark):
    chance = random.Random(4)
    rows = spark.createDataFrame([(i, chance.randrange(3), _at(chance.randrange(200))) for i in range(300)],
                                 "id int, k int, t timestamp")
    marks = spark.createDataFrame([(chance.randrange(2), _at(chance.randrange(200)), i) for i in range(12)],
                                  "k int, t timestamp, v int")
    fine, coarse = [nearest_in_time(rows, marks, "k", "t", "v", b) for b in (7, 100_000)]
    assert fine.exceptAll(coarse).isEmpty() and fine.count() == 300


def test_distinct_rows_tells_nulls_from_their_neighbours(spark):
    rows = spark.createDataFrame([("k", None, "a", 1), ("k", "a", None, 1), ("k", "a", None, 2), ("j", "a", None, 2)],
                                 "k string, x string, y string, seen int")
    assert sorted(r.k for r in distinct_rows(rows, ["k"], ["seen"]).collect()) == ["j", "k", "k"]
