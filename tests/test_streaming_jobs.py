import datetime as dt
import json

import pandas as pd

T0 = dt.datetime(2023, 1, 1, 12, 0, 0)


def _event(user, minute, received_minute, url="https://h/a", host="h", second=0):
    # Made-up click event for the test.
    t = T0 + dt.timedelta(minutes=minute, seconds=second)
    return (user, 1, "1.1.1.1", host, url, None, "ua", t, T0 + dt.timedelta(minutes=received_minute, seconds=second), "{}")


def test_equal_highest_windows_are_all_peaks(spark):
    from tablecraft.streaming.serving import with_peaks

    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 1, 1)], "host string, w int, hits long")
    assert {(r.host, r.w) for r in with_peaks(rows).collect() if r.is_peak} == {("a", 1), ("a", 2), ("b", 1)}
