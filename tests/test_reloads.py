"""Payload validation, reloads that shrink, and samples over all dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.web import parse_payload, payload_is_object
from tablecraft.operators.cumulate import monthly_slots_step
from tablecraft.plans import ingest
from tablecraft.sources.sinks import overwrite_partitions, replace_partition


@pytest.mark.parametrize(("payload", "valid"), [
    ('{"country":"NG"}', True), ('{"country":null,"amount":"1.50"}', True), ("{}", True),
    ('{"country":"NG"} trailing', False), ("{'country':'NG'}", False), ('{"country":"NG"}{"x"', False),
    ('{"amount":NaN}', False), ('{"country":"NG"},{"country":"NG"}', False), ("[]", False), ("", False), (None, False),
    ('{"country":"NG"}] junk', False), ('{"country":"NG"}][{"a":1}', False), ('{"country":"NG"}]', False)])
def test_only_one_whole_json_object_is_valid(spark, payload, valid):
    row = spark.createDataFrame([(payload,)], "payload string").select(payload_is_object(parse_payload()))
    assert row.first()[0] is valid


def test_reload_without_rows_empties_its_partition_alone(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2023, 1, 1)), (2, dt.date(2023, 1, 2))], "id int, event_date date")
    path = str(tmp_path / "events")
    overwrite_partitions(rows, path, ["event_date"])
    replace_partition(rows.limit(0), path, "event_date", dt.date(2023, 1, 2))
    assert [r.id for r in spark.read.parquet(path).collect()] == [1]


def test_day_load_keeps_its_rejected_rows(spark, tiny, tmp_path):
    paths = str(tmp_path / "events"), str(tmp_path / "rejected")
    ingest.load_events(spark, tiny, *paths)
    bad = spark.read.parquet(paths[1]).where("event_date IS NOT NULL")
    day, count = bad.groupBy("event_date").count().orderBy(F.desc("count")).first()
    ingest.load_events(spark, tiny, str(tmp_path / "day"), str(tmp_path / "day_rejected"), day)
    assert spark.read.parquet(str(tmp_path / "day_rejected")).count() == count


def test_sample_estimate_has_every_date_with_events(spark, tiny):
    dates = spark.read.parquet(f"{tiny}/web_events.parquet").select(F.to_date("event_time")).dropna().distinct().count()
    assert ingest.event_sample_estimate(spark, tiny).count() == dates


def test_corrected_day_sets_a_slot_back_to_zero(spark):
    before = spark.createDataFrame([(dt.date(2023, 2, 1), "h", [4, 7] + [0] * 26)], "month date, host string, hits_array array<int>")
    none = spark.createDataFrame([], "host string, hits int")
    after = monthly_slots_step(before, none, ["host"], dt.date(2023, 2, 2), ["hits"]).first()
    assert after.hits_array == [4, 0] + [0] * 26
