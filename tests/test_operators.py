import datetime as dt

from pyspark.sql import Window, functions as F

from tablecraft.functions.bits import bit_string, datelist_bitmap
from tablecraft.functions.tiers import classify_tiers
from tablecraft.operators.cumulate import monthly_slots_step
from tablecraft.operators.dimension import scd2_backfill
from tablecraft.operators.skew import heaviest_keys, salted_join
from tablecraft.operators.windows import bucketed_positions


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_salted_join_equals_plain_join(spark):
    # Made-up facts: key 1 is hot, key None never matches, key 9 has no dimension row.
    facts = spark.createDataFrame([(1, i) for i in range(500)] + [(2, 1), (2, 1), (None, 3), (9, 4)],
                                  "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, name string")
    hot = heaviest_keys(facts.groupBy("k").agg(F.count(F.lit(1)).alias("n")), ["k"], "n", 2, rows_per_salt=7)
    for how in ("inner", "left"):
        _same(salted_join(facts, dim, ["k"], how, hot).select("k", "v", "name"),
              facts.join(dim, "k", how).select("k", "v", "name"))


def test_bucketed_positions_equal_whole_key_window(spark):
    rows = [(k, dt.date(2020, 1, 1) + dt.timedelta(days=d), g, (d * 7 + k) % 3 == 0)
            for k in (1, 2) for d in range(0, 400, 3) for g in (d * 10, d * 10 + 1)]
    df = spark.createDataFrame(rows, "k long, d date, g long, won boolean").withColumn("won", F.col("won").cast("int"))
    got = bucketed_positions(df.withColumn("m", F.trunc("d", "month")), ["k"], "m", ["d", "g"], running=["won"])
    w = Window.partitionBy("k").orderBy("d", "g")
    want = df.select("k", "g", F.row_number().over(w).alias("pos"),
                     F.sum("won").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_won"))
    _same(got.select("k", "g", "pos", F.col("cum_won").cast("long")), want.select("k", "g", "pos", F.col("cum_won").cast("long")))


def test_bitmap_examples(spark):
    as_of = dt.date(2023, 3, 31)
    df = spark.createDataFrame([([as_of, dt.date(2023, 3, 29), dt.date(2023, 2, 1)],)], "d array<date>")
    row = df.select(datelist_bitmap(F.col("d"), F.lit(as_of)).alias("x"),
                    datelist_bitmap(F.col("d"), F.lit(as_of), top_bit=32).alias("y")).first()
    assert row.x == 2684354560 and row.y == 5368709120
    bits = df.select(bit_string(datelist_bitmap(F.col("d"), F.lit(as_of))).alias("b")).first().b
    assert bits == "101" + "0" * 29


def test_quality_tiers(spark):
    df = spark.createDataFrame([(8.25,), (8.0,), (7.0,), (6.0,), (None,)], "r double")
    assert [r.c for r in df.select(classify_tiers(F.col("r")).alias("c")).collect()] == [
        "star", "good", "average", "bad", "bad"]


def test_scd_runs_and_nulls(spark):
    rows = [("a", 2018, "A"), ("a", 2019, "A"), ("a", 2020, "B"), ("a", 2021, "A"),
            ("b", 2019, "A"), ("b", 2020, None), ("b", 2021, None)]
    df = spark.createDataFrame(rows, "id string, y int, v string")
    got = {(r.id, r.v, r.start_date, r.end_date) for r in scd2_backfill(df, ["id"], "y", ["v"], 2021).collect()}
    assert got == {("a", "A", 2018, 2019), ("a", "B", 2020, 2020), ("a", "A", 2021, 2021),
                   ("b", "A", 2019, 2019), ("b", None, 2020, 2021)}


def test_monthly_slot_for_new_key(spark):
    prev = spark.createDataFrame([], "month date, host string, hit_array array<int>")
    day = spark.createDataFrame([("h", 5)], "host string, hit long")
    out = monthly_slots_step(prev, day, ["host"], dt.date(2024, 2, 3), ["hit"]).first()
    assert len(out.hit_array) == 29 and out.hit_array[2] == 5 and sum(out.hit_array) == 5


def test_transition_and_streak_examples(spark, tmp_path):
    # Made-up player seasons T, T, F, F, T and box scores 11, NULL, 12, 10, 15.
    from tablecraft.plans import basketball as b
    from tablecraft.sources.schemas import GAME_DETAILS, GAMES, PLAYER_SEASONS
    seasons = [("p", 25, "6-6", 200, None, "USA", "2015", "1", "1", 10, 1.0, 1.0, 1.0, s) for s in (2018, 2019, 2022)]
    spark.createDataFrame(seasons, PLAYER_SEASONS).write.parquet(str(tmp_path / "player_seasons.parquet"))
    states = [r.state for r in b.player_state_transitions(spark, str(tmp_path)).orderBy("season").collect()]
    assert states == ["New", "Continued Playing", "Retired", "Stayed Retired", "Returned from Retirement"]
    games = [(g, dt.date(2020, 1, g), 2020, 1, 2, "Final", 100, 90, 1) for g in range(1, 6)]
    spark.createDataFrame(games, GAMES).write.parquet(str(tmp_path / "games.parquet"))
    pts = [11.0, None, 12.0, 10.0, 15.0]
    details = [(g, 1, "T", "C", 7, "p", None, None, None, None, *([None] * 14), p, None) for g, p in zip(range(1, 6), pts)]
    spark.createDataFrame(details, GAME_DETAILS).write.parquet(str(tmp_path / "game_details.parquet"))
    runs = sorted(r.streak_length for r in b.longest_scoring_streaks(spark, str(tmp_path)).collect())
    assert runs == [1, 2]


def test_rows_without_a_device_spread_over_a_shuffle_join(spark):
    from tablecraft.plans.web_common import with_device_attrs

    rows = spark.range(1000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN id % 10 END AS device_id")
    names = spark.createDataFrame([(0, "a"), (2, None), (None, "no device")], "device_id long, kind string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = with_device_attrs(rows, names.hint("merge"), ["kind"])
        kinds = {(r.device_id, r.kind): r["count"] for r in joined.groupBy("device_id", "kind").count().collect()}
        tasks = joined.where("device_id IS NULL").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert kinds == {(0, "a"): 100, (None, "unknown"): 500, **{(d, "unknown"): 100 for d in (2, 4, 6, 8)}}
    assert tasks > 1
