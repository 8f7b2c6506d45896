import pytest

from tablecraft.plans import matches as m
from tests.oracle import assert_matches_sql

CASES = [
    (m.match_sources_load, m.MATCH_SOURCES_LOAD_SQL),
    (m.match_star_join, m.MATCH_STAR_JOIN_SQL),
    (m.kills_per_game_leaders, m.KILLS_PER_GAME_LEADERS_SQL),
    (m.most_played_playlist, m.MOST_PLAYED_PLAYLIST_SQL),
    (m.most_played_map, m.MOST_PLAYED_MAP_SQL),
    (m.top_map_for_killing_spree, m.TOP_MAP_FOR_KILLING_SPREE_SQL),
    (m.match_sorted_layout_write, m.MATCH_SORTED_LAYOUT_WRITE_SQL),
    (m.bucketed_match_join, m.BUCKETED_MATCH_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_layouts_hold_equal_rows_and_report_sizes(spark, small):
    paths = m.write_layouts(spark, small)
    frames = [spark.read.parquet(p) for p in paths.values()]
    for f in frames[1:]:
        assert f.exceptAll(frames[0]).count() == 0 and frames[0].exceptAll(f).count() == 0
    report = {r.layout: r for r in m.layout_size_report(spark, paths).collect()}
    assert set(report) == set(m.LAYOUTS)
    assert all(r.bytes > 0 and r.rows == frames[0].count() for r in report.values())


def test_star_join_broadcasts_lookups(spark, small):
    import contextlib, io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        m.match_star_join(spark, small).explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan


def test_bucketed_join_has_no_exchange(spark, small, tmp_path):
    import contextlib
    import io

    from tablecraft.sources import read_table
    from tablecraft.sources.sinks import write_bucketed

    names = {}
    frames = {
        "match_details": m.match_details(spark, small).select("match_id", "player_gamertag", "player_total_kills"),
        "matches": read_table(spark, small, "matches").select("match_id", "mapid"),
        "medals_matches_players": read_table(spark, small, "medals_matches_players").select(
            "match_id", "player_gamertag", "medal_id"),
    }
    for name, df in frames.items():
        names[name] = f"test_bucketed_{name}"
        write_bucketed(df, names[name], str(tmp_path / name), m.BUCKETS, "match_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with m._partial_key_copartitioning(spark):
            buf = io.StringIO()
            with contextlib.redirect_stdout(buf):
                m.bucketed_join_plan(spark, names).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = buf.getvalue()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
