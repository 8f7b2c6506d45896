import pytest

from tablecraft.plans import basketball as b
from tests.oracle import assert_matches_sql

CASES = [
    (b.player_state_transitions, b.PLAYER_STATE_TRANSITIONS_SQL),
    (b.player_transition_summary, b.PLAYER_TRANSITION_SUMMARY_SQL),
    (b.player_team_scd_types, b.PLAYER_TEAM_SCD_TYPES_SQL),
    (b.player_career_flags, b.PLAYER_CAREER_FLAGS_SQL),
    (b.game_details_dedup, b.GAME_DETAILS_DEDUP_SQL),
    (b.player_graph_vertices, b.PLAYER_GRAPH_VERTICES_SQL),
    (b.player_graph_edges, b.PLAYER_GRAPH_EDGES_SQL),
    (b.game_details_grouping_sets, b.GAME_DETAILS_GROUPING_SETS_SQL),
    (b.top_player_team_points, b.TOP_PLAYER_TEAM_POINTS_SQL),
    (b.top_player_season_points, b.TOP_PLAYER_SEASON_POINTS_SQL),
    (b.top_team_points, b.TOP_TEAM_POINTS_SQL),
    (b.top_team_wins, b.TOP_TEAM_WINS_SQL),
    (b.best_90_game_win_stretch, b.BEST_90_GAME_WIN_STRETCH_SQL),
    (b.longest_scoring_streaks, b.LONGEST_SCORING_STREAKS_SQL),
    (b.player_season_scoring_rank, b.PLAYER_SEASON_SCORING_RANK_SQL),
    (b.player_career_points_running, b.PLAYER_CAREER_POINTS_RUNNING_SQL),
    (b.player_rest_days, b.PLAYER_REST_DAYS_SQL),
    (b.game_points_rollup, b.GAME_POINTS_ROLLUP_SQL),
    (b.player_stat_correlation, b.PLAYER_STAT_CORRELATION_SQL),
    (b.games_box_score_counts, b.GAMES_BOX_SCORE_COUNTS_SQL),
    (b.team_points_year_over_year, b.TEAM_POINTS_YEAR_OVER_YEAR_SQL),
    (b.player_activity_history_scd, b.PLAYER_ACTIVITY_HISTORY_SCD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_best_stretch_on_long_schedules(spark, data_root):
    # The small tables hold too few games per team for a 90-game stretch.
    import os
    tables = os.path.join(data_root, "sf0.1")
    out = b.best_90_game_win_stretch(spark, tables)
    assert out.count() > 0
    assert_matches_sql(out, tables, b.BEST_90_GAME_WIN_STRETCH_SQL)


def test_best_stretch_small_window(spark):
    # Made-up schedule for one home team: flags 1, 1, 0, 1, 1 with n = 3 give best 2, reached 3 times.
    import datetime as dt
    rows = [(i, dt.date(2020, 1, i), 2020, 1, 2, "Final", 100, 90, w) for i, w in enumerate([1, 1, 0, 1, 1], 1)]
    rows.append((9, dt.date(2020, 2, 1), 2020, 3, 4, "Final", 1, 2, 0))
    import tempfile
    d = tempfile.mkdtemp(prefix="games-")
    from tablecraft.sources.schemas import GAMES
    spark.createDataFrame(rows, GAMES).write.parquet(f"{d}/games.parquet")
    got = {r.team_id: (r.max_wins, r.stretches_at_max, r.games_played)
           for r in b.best_90_game_win_stretch(spark, d, n=3).collect()}
    assert got[1] == (2, 3, 5)
    assert got[2] == (1, 3, 5)  # the visitor won the third game only, inside all three stretches
    assert 3 not in got and 4 not in got
