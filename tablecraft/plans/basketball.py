"""Basketball jobs over box scores (``game_details``), schedules (``games``) and player seasons.

Box scores repeat some rows; a player counts once per game.  Jobs that need a game's season
or date join the schedule and drop box rows whose game is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.functions.numbers import exact_mean, safe_ratio
from tablecraft.functions.tiers import step_band
from tablecraft.operators.dedup import dedup_by_key
from tablecraft.operators.dimension import period_spine, scd2_backfill, type013_attributes
from tablecraft.operators.reports import ranked_top
from tablecraft.operators.windows import best_stretches
from tablecraft.runtime import new_run_dir
from tablecraft.sources import read_table
from tablecraft.sources.sinks import write_parquet

LAST_SEASON = 2022
GAME_COLUMNS = ("game_id", "season", "game_date_est", "home_team_id", "visitor_team_id",
                "home_team_wins")

# Player-season states from (active last season, active this season).
STATE_NEW = "New"
STATE_CONTINUED = "Continued Playing"
STATE_RETIRED = "Retired"
STATE_STAYED_RETIRED = "Stayed Retired"
STATE_RETURNED = "Returned from Retirement"
STATE_UNKNOWN = "Unknown"


def box_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-score rows with a player counted once per game."""
    return dedup_by_key(read_table(spark, tables_dir, "game_details"), ["game_id", "player_id"])


def box_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-score rows joined to their scheduled game (season, date, home and visitor teams)."""
    games = read_table(spark, tables_dir, "games").select(*GAME_COLUMNS)
    return box_scores(spark, tables_dir).join(games, "game_id", "inner")


def won_game(team: Column) -> Column:
    """True when ``team`` won the row's game; NULL when the game has no result."""
    home = F.col("home_team_wins")
    return (F.when(home.isNull(), F.lit(None))
             .otherwise(((team == F.col("home_team_id")) & (home == 1))
                        | ((team == F.col("visitor_team_id")) & (home == 0))))


def team_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (team, game) from the schedule: each game is played by its home and visitor team."""
    games = read_table(spark, tables_dir, "games")
    side = F.explode(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("pts_home").alias("points"),
                 (F.col("home_team_wins") == 1).alias("won")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.col("pts_away").alias("points"),
                 (F.col("home_team_wins") == 0).alias("won"))))
    return games.select("game_id", "season", "game_date_est", "home_team_wins", "pts_home",
                        "pts_away", side.alias("s")).select("*", "s.*").drop("s")


# ---------------------------------------------------------------- player seasons

def player_state_transitions(spark: SparkSession, tables_dir: str, last_season: int = LAST_SEASON) -> DataFrame:
    """Label each player's season from first season to ``last_season`` by its activity change.

    A player's seasons are collected into a set bounded by the number of seasons, then the
    season spine is expanded inside the row: no window and no join.
    """
    seasons = (read_table(spark, tables_dir, "player_seasons")
               .where(F.col("season") <= last_season)
               .groupBy("player_name").agg(F.collect_set("season").alias("played")))
    spine = seasons.select("player_name", "played",
                           F.explode(period_spine(F.array_min("played"), F.lit(last_season))).alias("season"))
    active = F.array_contains("played", F.col("season"))
    prev = F.when(F.col("season") > F.array_min("played"),
                  F.array_contains("played", F.col("season") - 1))
    return spine.select("player_name", F.col("season").cast("int"), active.alias("is_active"),
                        transition_state(prev, active).alias("state"))


def transition_state(prev: Column, cur: Column) -> Column:
    return (F.when(prev.isNull() & cur, STATE_NEW)
             .when(prev & cur, STATE_CONTINUED)
             .when(prev & ~cur, STATE_RETIRED)
             .when(~prev & ~cur, STATE_STAYED_RETIRED)
             .when(~prev & cur, STATE_RETURNED)
             .otherwise(STATE_UNKNOWN))


def player_transition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, counts of players by transition state (zero when absent)."""
    t = player_state_transitions(spark, tables_dir)
    def count(state: str) -> Column:
        return F.count_if(F.col("state") == state).cast("long")

    return t.groupBy("season").agg(
        count(STATE_NEW).alias("new_players"),
        count(STATE_CONTINUED).alias("continued_players"),
        count(STATE_RETIRED).alias("retired_players"),
        count(STATE_STAYED_RETIRED).alias("stayed_retired_players"),
        count(STATE_RETURNED).alias("returned_players"))


def player_activity_history_scd(spark: SparkSession, tables_dir: str, last_season: int = LAST_SEASON) -> DataFrame:
    """Type-2 history of each player's activity: one row per run of seasons in or out of the league.

    Built from the dense per-season rows of the transitions job, so a retirement gap shows
    as its own inactive run; the last run of every player ends at ``last_season``.
    """
    seasons = player_state_transitions(spark, tables_dir, last_season)
    hist = scd2_backfill(seasons, ["player_name"], "season", ["is_active"], last_season)
    return hist.select("player_name", "is_active", F.col("start_date").cast("int").alias("start_season"),
                       F.col("end_date").cast("int").alias("end_season"),
                       F.col("current_year").cast("int").alias("current_season"))


# ---------------------------------------------------------------- player dimension

def player_team_scd_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original (type 0), current (type 1) and previous (type 3) team of each player.

    A player's team in a season is the team with most distinct games, the smallest id on a tie.
    """
    rows = box_rows(spark, tables_dir)
    per_team = rows.groupBy("player_id", "season", "team_id").agg(F.countDistinct("game_id").alias("g"))
    season_team = per_team.groupBy("player_id", "season").agg(
        F.max_by("team_id", F.struct(F.col("g"), -F.col("team_id"))).alias("team_id"))
    attrs = type013_attributes(season_team, "player_id", "season", "team_id")
    return attrs.select(
        "player_id", F.col("first_period").cast("int").alias("first_season"),
        F.col("last_period").cast("int").alias("last_season"),
        F.col("first_value").alias("first_team_id"), F.col("current_value").alias("current_team_id"),
        F.col("previous_value").alias("previous_team_id"))


def player_career_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: games played, points, points per game, a 5-point scoring band, ever scored 40."""
    played = box_scores(spark, tables_dir).where(F.col("pts").isNotNull())
    agg = played.groupBy("player_id").agg(
        F.countDistinct("game_id").alias("games_played"),
        F.sum("pts").alias("total_points"),
        F.bool_or(F.col("pts") >= 40).alias("ever_scored_40"))
    ppg = F.col("total_points") / F.col("games_played")
    return agg.select("player_id", "games_played", "total_points", ppg.alias("points_per_game"),
                      "ever_scored_40", step_band(ppg, 5, 30).alias("scoring_band"))


def game_details_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box scores with one row per (game, team, player), written as the clean fact table."""
    clean = dedup_by_key(read_table(spark, tables_dir, "game_details"), ["game_id", "team_id", "player_id"])
    path = new_run_dir(spark, "game_details_dedup") + "/fct_game_details"
    write_parquet(clean, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- graph

def player_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player and team vertices with properties from each vertex's latest box-score row.

    The latest row is the one with the latest game date, then the largest game id; a team has
    one row per player in that game, and among those the largest (abbreviation, city) is
    taken, so the choice does not depend on row order.
    """
    games = read_table(spark, tables_dir, "games").select("game_id", "game_date_est")
    rows = read_table(spark, tables_dir, "game_details").join(games, "game_id")
    latest = F.struct("game_date_est", "game_id")
    players = rows.groupBy("player_id").agg(
        F.max_by(F.struct("player_name"), F.struct(latest, "player_name")).alias("p"))
    teams = rows.groupBy("team_id").agg(
        F.max_by(F.struct("team_abbreviation", "team_city"),
                 F.struct(latest, "team_abbreviation", "team_city")).alias("t"))
    pv = players.select(F.col("player_id").cast("string").alias("identifier"), F.lit("player").alias("type"),
                        F.create_map(F.lit("player_name"), F.col("p.player_name")).alias("properties"))
    tv = teams.select(F.col("team_id").cast("string").alias("identifier"), F.lit("team").alias("type"),
                      F.create_map(F.lit("abbreviation"), F.col("t.team_abbreviation"),
                                   F.lit("city"), F.col("t.team_city")).alias("properties"))
    return pv.unionByName(tv)


def player_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'plays_on' player-team edges and symmetric 'plays_against' player-player edges.

    Opponents pair up within one game, whose roster is bounded, so the game-keyed self-join
    emits at most a roster's worth of pairs per game.
    """
    rows = (box_rows(spark, tables_dir).where(F.col("pts").isNotNull())
            .select("game_id", "season", "team_id", "player_id"))
    on = rows.groupBy("player_id", "team_id").agg(
        F.countDistinct("game_id").alias("n"), F.min("season").alias("lo"), F.max("season").alias("hi"))
    plays_on = on.select(
        F.col("player_id").cast("string").alias("subject_identifier"), F.lit("player").alias("subject_type"),
        F.col("team_id").cast("string").alias("object_identifier"), F.lit("team").alias("object_type"),
        F.lit("plays_on").alias("edge_type"),
        F.create_map(F.lit("num_games"), F.col("n").cast("string"),
                     F.lit("first_season"), F.col("lo").cast("string"),
                     F.lit("last_season"), F.col("hi").cast("string")).alias("properties"))
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, (F.col("a.game_id") == F.col("b.game_id")) & (F.col("a.team_id") != F.col("b.team_id")))
    against = pairs.groupBy(F.col("a.player_id").alias("s"), F.col("b.player_id").alias("o")).agg(
        F.countDistinct("a.game_id").alias("n"))
    plays_against = against.select(
        F.col("s").cast("string").alias("subject_identifier"), F.lit("player").alias("subject_type"),
        F.col("o").cast("string").alias("object_identifier"), F.lit("player").alias("object_type"),
        F.lit("plays_against").alias("edge_type"),
        F.create_map(F.lit("num_games"), F.col("n").cast("string")).alias("properties"))
    return plays_on.unionByName(plays_against)


# ---------------------------------------------------------------- reports

def game_details_grouping_sets(spark: SparkSession, tables_dir: str, from_season: int = 2020) -> DataFrame:
    """Player-team, player-season and team figures in one scan with grouping sets."""
    rows = (box_rows(spark, tables_dir).where(F.col("season") >= from_season)
            .withColumn("won", won_game(F.col("team_id")))
            .withColumn("season_text", F.col("season").cast("string")))
    g = rows.groupingSets(
        [["player_name", "team_abbreviation"], ["player_name", "season_text"], ["team_abbreviation"]],
        "player_name", "team_abbreviation", "season_text",
    ).agg(
        F.grouping_id().alias("gid"),
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_points"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("game_id").alias("distinct_games"),
        exact_mean(F.col("pts"), 2).alias("avg_points"),
        F.max("pts").alias("max_points"),
        F.countDistinct(F.when(F.col("won"), F.col("game_id"))).alias("wins"))
    # grouping_id bits: player_name 4, team_abbreviation 2, season_text 1.
    level = (F.when(F.col("gid") == 1, "Player-Team").when(F.col("gid") == 2, "Player-Season")
              .otherwise("Team"))
    return g.select(
        level.alias("aggregation_level"),
        F.coalesce("player_name", F.lit("ALL PLAYERS")).alias("player_name"),
        F.coalesce("team_abbreviation", F.lit("ALL TEAMS")).alias("team_abbreviation"),
        F.coalesce("season_text", F.lit("ALL SEASONS")).alias("season"),
        "total_points", "row_count", "distinct_games", "avg_points", "max_points", "wins")


def top_player_team_points(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` player-team pairs with most points."""
    agg = box_scores(spark, tables_dir).groupBy("player_name", "team_abbreviation").agg(
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_points"), F.count(F.lit(1)).alias("row_count"))
    return ranked_top(agg, [F.desc("total_points"), F.asc("player_name"), F.asc("team_abbreviation")], k)


def top_player_season_points(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` player seasons with most points."""
    agg = box_rows(spark, tables_dir).groupBy("player_name", "season").agg(
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_points"), F.count(F.lit(1)).alias("row_count"),
        exact_mean(F.col("pts"), 1).alias("avg_points"))
    return ranked_top(agg, [F.desc("total_points"), F.asc("player_name"), F.asc("season")], k)


def top_team_points(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` teams with most points; rows and averages are per player row."""
    agg = box_rows(spark, tables_dir).groupBy("team_abbreviation").agg(
        F.countDistinct("season").alias("seasons_active"),
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_points"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("game_id").alias("distinct_games"),
        exact_mean(F.col("pts"), 1).alias("avg_points_per_row"))
    return ranked_top(agg, [F.desc("total_points"), F.asc("team_abbreviation")], k)


def top_team_wins(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` teams with most games won."""
    tg = team_games(spark, tables_dir).where(F.col("home_team_wins").isNotNull())
    agg = tg.groupBy("team_id").agg(
        F.countDistinct(F.when(F.col("won"), F.col("game_id"))).alias("wins"),
        F.countDistinct("game_id").alias("games_decided"))
    return ranked_top(agg, [F.desc("wins"), F.asc("team_id")], k)


def best_team_stretches(games: DataFrame, flag: str, n: int) -> DataFrame:
    """Per team, the most games with ``flag`` among any ``n`` consecutive rows of ``team_games``."""
    dated = games.withColumn("month", F.trunc("game_date_est", "month"))
    return best_stretches(dated, "team_id", "month", ["game_date_est", "game_id"], flag, n)


def best_90_game_win_stretch(spark: SparkSession, tables_dir: str, n: int = 90) -> DataFrame:
    """Per team, the most wins in any ``n`` consecutive decided games and how often it is reached."""
    decided = team_games(spark, tables_dir).where(F.col("home_team_wins").isNotNull())
    return best_team_stretches(decided, "won", n).where(F.col("max_flagged").isNotNull()).select(
        "team_id", F.col("max_flagged").alias("max_wins"), "stretches_at_max", "games_played")


def best_90_game_scoring_stretch(spark: SparkSession, tables_dir: str, n: int = 90) -> DataFrame:
    """Per team, the most games above its season's scoring average in any ``n`` consecutive games."""
    scored = team_games(spark, tables_dir).where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull())
    season = scored.groupBy("team_id", "season").agg(F.sum("points").alias("_sum"), F.count(F.lit(1)).alias("_games"))
    # Whole numbers: a game exactly at the average is not above it, whatever the rounding.
    flagged = scored.join(season, ["team_id", "season"]).withColumn(
        "above_average", F.col("points") * F.col("_games") > F.col("_sum"))
    return best_team_stretches(flagged, "above_average", n)


def longest_scoring_streaks(spark: SparkSession, tables_dir: str, above: float = 10.0) -> DataFrame:
    """Every maximal run of consecutive played games with more than ``above`` points.

    Rows without points are removed first.  The run id is the difference of two row numbers
    per player, so runs are found with one sort per player and a group-by.
    """
    rows = box_rows(spark, tables_dir).where(F.col("pts").isNotNull())
    w = Window.partitionBy("player_id").orderBy("game_date_est", "game_id")
    numbered = rows.select("player_id", "game_id", "game_date_est", "pts",
                           F.row_number().over(w).alias("rn"))
    hot = numbered.where(F.col("pts") > above)
    wh = Window.partitionBy("player_id").orderBy("rn")
    runs = hot.withColumn("run", F.col("rn") - F.row_number().over(wh))
    return runs.groupBy("player_id", "run").agg(
        F.min_by("game_id", "rn").alias("start_game_id"), F.max_by("game_id", "rn").alias("end_game_id"),
        F.min_by("game_date_est", "rn").alias("start_date"), F.max_by("game_date_est", "rn").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("streak_length"),
        F.min("pts").alias("min_points"), F.max("pts").alias("max_points"),
        F.avg("pts").alias("avg_points")).drop("run")


def player_season_scoring_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank and dense rank of each player's season points within the season.

    Ranks are computed over the distinct point totals of a season, a table bounded by the
    range of totals, and joined back; the window never holds a whole season of players.
    """
    totals = box_rows(spark, tables_dir).groupBy("season", "player_id").agg(
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_points"))
    levels = totals.groupBy("season", "total_points").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("season").orderBy(F.desc("total_points"))
    ranked = levels.select(
        "season", "total_points",
        (F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
         .cast("int").alias("points_rank"),
        F.row_number().over(w).cast("int").alias("points_dense_rank"))
    return totals.join(ranked, ["season", "total_points"]).select(
        "season", "player_id", "total_points", "points_rank", "points_dense_rank")


def player_career_points_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running career points of each player after every game."""
    rows = box_rows(spark, tables_dir)
    w = (Window.partitionBy("player_id").orderBy("game_date_est", "game_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("player_id", "game_id", "game_date_est", "pts",
                       F.coalesce(F.sum("pts").over(w), F.lit(0.0)).alias("career_points"))


def player_rest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the previous and until the next appearance of each player."""
    rows = box_rows(spark, tables_dir)
    w = Window.partitionBy("player_id").orderBy("game_date_est", "game_id")
    d = F.col("game_date_est")
    return rows.select("player_id", "game_id", "game_date_est",
                       F.datediff(d, F.lag(d).over(w)).alias("days_since_previous"),
                       F.datediff(F.lead(d).over(w), d).alias("days_until_next"))


def game_points_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point subtotals for season-team-player, season-team, season and the grand total."""
    g = box_rows(spark, tables_dir).rollup("season", "team_id", "player_id").agg(
        F.grouping_id().alias("gid"),
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_points"),
        F.count(F.lit(1)).alias("row_count"))
    return g.select("season", "team_id", "player_id", F.bit_count("gid").cast("int").alias("rolled_up"),
                    "total_points", "row_count")


def player_stat_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, Pearson correlation of minutes played ('MM:SS') with points."""
    rows = box_rows(spark, tables_dir).where(F.col("min").isNotNull() & F.col("pts").isNotNull())
    parts = F.split(F.col("min"), ":")
    minutes = parts.getItem(0).try_cast("double") + F.coalesce(parts.getItem(1).try_cast("double"), F.lit(0.0)) / 60
    rows = rows.withColumn("minutes", minutes)
    agg = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"), F.corr("minutes", "pts").alias("c"),
        F.var_pop("minutes").alias("vx"), F.var_pop("pts").alias("vy"))
    ok = (F.col("n_rows") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("season", "n_rows", F.when(ok, F.col("c")).alias("corr_minutes_points"))


def games_box_score_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every scheduled game: players with box rows per side, all detail rows, and a flag."""
    details = read_table(spark, tables_dir, "game_details")
    per_team = details.groupBy("game_id", "team_id").agg(
        F.countDistinct("player_id").alias("players"), F.count(F.lit(1)).alias("rows"))
    games = read_table(spark, tables_dir, "games").select("game_id", "home_team_id", "visitor_team_id")
    joined = games.join(per_team, "game_id", "left")
    agg = joined.groupBy("game_id").agg(
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("home_team_id"), F.col("players"))), F.lit(0))
         .cast("long").alias("home_players"),
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("visitor_team_id"), F.col("players"))), F.lit(0))
         .cast("long").alias("visitor_players"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("detail_rows"))
    return agg.withColumn("has_details", F.col("detail_rows") > 0)


def team_points_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team points per season against one and two seasons earlier."""
    tg = team_games(spark, tables_dir).where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull())
    per = tg.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("points").cast("long").alias("points"))
    cur = per.alias("c")
    p1 = per.select("team_id", (F.col("season") + 1).alias("season"), F.col("points").alias("points_prev"))
    p2 = per.select("team_id", (F.col("season") + 2).alias("season"), F.col("points").alias("points_prev2"))
    out = cur.join(p1, ["team_id", "season"], "left").join(p2, ["team_id", "season"], "left")
    def change(prev: str) -> Column:
        return safe_ratio(F.col("points") - F.col(prev), F.col(prev))

    return out.select("team_id", F.col("season").cast("int"), "games", "points",
                      "points_prev", change("points_prev").alias("change_1y"),
                      "points_prev2", change("points_prev2").alias("change_2y"))


# DuckDB statements computing the same results independently, over the source tables
# registered as views under their own names.

_BOX = """
WITH gd AS (SELECT DISTINCT ON (game_id, player_id) * FROM game_details),
box AS (SELECT gd.*, g.season, g.game_date_est, g.home_team_id, g.visitor_team_id, g.home_team_wins
        FROM gd JOIN games g USING (game_id))
"""

# Half-away-from-zero mean of non-negative integral points, computed in exact integers.
_MEAN = "(((sum(pts) * {m} * 2)::HUGEINT + count(pts)) // (2 * count(pts)))::DOUBLE / {m}"

PLAYER_STATE_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT player_name, season FROM player_seasons WHERE season <= 2022),
f AS (SELECT player_name, min(season) AS fs FROM p GROUP BY player_name),
sp AS (SELECT player_name, fs, unnest(range(fs, 2023))::INT AS season FROM f),
a AS (SELECT sp.*, EXISTS (SELECT 1 FROM p WHERE p.player_name = sp.player_name AND p.season = sp.season) AS cur,
             CASE WHEN sp.season > fs THEN EXISTS (SELECT 1 FROM p WHERE p.player_name = sp.player_name
                                                   AND p.season = sp.season - 1) END AS prev
      FROM sp)
SELECT player_name, season, cur AS is_active,
       CASE WHEN prev IS NULL AND cur THEN 'New' WHEN prev AND cur THEN 'Continued Playing'
            WHEN prev AND NOT cur THEN 'Retired' WHEN NOT prev AND NOT cur THEN 'Stayed Retired'
            WHEN NOT prev AND cur THEN 'Returned from Retirement' ELSE 'Unknown' END AS state
FROM a
"""

PLAYER_TRANSITION_SUMMARY_SQL = f"""
WITH t AS ({PLAYER_STATE_TRANSITIONS_SQL})
SELECT season, count(*) FILTER (state = 'New') AS new_players,
       count(*) FILTER (state = 'Continued Playing') AS continued_players,
       count(*) FILTER (state = 'Retired') AS retired_players,
       count(*) FILTER (state = 'Stayed Retired') AS stayed_retired_players,
       count(*) FILTER (state = 'Returned from Retirement') AS returned_players
FROM t GROUP BY season
"""

PLAYER_TEAM_SCD_TYPES_SQL = _BOX + """,
pt AS (SELECT player_id, season, team_id, count(DISTINCT game_id) AS g FROM box GROUP BY ALL),
st AS (SELECT player_id, season, arg_max(team_id, (g, -team_id)) AS team_id FROM pt GROUP BY ALL),
a AS (SELECT player_id, min(season) AS first_season, max(season) AS last_season,
             arg_min(team_id, season) AS first_team_id, arg_max(team_id, season) AS current_team_id
      FROM st GROUP BY player_id)
SELECT a.*, (SELECT arg_max(st.team_id, st.season) FROM st WHERE st.player_id = a.player_id
             AND st.team_id <> a.current_team_id) AS previous_team_id
FROM a
"""

PLAYER_CAREER_FLAGS_SQL = """
WITH gd AS (SELECT DISTINCT ON (game_id, player_id) * FROM game_details WHERE pts IS NOT NULL),
a AS (SELECT player_id, count(DISTINCT game_id) AS games_played, sum(pts) AS total_points,
             bool_or(pts >= 40) AS ever_scored_40 FROM gd GROUP BY player_id)
SELECT player_id, games_played, total_points, total_points / games_played AS points_per_game,
       ever_scored_40,
       CASE WHEN total_points / games_played >= 30 THEN '30+'
            ELSE (floor(total_points / games_played / 5) * 5)::BIGINT || '-'
                 || (floor(total_points / games_played / 5) * 5 + 5)::BIGINT END AS scoring_band
FROM a
"""

GAME_DETAILS_DEDUP_SQL = "SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details"

PLAYER_GRAPH_VERTICES_SQL = """
WITH r AS (SELECT d.*, g.game_date_est FROM game_details d JOIN games g USING (game_id))
SELECT player_id::VARCHAR AS identifier, 'player' AS type,
       MAP {'player_name': arg_max(player_name, (game_date_est, game_id, player_name))} AS properties
FROM r GROUP BY player_id
UNION ALL
SELECT team_id::VARCHAR, 'team',
       MAP {'abbreviation': arg_max(team_abbreviation, (game_date_est, game_id, team_abbreviation, team_city)),
            'city': arg_max(team_city, (game_date_est, game_id, team_abbreviation, team_city))}
FROM r GROUP BY team_id
"""

PLAYER_GRAPH_EDGES_SQL = _BOX + """,
r AS (SELECT game_id, season, team_id, player_id FROM box WHERE pts IS NOT NULL)
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type, team_id::VARCHAR AS object_identifier,
       'team' AS object_type, 'plays_on' AS edge_type,
       MAP {'num_games': count(DISTINCT game_id)::VARCHAR, 'first_season': min(season)::VARCHAR,
            'last_season': max(season)::VARCHAR} AS properties
FROM r GROUP BY player_id, team_id
UNION ALL
SELECT a.player_id::VARCHAR, 'player', b.player_id::VARCHAR, 'player', 'plays_against',
       MAP {'num_games': count(DISTINCT a.game_id)::VARCHAR}
FROM r a JOIN r b ON a.game_id = b.game_id AND a.team_id <> b.team_id
GROUP BY a.player_id, b.player_id
"""

GAME_DETAILS_GROUPING_SETS_SQL = _BOX + """,
b AS (SELECT *, CASE WHEN home_team_wins IS NULL THEN NULL
                     ELSE (team_id = home_team_id AND home_team_wins = 1)
                       OR (team_id = visitor_team_id AND home_team_wins = 0) END AS won
      FROM box WHERE season >= 2020)
SELECT CASE WHEN GROUPING(season) = 1 AND GROUPING(player_name) = 0 THEN 'Player-Team'
            WHEN GROUPING(team_abbreviation) = 1 THEN 'Player-Season' ELSE 'Team' END AS aggregation_level,
       coalesce(player_name, 'ALL PLAYERS') AS player_name,
       coalesce(team_abbreviation, 'ALL TEAMS') AS team_abbreviation,
       coalesce(season::VARCHAR, 'ALL SEASONS') AS season,
       coalesce(sum(pts), 0) AS total_points, count(*) AS row_count, count(DISTINCT game_id) AS distinct_games,
       """ + _MEAN.format(m=100) + """ AS avg_points, max(pts) AS max_points,
       count(DISTINCT game_id) FILTER (won) AS wins
FROM b GROUP BY GROUPING SETS ((player_name, team_abbreviation), (player_name, season), (team_abbreviation))
"""

TOP_PLAYER_TEAM_POINTS_SQL = """
WITH gd AS (SELECT DISTINCT ON (game_id, player_id) * FROM game_details),
a AS (SELECT player_name, team_abbreviation, coalesce(sum(pts), 0) AS total_points, count(*) AS row_count
      FROM gd GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY total_points DESC, player_name, team_abbreviation))::INT AS rank_no, *
FROM a ORDER BY rank_no LIMIT 10
"""

TOP_PLAYER_SEASON_POINTS_SQL = _BOX + """,
a AS (SELECT player_name, season, coalesce(sum(pts), 0) AS total_points, count(*) AS row_count,
             """ + _MEAN.format(m=10) + """ AS avg_points FROM box GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY total_points DESC, player_name, season))::INT AS rank_no, *
FROM a ORDER BY rank_no LIMIT 10
"""

TOP_TEAM_POINTS_SQL = _BOX + """,
a AS (SELECT team_abbreviation, count(DISTINCT season) AS seasons_active, coalesce(sum(pts), 0) AS total_points,
             count(*) AS row_count, count(DISTINCT game_id) AS distinct_games,
             """ + _MEAN.format(m=10) + """ AS avg_points_per_row FROM box GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY total_points DESC, team_abbreviation))::INT AS rank_no, *
FROM a ORDER BY rank_no LIMIT 10
"""

_TEAM_GAMES = """
tg AS (SELECT game_id, game_date_est, season, home_team_id AS team_id, pts_home AS points,
              home_team_wins = 1 AS won, home_team_wins, pts_home, pts_away FROM games
       UNION ALL
       SELECT game_id, game_date_est, season, visitor_team_id, pts_away, home_team_wins = 0, home_team_wins,
              pts_home, pts_away FROM games)
"""

TOP_TEAM_WINS_SQL = "WITH " + _TEAM_GAMES + """,
a AS (SELECT team_id, count(DISTINCT game_id) FILTER (won) AS wins, count(DISTINCT game_id) AS games_decided
      FROM tg WHERE home_team_wins IS NOT NULL GROUP BY team_id)
SELECT (row_number() OVER (ORDER BY wins DESC, team_id))::INT AS rank_no, * FROM a ORDER BY rank_no LIMIT 10
"""

BEST_90_GAME_WIN_STRETCH_SQL = "WITH " + _TEAM_GAMES + """,
s AS (SELECT team_id, row_number() OVER w AS pos,
             sum(won::INT) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS wins
      FROM tg WHERE home_team_wins IS NOT NULL
      WINDOW w AS (PARTITION BY team_id ORDER BY game_date_est, game_id)),
f AS (SELECT team_id, wins FROM s WHERE pos >= 90),
m AS (SELECT team_id, max(wins) AS max_wins FROM f GROUP BY team_id)
SELECT m.team_id, m.max_wins::INT AS max_wins,
       (SELECT count(*) FROM f WHERE f.team_id = m.team_id AND f.wins = m.max_wins) AS stretches_at_max,
       (SELECT count(*) FROM s WHERE s.team_id = m.team_id) AS games_played
FROM m
"""

BEST_90_GAME_SCORING_STRETCH_SQL = "WITH " + _TEAM_GAMES + """,
g AS (SELECT *, points > avg(points) OVER (PARTITION BY team_id, season) AS flag
      FROM tg WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
s AS (SELECT team_id, row_number() OVER w AS pos,
             sum(flag::INT) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS n
      FROM g WINDOW w AS (PARTITION BY team_id ORDER BY game_date_est, game_id)),
m AS (SELECT team_id, count(*) AS games_played, (max(n) FILTER (pos >= 90))::INT AS max_flagged FROM s GROUP BY team_id)
SELECT m.*, (SELECT count(*) FROM s WHERE s.team_id = m.team_id AND s.pos >= 90 AND s.n = m.max_flagged) AS stretches_at_max
FROM m
"""

LONGEST_SCORING_STREAKS_SQL = _BOX + """,
r AS (SELECT player_id, game_id, game_date_est, pts,
             row_number() OVER (PARTITION BY player_id ORDER BY game_date_est, game_id) AS rn
      FROM box WHERE pts IS NOT NULL),
h AS (SELECT *, rn - row_number() OVER (PARTITION BY player_id ORDER BY rn) AS run FROM r WHERE pts > 10)
SELECT player_id, arg_min(game_id, rn) AS start_game_id, arg_max(game_id, rn) AS end_game_id,
       min(game_date_est) AS start_date, max(game_date_est) AS end_date, count(*)::INT AS streak_length,
       min(pts) AS min_points, max(pts) AS max_points, avg(pts) AS avg_points
FROM h GROUP BY player_id, run
"""

PLAYER_SEASON_SCORING_RANK_SQL = _BOX + """,
t AS (SELECT season, player_id, coalesce(sum(pts), 0) AS total_points FROM box GROUP BY ALL)
SELECT season, player_id, total_points,
       (rank() OVER (PARTITION BY season ORDER BY total_points DESC))::INT AS points_rank,
       (dense_rank() OVER (PARTITION BY season ORDER BY total_points DESC))::INT AS points_dense_rank
FROM t
"""

PLAYER_CAREER_POINTS_RUNNING_SQL = _BOX + """
SELECT player_id, game_id, game_date_est, pts,
       coalesce(sum(pts) OVER (PARTITION BY player_id ORDER BY game_date_est, game_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS career_points
FROM box
"""

PLAYER_REST_DAYS_SQL = _BOX + """
SELECT player_id, game_id, game_date_est,
       (game_date_est - lag(game_date_est) OVER w)::INT AS days_since_previous,
       (lead(game_date_est) OVER w - game_date_est)::INT AS days_until_next
FROM box WINDOW w AS (PARTITION BY player_id ORDER BY game_date_est, game_id)
"""

GAME_POINTS_ROLLUP_SQL = _BOX + """
SELECT season, team_id, player_id,
       (GROUPING(season) + GROUPING(team_id) + GROUPING(player_id))::INT AS rolled_up,
       coalesce(sum(pts), 0) AS total_points, count(*) AS row_count
FROM box GROUP BY ROLLUP (season, team_id, player_id)
"""

PLAYER_STAT_CORRELATION_SQL = _BOX + """,
r AS (SELECT season, split_part(min, ':', 1)::DOUBLE + coalesce(try_cast(split_part(min, ':', 2) AS DOUBLE), 0) / 60
                       AS minutes, pts
      FROM box WHERE min IS NOT NULL AND pts IS NOT NULL)
SELECT season, count(*) AS n_rows,
       CASE WHEN count(*) >= 2 AND var_pop(minutes) > 0 AND var_pop(pts) > 0 THEN corr(minutes, pts) END
         AS corr_minutes_points
FROM r GROUP BY season
"""

GAMES_BOX_SCORE_COUNTS_SQL = """
SELECT g.game_id,
       count(DISTINCT d.player_id) FILTER (d.team_id = g.home_team_id) AS home_players,
       count(DISTINCT d.player_id) FILTER (d.team_id = g.visitor_team_id) AS visitor_players,
       count(d.game_id) AS detail_rows, count(d.game_id) > 0 AS has_details
FROM games g LEFT JOIN game_details d USING (game_id) GROUP BY g.game_id
"""

TEAM_POINTS_YEAR_OVER_YEAR_SQL = "WITH " + _TEAM_GAMES + """,
p AS (SELECT team_id, season, count(*) AS games, sum(points)::BIGINT AS points FROM tg
      WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL GROUP BY ALL)
SELECT c.team_id, c.season::INT AS season, c.games, c.points,
       p1.points AS points_prev, (c.points - p1.points) / nullif(p1.points, 0)::DOUBLE AS change_1y,
       p2.points AS points_prev2, (c.points - p2.points) / nullif(p2.points, 0)::DOUBLE AS change_2y
FROM p c LEFT JOIN p p1 ON p1.team_id = c.team_id AND p1.season = c.season - 1
         LEFT JOIN p p2 ON p2.team_id = c.team_id AND p2.season = c.season - 2
"""

PLAYER_ACTIVITY_HISTORY_SCD_SQL = """
WITH t AS (""" + PLAYER_STATE_TRANSITIONS_SQL + """),
c AS (SELECT *, CASE WHEN lag(is_active) OVER w IS NOT DISTINCT FROM is_active THEN 0 ELSE 1 END AS chg
      FROM t WINDOW w AS (PARTITION BY player_name ORDER BY season)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY player_name ORDER BY season) AS run FROM c)
SELECT player_name, is_active, min(season)::INT AS start_season, max(season)::INT AS end_season,
       2022 AS current_season
FROM r GROUP BY player_name, run, is_active
"""
