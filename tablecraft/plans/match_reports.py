"""Tables behind the match dashboards: daily totals and medal leaderboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecraft.operators.windows import with_rank
from tablecraft.plans.matches import match_details
from tablecraft.runtime import new_run_dir
from tablecraft.sources import read_table
from tablecraft.sources.sinks import write_parquet

LEVELS = {3: "date", 1: "date_playlist", 2: "date_map"}  # by grouping id: playlist_id 2, mapid 1
MEASURES = ("matches", "kills", "deaths", "medals")


def dashboard_mart(matches: DataFrame, details: DataFrame, awards: DataFrame, maps: DataFrame) -> DataFrame:
    """Matches, players, kills, deaths and medals per date, per playlist and per map.

    Matches, players and medals differ in grain.  Each fact brings rows with its own measures only and
    the rows are stacked, not joined, so none is repeated by another.
    """
    dated = matches.where(F.col("completion_date").isNotNull()).select(
        "match_id", F.to_date("completion_date").alias("date"), "playlist_id", "mapid")
    keys = ["date", "playlist_id", "mapid"]
    played = details.select("match_id", "player_gamertag", F.col("player_total_kills").alias("kills"),
                            F.col("player_total_deaths").alias("deaths")).join(dated, "match_id")
    earned = awards.groupBy("match_id").agg(F.sum("count").alias("medals")).join(dated, "match_id")
    facts = [dated.select(*keys, F.lit(1).alias("matches")), played.drop("match_id"), earned.drop("match_id")]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    # Summed per player first: the levels then copy these sums, not the rows.
    per_player = stacked.groupBy(*keys, "player_gamertag").agg(*[F.sum(m).alias(m) for m in MEASURES])
    sets = per_player.groupingSets([["date"], ["date", "playlist_id"], ["date", "mapid"]], *keys).agg(
        F.grouping_id().alias("gid"), F.countDistinct("player_gamertag").alias("players"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES])
    level = reduce(lambda c, k: c.when(F.col("gid") == k, LEVELS[k]), LEVELS, F.when(F.lit(False), ""))
    named = maps.select("mapid", F.col("name").alias("map_name"))
    return sets.join(named, "mapid", "left").select(
        level.alias("level"), *keys, "map_name", "matches", "players", "kills", "deaths", "medals")


def match_dashboard_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart, stored with one folder per level."""
    matches, awards, maps = (read_table(spark, tables_dir, t) for t in ("matches", "medals_matches_players", "maps"))
    path = new_run_dir(spark, "match_dashboard") + "/mart"
    mart = dashboard_mart(matches, match_details(spark, tables_dir), awards, maps)
    write_parquet(mart, path, ["level"])
    return spark.read.parquet(path).select(*mart.columns)


def medal_leaderboard(awards: DataFrame, matches: DataFrame, medals: DataFrame) -> DataFrame:
    """Medals per playlist, game mode and player, with ranks in the mode and in the playlist."""
    placed = awards.join(matches.select("match_id", "playlist_id", "game_mode"), "match_id", "left")
    row = ["playlist_id", "game_mode", "player_gamertag"]
    per_medal = placed.groupBy(*row, "medal_id").agg(F.sum("count").alias("n"))
    best = F.max_by("medal_id", F.struct("n", -F.col("medal_id")))
    players = per_medal.groupBy(*row).agg(F.sum("n").alias("medals"), best.alias("medal_id"))
    in_playlist = Window.partitionBy("playlist_id", "player_gamertag")
    players = players.withColumn("playlist_medals", F.sum("medals").over(in_playlist))
    members = players.select("playlist_id", "player_gamertag", "playlist_medals").distinct()
    ranked = with_rank(players, players, ["playlist_id", "game_mode"], "medals", "mode_rank")
    ranked = with_rank(ranked, members, ["playlist_id"], "playlist_medals", "playlist_rank")
    names = medals.select("medal_id", F.col("name").alias("top_medal"))
    return ranked.join(names, "medal_id", "left").select(
        *row, "medals", "playlist_medals", "mode_rank", "playlist_rank", "top_medal")


def match_medal_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medal leaderboard of every playlist and game mode; awards of unknown matches form a group of their own."""
    return medal_leaderboard(*[read_table(spark, tables_dir, t) for t in ("medals_matches_players", "matches", "medals")])


# DuckDB statements computing the same results independently.
MATCH_DASHBOARD_MART_SQL = """
WITH m AS (SELECT match_id, (completion_date AT TIME ZONE 'UTC')::DATE AS date, playlist_id, mapid FROM matches
           WHERE completion_date IS NOT NULL),
d AS (SELECT match_id, sum(player_total_kills) AS k, sum(player_total_deaths) AS x
      FROM (SELECT DISTINCT * FROM match_details) GROUP BY 1),
a AS (SELECT match_id, sum(count) AS n FROM medals_matches_players GROUP BY 1),
l AS (SELECT 'date' AS level, match_id, date, NULL AS playlist_id, NULL AS mapid FROM m
      UNION ALL SELECT 'date_playlist', match_id, date, playlist_id, NULL FROM m
      UNION ALL SELECT 'date_map', match_id, date, NULL, mapid FROM m),
s AS (SELECT level, date, playlist_id, mapid, count(*) AS matches, coalesce(sum(k), 0)::BIGINT AS kills,
             coalesce(sum(x), 0)::BIGINT AS deaths, coalesce(sum(n), 0)::BIGINT AS medals
      FROM l LEFT JOIN d USING (match_id) LEFT JOIN a USING (match_id) GROUP BY ALL),
p AS (SELECT level, date, playlist_id, mapid, count(DISTINCT player_gamertag) AS players
      FROM l LEFT JOIN match_details USING (match_id) GROUP BY ALL)
SELECT s.level, s.date, s.playlist_id, s.mapid, maps.name AS map_name, matches, players, kills, deaths, medals
FROM s JOIN p ON p.level = s.level AND p.date = s.date AND p.playlist_id IS NOT DISTINCT FROM s.playlist_id
              AND p.mapid IS NOT DISTINCT FROM s.mapid
       LEFT JOIN maps ON maps.mapid = s.mapid
"""

MATCH_MEDAL_LEADERBOARD_SQL = """
WITH a AS (SELECT m.playlist_id, m.game_mode, player_gamertag, medal_id, sum(count) AS n
           FROM medals_matches_players LEFT JOIN matches m USING (match_id) GROUP BY ALL),
b AS (SELECT playlist_id, game_mode, player_gamertag, sum(n)::BIGINT AS medals,
             (list(medal_id ORDER BY n DESC, medal_id))[1] AS medal_id FROM a GROUP BY ALL),
c AS (SELECT *, (sum(medals) OVER (PARTITION BY playlist_id, player_gamertag))::BIGINT AS playlist_medals FROM b),
t AS (SELECT DISTINCT playlist_id, player_gamertag, playlist_medals FROM c),
r AS (SELECT *, rank() OVER (PARTITION BY playlist_id ORDER BY playlist_medals DESC) AS playlist_rank FROM t)
SELECT c.playlist_id, c.game_mode, c.player_gamertag, c.medals, c.playlist_medals,
       (rank() OVER (PARTITION BY c.playlist_id, c.game_mode ORDER BY c.medals DESC))::INT AS mode_rank,
       r.playlist_rank::INT AS playlist_rank, medals.name AS top_medal
FROM c JOIN r ON r.playlist_id IS NOT DISTINCT FROM c.playlist_id AND r.player_gamertag = c.player_gamertag
       LEFT JOIN medals ON medals.medal_id = c.medal_id
"""
