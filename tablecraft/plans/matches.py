"""Match-telemetry jobs: source loads, the five-table star join, leaderboards and file layouts.

``maps`` and ``medals`` are small lookup tables, which the planner broadcasts by their size; the
three fact tables are joined on ``match_id``.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.functions.numbers import safe_ratio
from tablecraft.operators.dedup import dedup_by_key
from tablecraft.runtime import new_run_dir, work_database
from tablecraft.sources import read_table
from tablecraft.sources.schemas import KEYS
from tablecraft.sources.sinks import write_bucketed, write_parquet, write_sorted

MATCH_SOURCES = ("matches", "match_details", "medals_matches_players", "maps", "medals")
# Medal names that count as a killing spree, matched anywhere in the name without regard to case.
KILLING_SPREE = r"(?i)killing[ _-]spree"
LAYOUT_PARTITIONS = 16
BUCKETS = 16


def match_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player rows of matches, one per (match, player); repeated rows are copies."""
    return dedup_by_key(read_table(spark, tables_dir, "match_details"), ["match_id", "player_gamertag"])


def key_report(df: DataFrame, source: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows, distinct non-null keys, rows with a NULL key and repeated whole rows, in one pass.

    Rows are first grouped on every column (NULLs compare equal), which gives the distinct
    whole rows and shrinks the input before the key counts.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return whole.agg(
        F.lit(source).alias("source"),
        F.sum("_n").cast("long").alias("rows_read"),
        F.countDistinct(*keys).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"))


def match_sources_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the five match sources as Parquet tables (declared schemas) and report key checks."""
    root = new_run_dir(spark, "match_sources")
    reports = []
    for name in MATCH_SOURCES:
        path = f"{root}/{name}"
        write_parquet(read_table(spark, tables_dir, name), path)
        reports.append(key_report(spark.read.parquet(path), name, KEYS[name]))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def match_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (match, player, medal) with map and medal names."""
    details = match_details(spark, tables_dir).select(
        "match_id", "player_gamertag", "player_total_kills", "player_total_deaths")
    matches = read_table(spark, tables_dir, "matches").select("match_id", "mapid", "playlist_id")
    awards = read_table(spark, tables_dir, "medals_matches_players").select(
        "match_id", "player_gamertag", "medal_id", "count")
    maps = read_table(spark, tables_dir, "maps").select("mapid", F.col("name").alias("map_name"))
    medals = read_table(spark, tables_dir, "medals").select("medal_id", F.col("name").alias("medal_name"))
    return (details.join(matches, "match_id", "left")
                   .join(awards, ["match_id", "player_gamertag"], "left")
                   .join(maps, "mapid", "left")
                   .join(medals, "medal_id", "left")
                   .select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths",
                           "mapid", "playlist_id", "medal_id", "count", "map_name", "medal_name"))


def kills_per_game_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average kills per game per player, from player rows before any medal join repeats them."""
    agg = match_details(spark, tables_dir).groupBy("player_gamertag").agg(
        F.sum(F.coalesce("player_total_kills", F.lit(0))).cast("long").alias("total_kills"),
        F.countDistinct("match_id").alias("games_played"))
    return agg.withColumn("kills_per_game", safe_ratio(F.col("total_kills"), F.col("games_played")))


def most_played_playlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct matches per playlist (NULL playlist is its own row)."""
    return (read_table(spark, tables_dir, "matches").groupBy("playlist_id")
            .agg(F.countDistinct("match_id").alias("playlist_count")))


def most_played_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct matches per map, with the map's name."""
    maps = read_table(spark, tables_dir, "maps").select("mapid", "name")
    return (read_table(spark, tables_dir, "matches").join(maps, "mapid", "left")
            .groupBy("mapid", "name").agg(F.countDistinct("match_id").alias("games_played")))


def top_map_for_killing_spree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Killing-spree medals earned per map.

    The spree medals are a filtered fixed lookup, so the award table is semi-joined to it by
    broadcast before meeting the matches.
    """
    spree = read_table(spark, tables_dir, "medals").where(F.col("name").rlike(KILLING_SPREE)).select("medal_id")
    awards = read_table(spark, tables_dir, "medals_matches_players").join(spree, "medal_id", "left_semi")
    matches = read_table(spark, tables_dir, "matches").select("match_id", "mapid")
    maps = read_table(spark, tables_dir, "maps").select("mapid", "name")
    return (awards.join(matches, "match_id", "left").join(maps, "mapid", "left")
            .groupBy("mapid", "name").agg(F.sum("count").cast("long").alias("killing_spree_count")))


def playlist_map_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matches").select("playlist_id", "mapid").distinct()


LAYOUTS = {"unsorted": (), "by_mapid": ("mapid",), "by_playlist": ("playlist_id",)}


def write_layouts(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Write the distinct playlist-map pairs in each layout of ``LAYOUTS``; return their paths."""
    pairs = playlist_map_pairs(spark, tables_dir)
    root = new_run_dir(spark, "match_layouts")
    paths = {}
    for name, sort_by in LAYOUTS.items():
        paths[name] = f"{root}/{name}"
        write_sorted(pairs, paths[name], LAYOUT_PARTITIONS, ["playlist_id", "mapid"], sort_by)
    return paths


def match_sorted_layout_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs read back from the sorted-by-playlist layout (all layouts hold the same rows)."""
    return spark.read.parquet(write_layouts(spark, tables_dir)["by_playlist"]).select("playlist_id", "mapid")


def layout_size_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Files, bytes and rows of each written layout, from the files' own metadata."""
    out = None
    for name, path in paths.items():
        files = spark.read.parquet(path).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        per_file = files.groupBy("file").agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("rows"))
        r = per_file.agg(F.lit(name).alias("layout"), F.count(F.lit(1)).alias("files"),
                         F.sum("size").cast("long").alias("bytes"), F.sum("rows").cast("long").alias("rows"))
        out = r if out is None else out.unionByName(r)
    return out


def match_layout_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes on disk of the unsorted, by-map and by-playlist layouts of the playlist-map pairs."""
    return layout_size_report(spark, write_layouts(spark, tables_dir))


@contextlib.contextmanager
def _partial_key_copartitioning(spark: SparkSession):
    """Let a join on (match_id, more keys) use tables bucketed on match_id alone."""
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def bucketed_match_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three match facts in 16 buckets on match_id and join them with no exchange."""
    root = new_run_dir(spark, "bucketed_matches")
    tag = uuid.uuid4().hex[:12]
    names = {}
    sources = {
        "match_details": match_details(spark, tables_dir).select(
            "match_id", "player_gamertag", "player_total_kills", "player_total_deaths"),
        "matches": read_table(spark, tables_dir, "matches").select("match_id", "mapid", "playlist_id"),
        "medals_matches_players": read_table(spark, tables_dir, "medals_matches_players").select(
            "match_id", "player_gamertag", "medal_id", "count"),
    }
    for name, df in sources.items():
        names[name] = f"{work_database(spark)}.bucketed_{name}_{tag}"
        write_bucketed(df, names[name], f"{root}/{name}", BUCKETS, "match_id")
    with _partial_key_copartitioning(spark):
        d = spark.table(names["match_details"])
        m = spark.table(names["matches"])
        a = spark.table(names["medals_matches_players"])
        joined = (d.join(m, "match_id", "left").join(a, ["match_id", "player_gamertag"], "left")
                   .select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths",
                           "mapid", "playlist_id", "medal_id", "count"))
        # Run the join while the setting is in force, so its plan has no exchange.
        write_parquet(joined, f"{root}/joined")
    return spark.read.parquet(f"{root}/joined")


def bucketed_join_plan(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The join of already-bucketed tables, for plan inspection."""
    d, m, a = (spark.table(tables[n]) for n in ("match_details", "matches", "medals_matches_players"))
    return d.join(m, "match_id", "left").join(a, ["match_id", "player_gamertag"], "left")


# DuckDB statements computing the same results independently, over the source tables
# registered as views under their own names.

MATCH_SOURCES_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, count(*) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(KEYS[name])} FROM {name}
                              WHERE {' AND '.join(k + ' IS NOT NULL' for k in KEYS[name])})) AS distinct_keys,
       count(*) FILTER ({' OR '.join(k + ' IS NULL' for k in KEYS[name])}) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows
FROM {name}""" for name in MATCH_SOURCES)

MATCH_STAR_JOIN_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_details)
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths, m.mapid, m.playlist_id,
       a.medal_id, a.count, mp.name AS map_name, md.name AS medal_name
FROM d LEFT JOIN matches m USING (match_id)
       LEFT JOIN medals_matches_players a ON a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag
       LEFT JOIN maps mp ON mp.mapid = m.mapid
       LEFT JOIN medals md ON md.medal_id = a.medal_id
"""

KILLS_PER_GAME_LEADERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_details)
SELECT player_gamertag, sum(coalesce(player_total_kills, 0))::BIGINT AS total_kills,
       count(DISTINCT match_id) AS games_played,
       sum(coalesce(player_total_kills, 0)) / count(DISTINCT match_id) AS kills_per_game
FROM d GROUP BY player_gamertag
"""

MOST_PLAYED_PLAYLIST_SQL = """
SELECT playlist_id, count(DISTINCT match_id) AS playlist_count FROM matches GROUP BY playlist_id
"""

MOST_PLAYED_MAP_SQL = """
SELECT m.mapid, mp.name, count(DISTINCT m.match_id) AS games_played
FROM matches m LEFT JOIN maps mp USING (mapid) GROUP BY m.mapid, mp.name
"""

TOP_MAP_FOR_KILLING_SPREE_SQL = """
SELECT m.mapid, mp.name, sum(a.count)::BIGINT AS killing_spree_count
FROM medals_matches_players a
  JOIN medals md ON md.medal_id = a.medal_id
  LEFT JOIN matches m ON m.match_id = a.match_id
  LEFT JOIN maps mp ON mp.mapid = m.mapid
WHERE regexp_matches(md.name, 'killing[ _-]spree', 'i')
GROUP BY m.mapid, mp.name
"""

MATCH_SORTED_LAYOUT_WRITE_SQL = "SELECT DISTINCT playlist_id, mapid FROM matches"

BUCKETED_MATCH_JOIN_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_details)
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths, m.mapid, m.playlist_id,
       a.medal_id, a.count
FROM d LEFT JOIN matches m USING (match_id)
       LEFT JOIN medals_matches_players a ON a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag
"""
