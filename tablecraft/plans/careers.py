"""Player careers: a yearly cumulative player table, career states and survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.operators.dimension import period_spine
from tablecraft.plans.basketball import LAST_SEASON, PLAYER_STATE_TRANSITIONS_SQL, player_state_transitions
from tablecraft.runtime import new_run_dir
from tablecraft.sources import read_table
from tablecraft.sources.sinks import overwrite_partitions

SEASON_FIELDS = ("season", "gp", "pts", "reb", "ast")
ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
SNAPSHOT_COLUMNS = ("player_name", *ATTRIBUTES, "seasons", "scoring_class", "years_since_last_season", "is_active",
                    "current_season")


def scoring_class(points: Column) -> Column:
    """Class of a season by its points per game."""
    return (F.when(points > 20, "star").when(points > 15, "good").when(points > 10, "average").otherwise("bad"))


def _season(fields: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def player_snapshots(seasons: DataFrame, last_season: int) -> DataFrame:
    """Every yearly snapshot of each player from the first season through ``last_season``, in one pass."""
    rows = seasons.where(F.col("season") <= last_season).dropDuplicates(["player_name", "season"])
    players = rows.groupBy("player_name").agg(F.array_sort(F.collect_list(_season((*SEASON_FIELDS, *ATTRIBUTES)))).alias("all"))
    dated = players.select("player_name", "all", F.explode(
        period_spine(F.get("all", F.lit(0))["season"], F.lit(last_season))).alias("current_season"))
    dated = dated.withColumn("upto", F.filter("all", lambda s: s["season"] <= F.col("current_season")))
    latest = F.element_at("upto", -1)
    idle = F.col("current_season") - latest["season"]
    short = F.transform("upto", lambda s: F.struct(*[s[f].alias(f) for f in SEASON_FIELDS]))
    return dated.select("player_name", *[latest[a].alias(a) for a in ATTRIBUTES], short.alias("seasons"),
                        scoring_class(latest["pts"]).alias("scoring_class"), idle.alias("years_since_last_season"),
                        (idle == 0).alias("is_active"), F.col("current_season").cast("int"))


def advance_players(before: DataFrame, seasons: DataFrame, season: int) -> DataFrame:
    """The snapshot of ``season`` from the one of the season before and the rows of ``season``."""
    new = seasons.where(F.col("season") == season).dropDuplicates(["player_name"]).alias("n")
    both = before.alias("b").join(new, F.col("b.player_name") == F.col("n.player_name"), "full")
    plays = F.col("n.player_name").isNotNull()
    this = F.struct(*[F.col(f"n.{f}").alias(f) for f in SEASON_FIELDS])
    earlier = F.col("b.seasons")
    grown = F.when(plays & earlier.isNotNull(), F.concat(earlier, F.array(this))).when(plays, F.array(this)).otherwise(earlier)
    return both.select(
        F.coalesce("n.player_name", "b.player_name").alias("player_name"),
        *[F.when(plays, F.col(f"n.{a}")).otherwise(F.col(f"b.{a}")).alias(a) for a in ATTRIBUTES],
        grown.alias("seasons"),
        F.when(plays, scoring_class(F.col("n.pts"))).otherwise(F.col("b.scoring_class")).alias("scoring_class"),
        F.when(plays, 0).otherwise(F.col("b.years_since_last_season") + 1).alias("years_since_last_season"),
        plays.alias("is_active"), F.lit(season).alias("current_season"))


def run_player_season(spark: SparkSession, path: str, seasons: DataFrame, season: int) -> None:
    """Yearly job: derive the partition of ``season`` from the stored one before; a rerun replaces it alone."""
    before = spark.read.parquet(path).where(F.col("current_season") == season - 1)
    overwrite_partitions(advance_players(before, seasons, season), path, ["current_season"])


def player_scoring_class_snapshot(spark: SparkSession, tables_dir: str, last_season: int = LAST_SEASON) -> DataFrame:
    """The player table with one partition per season, its last season added by the yearly job."""
    seasons = read_table(spark, tables_dir, "player_seasons")
    path = new_run_dir(spark, "players") + "/players"
    overwrite_partitions(player_snapshots(seasons, last_season - 1), path, ["current_season"])
    run_player_season(spark, path, seasons, last_season)
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def player_transition_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per career state, how often it occurs and how many players were ever in it."""
    per_player = player_state_transitions(spark, tables_dir).groupBy("state", "player_name").agg(F.count(F.lit(1)).alias("n"))
    return per_player.groupBy("state").agg(F.sum("n").alias("player_seasons"), F.count(F.lit(1)).alias("players"))


def survival_curve(careers: DataFrame, group: str) -> DataFrame:
    """Share of careers still going after each year, per value of ``group`` and (as NULL) over all.

    ``careers`` has one row each: group, years, ended.  A career still open is at risk in all its years
    but never counts as ended.  Careers are counted by length first; all else works on those counts.
    """
    by_length = careers.groupBy(group, "years").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("ended"))
    everyone = by_length.withColumn(group, F.lit(None).cast("string"))
    counted = by_length.where(F.col(group).isNotNull()).unionByName(everyone)
    spine = counted.groupBy(group).agg(F.max("years").alias("most")).select(
        group, F.explode(F.sequence(F.lit(1), "most")).alias("years"), F.lit(0).alias("n"), F.lit(0).alias("ended"))
    per_year = counted.unionByName(spine).groupBy(group, "years").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended"))
    years = Window.partitionBy(group).orderBy("years")
    at_risk = F.sum("n").over(years.rowsBetween(0, Window.unboundedFollowing))
    rows = per_year.withColumn("players_at_risk", at_risk)
    stays = 1 - F.col("ended") / F.col("players_at_risk")
    return rows.select(group, F.col("years").cast("int").alias("year_no"), "players_at_risk",
                       F.col("ended").alias("careers_ended"),
                       F.product(stays).over(years.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))


def player_career_survival(spark: SparkSession, tables_dir: str, last_season: int = LAST_SEASON) -> DataFrame:
    """Survival of careers by draft round and over all players; missing seasons count as part of a career."""
    seasons = read_table(spark, tables_dir, "player_seasons").where(F.col("season") <= last_season)
    careers = seasons.groupBy("player_name").agg(
        F.min_by("draft_round", "season").alias("draft_round"),
        (F.max("season") - F.min("season") + 1).alias("years"), (F.max("season") < last_season).alias("ended"))
    return survival_curve(careers, "draft_round")


# DuckDB statements computing the same results independently.
PLAYER_SCORING_CLASS_SNAPSHOT_SQL = """
WITH c AS (SELECT player_name, unnest(range(min(season), 2023))::INT AS cur FROM player_seasons WHERE season <= 2022 GROUP BY 1)
SELECT c.player_name, arg_max(coalesce(height, ''), season) AS height, nullif(arg_max(coalesce(college, ''), season), '') AS college,
       arg_max(country, season) AS country, arg_max(draft_year, season) AS draft_year,
       arg_max(draft_round, season) AS draft_round, arg_max(draft_number, season) AS draft_number,
       list({season: season, gp: gp, pts: pts, reb: reb, ast: ast} ORDER BY season) AS seasons,
       CASE WHEN arg_max(pts, season) > 20 THEN 'star' WHEN arg_max(pts, season) > 15 THEN 'good'
            WHEN arg_max(pts, season) > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       cur - max(season) AS years_since_last_season, cur = max(season) AS is_active, cur AS current_season
FROM c JOIN player_seasons s ON s.player_name = c.player_name AND season <= cur GROUP BY c.player_name, cur
"""

PLAYER_TRANSITION_STATE_TOTALS_SQL = f"""
SELECT state, count(*) AS player_seasons, count(DISTINCT player_name) AS players
FROM ({PLAYER_STATE_TRANSITIONS_SQL}) GROUP BY state
"""

PLAYER_CAREER_SURVIVAL_SQL = """
WITH RECURSIVE p AS (SELECT player_name, arg_min(draft_round, season) AS r, max(season) - min(season) + 1 AS y,
                            max(season) < 2022 AS ended FROM player_seasons WHERE season <= 2022 GROUP BY 1),
g AS (SELECT 'r' || r AS g, r, y, ended FROM p UNION ALL SELECT 'all', NULL, y, ended FROM p),
k AS (SELECT g, any_value(r) AS r, unnest(range(1, max(y) + 1)) AS y FROM g GROUP BY g),
n AS (SELECT k.g, k.r, k.y, count(*) FILTER (g.y >= k.y) AS risk, count(*) FILTER (g.y = k.y AND ended) AS ended
      FROM k JOIN g USING (g) GROUP BY ALL),
s AS (SELECT *, 1 - ended / risk AS left_ FROM n WHERE y = 1
      UNION ALL SELECT n.*, s.left_ * (1 - n.ended / n.risk) FROM s JOIN n ON n.g = s.g AND n.y = s.y + 1)
SELECT r AS draft_round, y::INT AS year_no, risk AS players_at_risk, ended AS careers_ended, left_ AS survival FROM s
"""
