"""Film-credit dimension jobs: the yearly cumulative actor table and its type-2 history.

Each actor row for a year carries every credit so far, a quality class from the mean rating
of its latest active year, and whether it worked that year.  The history table keeps one
row per run of years with an unchanged (quality class, activity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecraft.functions.tiers import classify_tiers
from tablecraft.operators.dedup import dedup_by_key
from tablecraft.operators.dimension import period_spine, scd2_advance, scd2_backfill
from tablecraft.runtime import new_run_dir
from tablecraft.sources import read_table
from tablecraft.sources.sinks import overwrite_partitions

LAST_YEAR = 2021
FILM_FIELDS = ("year", "filmid", "film", "votes", "rating")
SNAPSHOT_COLUMNS = ("actor", "actorid", "films", "quality_class", "is_active", "current_year")
HISTORY_COLUMNS = ("actor", "actorid", "quality_class", "is_active", "start_date", "end_date", "current_year")


def credits(actor_films: DataFrame) -> DataFrame:
    """One row per (actorid, filmid) credit; repeated rows are copies."""
    return dedup_by_key(actor_films, ["actorid", "filmid"])


def yearly_credits(creds: DataFrame) -> DataFrame:
    """Per (actorid, year) with credits: that year's films, quality class and display name."""
    film = F.struct(*[F.col(c) for c in FILM_FIELDS])
    return (creds.groupBy("actorid", "year").agg(
                F.array_sort(F.collect_list(film)).alias("year_films"),
                F.avg("rating").alias("avg_rating"),
                F.min(F.regexp_replace("actor", r"\s+$", "")).alias("year_actor"))
            .withColumn("year_class", classify_tiers(F.col("avg_rating")))
            .drop("avg_rating"))


def cumulate_backfill(creds: DataFrame, last_year: int) -> DataFrame:
    """All yearly snapshots from each actor's first credit year through ``last_year``, in one pass.

    Each actor gets a dense spine of years; a running window concatenates the yearly film
    arrays and carries the latest active year's class and name forward.
    """
    yearly = yearly_credits(creds.where(F.col("year") <= last_year))
    spine = (yearly.groupBy("actorid").agg(F.min("year").alias("first_year"))
                   .select("actorid", F.explode(period_spine(F.col("first_year"), F.lit(last_year)))
                           .alias("current_year")))
    joined = spine.join(yearly.withColumnRenamed("year", "current_year"),
                        ["actorid", "current_year"], "left")
    w = (Window.partitionBy("actorid").orderBy("current_year")
         .rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(
        F.last("year_actor", ignorenulls=True).over(w).alias("actor"),
        "actorid",
        F.flatten(F.collect_list("year_films").over(w)).alias("films"),
        F.last("year_class", ignorenulls=True).over(w).alias("quality_class"),
        F.col("year_films").isNotNull().alias("is_active"),
        F.col("current_year").cast("int").alias("current_year"),
    )


def cumulate_step(prev: DataFrame, creds: DataFrame, year: int) -> DataFrame:
    """Advance the snapshot of ``year - 1`` by the credits of ``year``.

    Active actors append this year's films and are reclassified from this year's ratings;
    idle actors keep their films and class with ``is_active`` false.  The yearly aggregate
    runs before the full join, so only one row per active actor meets the previous table.
    ``creds`` may be the raw credits: copies share their year, so filtering the year before
    deduplicating keeps the step's read to one year.
    """
    this = yearly_credits(credits(creds.where(F.col("year") == year))).alias("t")
    p = prev.alias("p")
    joined = p.join(this, F.col("p.actorid") == F.col("t.actorid"), "full")
    active = F.col("t.actorid").isNotNull()
    return joined.select(
        F.when(active, F.col("t.year_actor")).otherwise(F.col("p.actor")).alias("actor"),
        F.coalesce(F.col("t.actorid"), F.col("p.actorid")).alias("actorid"),
        F.concat(F.coalesce(F.col("p.films"), F.array()), F.coalesce(F.col("t.year_films"), F.array()))
         .alias("films"),
        F.when(active, F.col("t.year_class")).otherwise(F.col("p.quality_class")).alias("quality_class"),
        active.alias("is_active"),
        F.lit(year).cast("int").alias("current_year"),
    )


def build_snapshot_table(spark: SparkSession, tables_dir: str, last_year: int = LAST_YEAR) -> str:
    """Write the snapshot table partitioned by ``current_year`` and return its path.

    Years before ``last_year`` come from the one-pass backfill; ``last_year`` itself is a
    daily-style step from the stored previous partition, the way the table is maintained.
    """
    raw = read_table(spark, tables_dir, "actor_films")
    path = new_run_dir(spark, "actors") + "/actors"
    overwrite_partitions(cumulate_backfill(credits(raw), last_year - 1), path, ["current_year"])
    advance_snapshot(spark, path, raw, last_year)
    return path


def advance_snapshot(spark: SparkSession, path: str, creds: DataFrame, year: int) -> None:
    # ``creds`` may be raw or deduplicated credits; the step deduplicates the one year it reads.
    """Rewrite the ``year`` partition from the stored ``year - 1`` partition; reruns replace it."""
    prev = spark.read.parquet(path).where(F.col("current_year") == year - 1)
    overwrite_partitions(cumulate_step(prev, creds, year), path, ["current_year"])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def actors_cumulative_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cumulative actor dimension, every year from each actor's first credit to 2021."""
    return read_snapshot(spark, build_snapshot_table(spark, tables_dir))


def history_backfill(snapshot: DataFrame, as_of: int) -> DataFrame:
    hist = scd2_backfill(snapshot, ["actorid"], "current_year", ["quality_class", "is_active"],
                         as_of, carry=["actor"])
    return hist.select(*HISTORY_COLUMNS)


def actors_history_scd_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of quality class and activity as of 2021, written partitioned by as-of year."""
    snap = read_snapshot(spark, build_snapshot_table(spark, tables_dir))
    path = new_run_dir(spark, "actors_history") + "/actors_history_scd"
    overwrite_partitions(history_backfill(snap, LAST_YEAR), path, ["current_year"])
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def actors_history_scd_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2021 history derived from the stored 2020 history and the 2021 snapshot rows."""
    snap = read_snapshot(spark, build_snapshot_table(spark, tables_dir))
    path = new_run_dir(spark, "actors_history") + "/actors_history_scd"
    overwrite_partitions(history_backfill(snap, LAST_YEAR - 1), path, ["current_year"])
    prior = spark.read.parquet(path).where(F.col("current_year") == LAST_YEAR - 1)
    current = snap.where(F.col("current_year") == LAST_YEAR)
    nxt = scd2_advance(prior, current, ["actorid"], ["quality_class", "is_active"], LAST_YEAR,
                       carry=["actor"])
    overwrite_partitions(nxt.select(*HISTORY_COLUMNS), path, ["current_year"])
    return (spark.read.parquet(path).where(F.col("current_year") == LAST_YEAR)
                 .select(*HISTORY_COLUMNS))


def explode_films(snapshot: DataFrame) -> DataFrame:
    """Turn cumulative film arrays back into one row per credit."""
    return snapshot.select("actorid", F.inline("films")).select(
        "actorid", "filmid", "film", "year", "votes", "rating")


def actor_films_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2021 snapshot exploded back into credits; equals the distinct source credits."""
    snap = read_snapshot(spark, build_snapshot_table(spark, tables_dir))
    return explode_films(snap.where(F.col("current_year") == LAST_YEAR))


def film_credits_with_class_at_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each credit with the actor's quality class valid in the film's year (point-in-time join)."""
    creds = credits(read_table(spark, tables_dir, "actor_films")).select("actorid", "filmid", "year")
    hist = actors_history_scd_backfill(spark, tables_dir).alias("h")
    c = creds.alias("c")
    on = ((F.col("c.actorid") == F.col("h.actorid"))
          & F.col("c.year").between(F.col("h.start_date"), F.col("h.end_date")))
    return c.join(hist, on, "inner").select(
        "c.actorid", "c.filmid", "c.year", "h.quality_class", "h.is_active")


# DuckDB statements computing the same results independently, over the source tables
# registered as views under their own names.

_ACTOR_YEARS_SQL = """
WITH c AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films),
y AS (
  SELECT actorid, year, min(rtrim(actor)) AS nm,
         CASE WHEN avg(rating) > 8 THEN 'star' WHEN avg(rating) > 7 THEN 'good'
              WHEN avg(rating) > 6 THEN 'average' ELSE 'bad' END AS cls
  FROM c GROUP BY actorid, year),
sp AS (
  SELECT actorid, unnest(range(min(year), {last} + 1))::INT AS cy
  FROM c WHERE year <= {last} GROUP BY actorid),
snap AS (
  SELECT
    (SELECT nm FROM y WHERE y.actorid = sp.actorid AND y.year <= sp.cy ORDER BY y.year DESC LIMIT 1) AS actor,
    sp.actorid,
    (SELECT list({{'year': year, 'filmid': filmid, 'film': film, 'votes': votes, 'rating': rating}}
                 ORDER BY year, filmid)
       FROM c WHERE c.actorid = sp.actorid AND c.year <= sp.cy) AS films,
    (SELECT cls FROM y WHERE y.actorid = sp.actorid AND y.year <= sp.cy ORDER BY y.year DESC LIMIT 1) AS quality_class,
    EXISTS (SELECT 1 FROM y WHERE y.actorid = sp.actorid AND y.year = sp.cy) AS is_active,
    sp.cy AS current_year
  FROM sp)
"""

ACTOR_SNAPSHOT_SQL = _ACTOR_YEARS_SQL.format(last=LAST_YEAR) + "SELECT * FROM snap"

_ACTOR_RUNS_SQL = """,
chg AS (
  SELECT *, CASE WHEN lag(current_year) OVER w = current_year - 1
                  AND lag(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                  AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active THEN 0 ELSE 1 END AS chg
  FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
runs AS (SELECT *, sum(chg) OVER (PARTITION BY actorid ORDER BY current_year) AS run FROM chg),
hist AS (
  SELECT arg_max(actor, current_year) AS actor, actorid, quality_class, is_active,
         min(current_year)::INT AS start_date, max(current_year)::INT AS end_date,
         {last}::INT AS current_year
  FROM runs GROUP BY actorid, run, quality_class, is_active)
"""

ACTOR_HISTORY_SQL = (_ACTOR_YEARS_SQL.format(last=LAST_YEAR)
                     + _ACTOR_RUNS_SQL.format(last=LAST_YEAR) + "SELECT * FROM hist")

ACTOR_CREDITS_SQL = """
SELECT DISTINCT actorid, filmid, film, year, votes, rating FROM actor_films WHERE year <= 2021
"""

FILM_CREDIT_CLASS_SQL = (_ACTOR_YEARS_SQL.format(last=LAST_YEAR)
                         + _ACTOR_RUNS_SQL.format(last=LAST_YEAR) + """
SELECT c.actorid, c.filmid, c.year, h.quality_class, h.is_active
FROM (SELECT DISTINCT ON (actorid, filmid) actorid, filmid, year FROM actor_films) c
JOIN hist h ON c.actorid = h.actorid AND c.year BETWEEN h.start_date AND h.end_date
""")
