"""Readouts of experiments: growth and conversion per arm, with the significance of their difference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.functions.numbers import safe_ratio
from tablecraft.functions.web import url_path
from tablecraft.plans.quality_checks import SQL_PATH
from tablecraft.plans.web_common import SQL_SIGNED_IN, signed_in_rows

CONTROL, TREATMENT = "control", "treatment"
CONVERSION_PATH = "/checkout/complete"


def parity_arm(user: Column) -> Column:
    """The arm of a user where no experiment is recorded: even ids are the control group."""
    return F.when(F.pmod(user, F.lit(2)) == 0, CONTROL).otherwise(TREATMENT)


def daily_readout(users: DataFrame) -> DataFrame:
    """Per date and arm, users exposed and converted so far and the z-score of the two arms' rates.

    ``users`` has one row per user: arm, exposed and converted (dates; converted may be NULL) and
    last_seen.  Users are counted once per day; the running totals go over the calendar alone.
    """
    step = F.explode(F.array(F.struct(F.col("exposed").alias("date"), F.lit(1).alias("new"), F.lit(0).alias("won")),
                             F.struct(F.col("converted").alias("date"), F.lit(0).alias("new"), F.lit(1).alias("won"))))
    steps = (users.select("arm", step.alias("s")).where(F.col("s.date").isNotNull())
             .groupBy("arm", "s.date").agg(F.sum("s.new").alias("new_users"), F.sum("s.won").alias("won")))
    span = users.agg(F.min("exposed").alias("start"), F.max("last_seen").alias("end"))
    days = (span.select(F.explode(F.sequence("start", "end")).alias("date"))
            .select("date", F.explode(F.array(F.lit(CONTROL), F.lit(TREATMENT))).alias("arm")))
    so_far = Window.partitionBy("arm").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(steps, ["date", "arm"], "left").select(
        "date", "arm", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        F.coalesce(F.sum("new_users").over(so_far), F.lit(0)).alias("users_exposed"),
        F.coalesce(F.sum("won").over(so_far), F.lit(0)).alias("users_converted"))
    totals = totals.withColumn("conversion_rate", safe_ratio(F.col("users_converted"), F.col("users_exposed")))

    same_day = Window.partitionBy("date")
    control = {c: F.max(F.when(F.col("arm") == CONTROL, F.col(c))).over(same_day)
               for c in ("users_exposed", "users_converted", "conversion_rate")}
    exposed = control["users_exposed"] + F.col("users_exposed")
    both = safe_ratio(control["users_converted"] + F.col("users_converted"), exposed)
    spread = both * (1 - both) * (safe_ratio(F.lit(1), F.col("users_exposed")) + safe_ratio(F.lit(1), control["users_exposed"]))
    z = safe_ratio(F.col("conversion_rate") - control["conversion_rate"], F.sqrt(spread))
    return totals.select("*", F.when(F.col("arm") == TREATMENT, z).alias("z_score"))


def experiment_daily_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure and checkout conversion of signed-in users per arm and day."""
    converted = F.min(F.when(url_path() == CONVERSION_PATH, F.col("date")))
    users = signed_in_rows(spark, tables_dir).groupBy("user_id").agg(
        F.min("date").alias("exposed"), converted.alias("converted"), F.max("date").alias("last_seen"))
    return daily_readout(users.withColumn("arm", parity_arm(F.col("user_id"))))


# DuckDB statement computing the same result independently.
EXPERIMENT_DAILY_READOUT_SQL = f"WITH {SQL_SIGNED_IN}," + f"""
u AS (SELECT user_id, CASE WHEN user_id % 2 = 0 THEN 'control' ELSE 'treatment' END AS arm, min(date) AS e,
             min(date) FILTER ({SQL_PATH} = '/checkout/complete') AS c FROM si GROUP BY user_id),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM si),
t AS (SELECT cal.date, a.arm, (SELECT count(*) FROM u WHERE u.arm = a.arm AND e = cal.date) AS new_users,
             (SELECT count(*) FROM u WHERE u.arm = a.arm AND e <= cal.date) AS n,
             (SELECT count(*) FROM u WHERE u.arm = a.arm AND c <= cal.date) AS k
      FROM cal CROSS JOIN (VALUES ('control'), ('treatment')) a(arm)),
j AS (SELECT t.*, o.n AS cn, o.k AS ck, (t.k + o.k) / nullif(t.n + o.n, 0)::DOUBLE AS p
      FROM t JOIN t o ON o.date = t.date AND o.arm = 'control')
SELECT date, arm, new_users, n AS users_exposed, k AS users_converted, k / nullif(n, 0)::DOUBLE AS conversion_rate,
       CASE WHEN arm = 'treatment' AND n > 0 AND cn > 0 AND p > 0 AND p < 1
            THEN (k / n - ck / cn) / sqrt(p * (1 - p) * (1 / n + 1 / cn)) END AS z_score
FROM j
"""
