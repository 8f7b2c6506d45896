"""Invariants the reports must satisfy whatever the data."""

from pyspark.sql import functions as F

from tablecraft.plans import basketball, orders, web_analytics


def test_orders_and_months_add_up_to_quarters(spark, small):
    df = orders.kpi_profit_rollup(spark, small)
    measures = ("orders", "revenue", "cost", "profit")
    sums = df.groupBy("level", F.trunc("period_start", "quarter").alias("quarter")).agg(*[F.sum(m).alias(m) for m in measures])
    found = {(r.level, r.quarter): [r[m] for m in measures] for r in sums.collect()}
    quarters = {q: v for (level, q), v in found.items() if level == "quarter"}
    assert quarters
    for (_, quarter), values in found.items():
        assert all(abs(a - b) <= 1e-9 * max(1, abs(b)) + 1e-3 for a, b in zip(values, quarters[quarter], strict=True))


def test_first_cohort_week_retains_everyone(spark, small):
    df = web_analytics.user_retention_cohorts(spark, small)
    assert df.where((F.col("weeks_since") == 0) & (F.col("retention") != 1.0)).count() == 0
    assert df.where(F.col("active_users") > F.col("cohort_size")).count() == 0


def test_monthly_browser_shares_sum_to_one(spark, small):
    df = web_analytics.browser_share_shift(spark, small)
    sums = df.groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_dashboard_levels_add_up(spark, small):
    df = web_analytics.traffic_dashboard_mart(spark, small)
    total = df.where(F.col("level") == "date").select("date", F.col("hits").alias("t"))
    for level in ("date_host", "date_country"):
        part = df.where(F.col("level") == level).groupBy("date").agg(F.sum("hits").alias("p"))
        assert part.join(total, "date", "full").where(~F.col("p").eqNullSafe(F.col("t"))).count() == 0


def test_funnel_never_grows_and_activity_is_consistent(spark, small):
    steps = [r.users_reached for r in web_analytics.signup_funnel(spark, small).orderBy("step_no").collect()]
    assert steps == sorted(steps, reverse=True)
    dau = web_analytics.daily_monthly_active_users(spark, small)
    assert dau.where((F.col("dau") > F.col("mau")) | (F.col("stickiness") > 1)).count() == 0


def test_transition_counts_cover_players_seen_so_far(spark, small):
    summary = basketball.player_transition_summary(spark, small)
    firsts = (basketball.player_state_transitions(spark, small).where(F.col("state") == "New")
              .groupBy("season").agg(F.count(F.lit(1)).alias("n")))
    seen = {}
    total = 0
    for r in sorted(firsts.collect()):
        total += r.n
        seen[r.season] = total
    for r in summary.collect():
        counted = (r.new_players + r.continued_players + r.retired_players + r.stayed_retired_players
                   + r.returned_players)
        assert counted == max(v for s, v in seen.items() if s <= r.season)
