"""Profit of orders, for experiments (per order) and investors (per month and quarter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.runtime import new_run_dir
from tablecraft.sources import read_table

REFUNDED = "R"


def order_profits(lines: DataFrame, orders: DataFrame, parts: DataFrame) -> DataFrame:
    """Revenue and cost per order, from its distinct lines.

    A refunded line brings no revenue but keeps its cost.  The part's retail price stands for the
    cost of one piece.  Lines without quantity, price, discount, part price or order date don't count.
    """
    priced = parts.where(F.col("p_retailprice").isNotNull()).select(
        F.col("p_partkey").alias("l_partkey"), "p_retailprice")
    dated = orders.where(F.col("o_orderdate").isNotNull()).select(
        F.col("o_orderkey").alias("order_id"), F.to_date("o_orderdate").alias("order_date"))
    revenue = F.when(F.col("l_returnflag") == REFUNDED, 0.0).otherwise(
        F.col("l_extendedprice") * (1 - F.col("l_discount")))
    per_order = (lines.distinct().dropna(subset=["l_quantity", "l_extendedprice", "l_discount"])
                 .join(priced, "l_partkey")
                 .groupBy(F.col("l_orderkey").alias("order_id"))
                 .agg(F.sum(revenue).alias("revenue"), F.sum(F.col("l_quantity") * F.col("p_retailprice")).alias("cost")))
    return per_order.join(dated, "order_id")


def kpi_profit_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per order, and the orders' totals per month and quarter."""
    per_order = order_profits(*[read_table(spark, tables_dir, t) for t in ("lineitem", "orders", "part")])
    month, quarter = F.trunc("order_date", "month"), F.trunc("order_date", "quarter")
    order_level = per_order.select(F.lit("order").alias("level"), "order_id", month.alias("period_start"),
                                   F.lit(1).cast("long").alias("orders"), "revenue", "cost")
    # Months are few; the quarters are summed from them.
    months = per_order.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    period = F.explode(F.array(F.struct(F.lit("month").alias("level"), F.col("month").alias("period_start")),
                               F.struct(F.lit("quarter").alias("level"),
                                        F.trunc("month", "quarter").alias("period_start"))))
    periods = (months.select(period.alias("p"), "orders", "revenue", "cost").groupBy("p")
               .agg(*[F.sum(c).alias(c) for c in ("orders", "revenue", "cost")])
               .select("p.level", F.lit(None).cast("long").alias("order_id"), "p.period_start",
                       "orders", "revenue", "cost"))
    profit = F.col("revenue") - F.col("cost")
    return order_level.unionByName(periods).select("*", profit.alias("profit"),
                                                   (profit / F.col("orders")).alias("profit_per_order"))


# DuckDB statement computing the same result independently.
KPI_PROFIT_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT * FROM lineitem),
o AS (SELECT o_orderkey AS order_id, o_orderdate::DATE AS d,
             sum(CASE WHEN l_returnflag IS NOT DISTINCT FROM 'R' THEN 0 ELSE l_extendedprice * (1 - l_discount) END)
               AS revenue,
             sum(l_quantity * p_retailprice) AS cost
      FROM l JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
      WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
        AND o_orderdate IS NOT NULL AND p_retailprice IS NOT NULL
      GROUP BY ALL),
r AS (SELECT 'order' AS level, order_id, date_trunc('month', d)::DATE AS period_start, 1 AS orders, revenue, cost FROM o
      UNION ALL SELECT 'month', NULL, date_trunc('month', d)::DATE, count(*), sum(revenue), sum(cost) FROM o GROUP BY 3
      UNION ALL SELECT 'quarter', NULL, date_trunc('quarter', d)::DATE, count(*), sum(revenue), sum(cost) FROM o GROUP BY 3)
SELECT *, revenue - cost AS profit, (revenue - cost) / orders AS profit_per_order FROM r
"""


PRICED_BY = ["l_extendedprice", "l_discount", "l_tax"]


def ledger_entries(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Price, coupon, tax and credit of each order, from distinct lines that have all three amounts.

    An order's entries add up to what its customer paid in the end; a refunded line is credited in full.
    """
    price, refunded = F.col("l_extendedprice"), F.coalesce(F.col("l_returnflag") == REFUNDED, F.lit(False))
    coupon, tax = -price * F.col("l_discount"), price * (1 - F.col("l_discount")) * F.col("l_tax")
    amounts = {"price": price, "coupon": coupon, "tax": tax, "credit": F.when(refunded, -(price + coupon + tax))}
    per_order = lines.groupBy(F.col("l_orderkey").alias("order_id")).agg(
        *[F.struct(F.lit(name).alias("category"), F.count(a).alias("lines"), F.sum(a).alias("amount")).alias(name)
          for name, a in amounts.items()])
    known = orders.select(F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("customer_id"),
                          F.to_date("o_orderdate").alias("order_date"))
    return (per_order.join(known, "order_id", "left")
            .select("order_id", "customer_id", "order_date", F.inline(F.array(*amounts))).where("lines > 0")
            .select("order_id", "category", "customer_id", "order_date", "lines", "amount"))


def unit_economics_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger by category and, beside it, the lines that can't be priced."""
    root = new_run_dir(spark, "unit_economics")
    lines = read_table(spark, tables_dir, "lineitem").distinct()
    lines.where(" OR ".join(f"{c} IS NULL" for c in PRICED_BY)).write.parquet(f"{root}/unpriced_lines")
    ledger = ledger_entries(lines.dropna(subset=PRICED_BY), read_table(spark, tables_dir, "orders"))
    ledger.write.partitionBy("category").parquet(f"{root}/ledger")
    return spark.read.parquet(f"{root}/ledger").select(ledger.columns)


# DuckDB statement computing the same result independently.
UNIT_ECONOMICS_LEDGER_SQL = """
WITH l AS (SELECT DISTINCT * FROM lineitem
           WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL),
e AS (SELECT l_orderkey, 'price' AS category, l_extendedprice AS a FROM l
      UNION ALL SELECT l_orderkey, 'coupon', -l_extendedprice * l_discount FROM l
      UNION ALL SELECT l_orderkey, 'tax', l_extendedprice * (1 - l_discount) * l_tax FROM l
      UNION ALL SELECT l_orderkey, 'credit', -l_extendedprice * (1 - l_discount) * (1 + l_tax) FROM l
      WHERE l_returnflag = 'R')
SELECT l_orderkey AS order_id, category, o_custkey AS customer_id, o_orderdate::DATE AS order_date,
       count(*) AS lines, sum(a) AS amount
FROM e LEFT JOIN orders ON o_orderkey = l_orderkey GROUP BY ALL
"""
