"""Profit of orders with refunds, repeated lines and missing values."""

import datetime as dt

from tablecraft.plans import orders
from tests.oracle import assert_matches_sql


def test_matches_sql(spark, small):
    assert_matches_sql(orders.kpi_profit_rollup(spark, small), small, orders.KPI_PROFIT_ROLLUP_SQL)


def test_refund_keeps_its_cost_and_repeats_count_once(spark):
    # Made-up order: two pieces sold at 10 off 10%, one piece refunded, each costing 3.
    lines = spark.createDataFrame(
        [(1, 7, 1, 2.0, 20.0, 0.1, "N"), (1, 7, 1, 2.0, 20.0, 0.1, "N"), (1, 7, 2, 1.0, 10.0, 0.0, "R"),
         (1, 7, 3, None, 10.0, 0.0, "N"), (2, 7, 1, 1.0, 10.0, 0.0, None), (3, 8, 1, 1.0, 10.0, 0.0, "N")],
        "l_orderkey long, l_partkey long, l_linenumber int, l_quantity double, l_extendedprice double, "
        "l_discount double, l_returnflag string")
    sold = spark.createDataFrame([(1, dt.datetime(2023, 5, 31, 23, 59)), (2, None), (3, dt.datetime(2023, 6, 1))],
                                 "o_orderkey long, o_orderdate timestamp_ntz")
    parts = spark.createDataFrame([(7, 3.0), (8, None)], "p_partkey long, p_retailprice double")
    rows = orders.order_profits(lines, sold, parts).collect()
    assert [(r.order_id, r.revenue, r.cost, r.order_date) for r in rows] == [(1, 18.0, 9.0, dt.date(2023, 5, 31))]


def test_ledger_matches_sql(spark, small):
    assert_matches_sql(orders.unit_economics_ledger(spark, small), small, orders.UNIT_ECONOMICS_LEDGER_SQL)


def test_refunded_line_leaves_nothing_to_pay(spark):
    # Made-up lines: one refunded, one kept; the order is unknown.
    lines = spark.createDataFrame([(1, 100.0, 0.1, 0.5, "R"), (1, 10.0, 0.0, 0.0, None)],
                                  "l_orderkey long, l_extendedprice double, l_discount double, l_tax double, l_returnflag string")
    known = spark.createDataFrame([], "o_orderkey long, o_custkey long, o_orderdate date")
    found = {r.category: (r.lines, round(r.amount, 6)) for r in orders.ledger_entries(lines, known).collect()}
    assert found == {"price": (2, 110.0), "coupon": (2, -10.0), "tax": (2, 45.0), "credit": (1, -135.0)}
