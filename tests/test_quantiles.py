import random

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.quantiles import exact_percentiles


@pytest.mark.parametrize("final_rows,bins", [(200_000, 1024), (3, 4), (1, 2)])
def test_exact_percentiles_match_spark_percentile(spark, final_rows, bins):
    rnd = random.Random(7)
    rows = [("a", rnd.random() * 1000) for _ in range(3000)] + [("a", 0.0)] * 2000
    rows += [("b", float(i % 5)) for i in range(11)] + [("c", 42.0)] + [("d", None)]
    rows += [("e", rnd.choice([1.0, 2.0, 1e9]) + rnd.random() * 1e-6) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90) for r in
           exact_percentiles(df, ["g"], "v", [0.5, 0.9], bins=bins, final_rows=final_rows).collect()}
    want = {r.g: (r.a, r.b) for r in df.where(F.col("v").isNotNull()).groupBy("g").agg(
        F.percentile("v", 0.5).alias("a"), F.percentile("v", 0.9).alias("b")).collect()}
    assert set(got) == set(want)
    for k in want:
        for x, y in zip(got[k], want[k]):
            assert x == pytest.approx(y, rel=1e-12, abs=1e-12), k
