"""Connected components of a link table, without bringing links or components to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablecraft.runtime import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """From (a, b) links to (node, component), where a component is named by its smallest node.

    Each round, a node takes the smallest label among its own and its neighbours', and then the
    label of that label's node, so that distances to the smallest node shrink at least by half.
    Rounds are written to the shared folder, which keeps the lineage short.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("component"))
    turn, changed = 0, True
    while changed:
        labels.write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        near = both.join(now, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        best = now.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("best"), "component")
        of = now.select(F.col("node").alias("best"), F.col("component").alias("beyond"))
        labels = best.join(of, "best").select("node", F.least("best", "beyond").alias("component"),
                                              F.col("component").alias("old"))
        labels.write.parquet(f"{folder}/{turn}-next")
        labels = spark.read.parquet(f"{folder}/{turn}-next")
        changed = not labels.where("component != old").isEmpty()
        labels = labels.select("node", "component")
        turn += 1
    return labels
