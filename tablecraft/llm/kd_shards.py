"""Sharding: a k-d tree over document metadata whose leaves hold near-equal bytes.

Each node is split at the weighted median of its widest metadata dimension; a node that stands for
an odd number of shards is cut in proportion.  Medians are found for all nodes of a level at once
by narrowing histograms, so every step is one aggregate and only bin sums reach the driver.

Ties are cut as well: a row's place in a dimension is its value followed by a hash of its id, so a
source or a group of copies that holds a third of all rows is spread evenly.

Defined results: NULL metadata sorts first, a NULL text has no bytes beyond the fixed overhead, and
an empty table gives no rows.  With fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.llm.common import read_table, running_totals
from tablecraft.runtime import new_run_dir

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16
#: A place in a dimension has 36 bits: 18 of the value, 18 of the id's hash; each histogram reads 12.
VALUE_BITS, TIE_BITS, STEP_BITS = 18, 18, 12
#: Rows numbered by one task.
ROWS_PER_BUCKET = 100_000


def place(value: Column, low: float, high: float, tie: Column) -> Column:
    """Where a number lies between ``low`` and ``high``, ties told apart by ``tie``."""
    top = (1 << VALUE_BITS) - 1
    scaled = F.floor((value.cast("double") - low) / max(high - low, 1e-9) * top)
    return F.coalesce(scaled, F.lit(0)).cast("long") * (1 << TIE_BITS) + tie


def category(value: Column) -> Column:
    """A number that keeps equal categories together."""
    return F.pmod(F.xxhash64(value), F.lit(1 << VALUE_BITS)).cast("double")


def kd_shards(rows: DataFrame, row_id: str, weight: str, dimensions: list[str], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` to a narrow table with numeric ``dimensions``.

    Give the number of ``shards``, or ``target_bytes`` for each.
    """
    total, *ends = rows.agg(F.sum(weight), *[f(F.col(d).cast("double")) for d in dimensions for f in (F.min, F.max)]).first()
    shards = shards or max(1, math.ceil((total or 0) / target_bytes))
    tie = F.pmod(F.xxhash64(F.lit(7), F.col(row_id)), F.lit(1 << TIE_BITS))
    tree = rows.withColumn("_at", F.array(*[
        place(F.col(d), ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0, tie) for i, d in enumerate(dimensions)]))
    tree = _stored(tree.withColumn("shard", F.lit(0)))
    leaves = {0: shards}  # first shard of a node: how many shards it stands for
    while any(n > 1 for n in leaves.values()):
        cuts = _medians(tree, weight, {k: n for k, n in leaves.items() if n > 1})
        axis = F.array(*[F.lit(cuts[k][0] if k in cuts else 0) for k in range(shards)])
        cut = F.array(*[F.lit(cuts[k][1] if k in cuts else 1 << 62) for k in range(shards)])
        right = F.array(*[F.lit(leaves.get(k, 1) // 2) for k in range(shards)])
        beyond = F.get(F.col("_at"), F.get(axis, F.col("shard"))) >= F.get(cut, F.col("shard"))
        tree = _stored(tree.withColumn(
            "shard", F.col("shard") + F.when(beyond, F.get(right, F.col("shard"))).otherwise(0)))
        leaves = {k + d: m for k, n in leaves.items()
                  for d, m in (((0, n // 2), (n // 2, n - n // 2)) if n > 1 else ((0, n),))}
    return tree.drop("_at")


def _stored(tree: DataFrame) -> DataFrame:
    """Each level is written, so that the next one neither repeats nor nests the levels above it."""
    path = new_run_dir(tree.sparkSession, "kd_shards") + "/level"
    tree.write.parquet(path)
    return tree.sparkSession.read.parquet(path)


def _medians(tree: DataFrame, weight: str, nodes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each node its widest dimension and the place that splits its bytes in proportion."""
    bits = VALUE_BITS + TIE_BITS - STEP_BITS
    inside = tree.where(F.col("shard").isin(list(nodes)))
    first = (inside.select("shard", weight, F.posexplode("_at").alias("d", "p"))
             .groupBy("shard", "d", F.shiftright("p", bits).alias("bin")).agg(F.sum(weight).alias("w")).collect())
    cuts, wanted = {}, {}
    for k, n in nodes.items():
        bins = [r for r in first if r["shard"] == k]
        if not bins:
            continue
        spread = {}
        for r in bins:
            low, high = spread.get(r["d"], (r["bin"], r["bin"]))
            spread[r["d"]] = min(low, r["bin"]), max(high, r["bin"])
        widest = max(spread, key=lambda d: (spread[d][1] - spread[d][0], -d))
        own = sorted((r["bin"], r["w"]) for r in bins if r["d"] == widest)
        wanted[k] = sum(w for _, w in own) * (n // 2) / n
        cuts[k] = widest, *_bin_of(own, wanted[k])
    while bits and cuts:
        bits = max(0, bits - STEP_BITS)
        shift = bits + STEP_BITS
        axis = F.create_map(*[F.lit(x) for k, c in cuts.items() for x in (k, c[0])])
        head = F.create_map(*[F.lit(x) for k, c in cuts.items() for x in (k, c[1])])
        found = (inside.select("shard", weight, F.get(F.col("_at"), axis[F.col("shard")]).alias("p"))
                 .where(F.shiftright("p", shift) == head[F.col("shard")])
                 .groupBy("shard", F.shiftright("p", bits).alias("bin")).agg(F.sum(weight).alias("w")).collect())
        for k, (d, _, before) in cuts.items():
            own = sorted((r["bin"], r["w"]) for r in found if r["shard"] == k)
            b, under = _bin_of(own, wanted[k] - before)
            cuts[k] = d, b, before + under
        last = {k: next(r["w"] for r in found if (r["shard"], r["bin"]) == (k, c[1])) for k, c in cuts.items()}
    # The row at the median goes to the side that it leaves more even.
    return {k: (d, b + (wanted[k] - before > last[k] / 2)) for k, (d, b, before) in cuts.items()}


def _bin_of(bins: list[tuple[int, int]], wanted: float) -> tuple[int, int]:
    """The bin in which the running weight reaches ``wanted``, and the weight before it."""
    before = 0
    for b, w in bins:
        if before + w >= wanted:
            return b, before
        before += w
    return bins[-1][0], before - bins[-1][1]


def with_slots(sharded: DataFrame, row_id: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps; no task numbers a whole large shard."""
    parts = max(1, sharded.count() // ROWS_PER_BUCKET)
    rows = (sharded.withColumn("_one", F.lit(1).cast("long"))
            .withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(parts))))
    return running_totals(rows, "shard", "_part", [F.col(row_id)], {"slot": "_one"}).drop("_one", "_part")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents into ``shards`` of near-equal bytes by language, source, length and id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    path = new_run_dir(spark, "kd_shards")
    (read_table(spark, tables_dir, "documents")
     .select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
             F.crc32(text.cast("binary")).alias("text_crc32"), category(F.col("source")).alias("source"),
             category(F.col("lang")).alias("lang"), F.log1p(F.length(text)).alias("length"),
             F.col("doc_id").cast("double").alias("age"))
     .write.parquet(f"{path}/metadata"))
    kd_shards(spark.read.parquet(f"{path}/metadata"), "doc_id", "size", ["source", "lang", "length", "age"],
              shards).write.parquet(f"{path}/sharded")
    return with_slots(spark.read.parquet(f"{path}/sharded"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
