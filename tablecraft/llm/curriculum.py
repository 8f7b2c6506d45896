"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight that changes linearly over training.  Its integral sets how many words
the source contributes in all; the share of the integral up to a moment sets how many of them are
due by then.  Inverting that cumulative demand gives each document its training position, and
sorting by position gives the training order.

A source never repeats more than ``max_repeats`` times: its target stops there, and the excess goes
to the other sources by weight.

Defined results: a NULL source is a source of its own, sorted last; documents without words are
taken as often as their source's documents are at least; an empty table gives no rows.  Rows that
repeat an id share the earliest of its positions.  Texts may be of any length; only their number of
words counts.  New columns whose names are taken get an underscore.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.llm.common import WORD, fresh_name, read_table, running_totals
from tablecraft.runtime import new_run_dir

#: Weights at the start and at the end of training, dealt to the sources in order, over and over;
#: their means are 5, 2 and 1: the heavy sources fade out while the light ones grow.
SCHEDULE = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3
ROWS_PER_BUCKET = 100_000


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source from (source, size): its words, weights over time and target words.

    Sources are filled in order of the level at which they reach their limit.  At each one, the
    words not yet given to full sources are shared by the weights not yet full; the first source
    that this level doesn't fill fixes the level for all after it.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in schedule])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("w", F.get(pairs, F.pmod(rank, F.lit(len(schedule)))))
             .withColumn("weight", (F.col("w.start") + F.col("w.end")) / 2)
             .withColumn("most", F.col("source_size") * F.lit(float(max_repeats))))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = (filling.rowsBetween(Window.unboundedPreceding, -1),
                    filling.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (everything - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    table = table.withColumn("level", level)
    fixed = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(
        Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (table.withColumn("fixed", fixed)
            .select("source", "source_size", F.col("w.start").alias("w0"), F.col("w.end").alias("w1"),
                    F.least(F.col("most"), F.coalesce("fixed", F.lit(float("inf"))) * F.col("weight")).alias("target")))


def moment(share: Column, w0: Column, w1: Column) -> Column:
    """When, from 0 to 1, a source with weight ``w0`` to ``w1`` has delivered ``share`` of its words.

    Solves w0 t + (w1 - w0) t^2 / 2 = share (w0 + w1) / 2 in the form that also holds for w0 = w1.
    """
    due = share * (w0 + w1)
    return F.when(due <= 0, 0.0).otherwise(due / (w0 + F.sqrt(w0 * w0 + (w1 - w0) * due)))


def training_plan(sizes: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add to (doc_id, source, size) the source's target and the document's training ``positions``.

    A source is read round after round in a fixed shuffled order.  Whole rounds take every
    document; the last one stops at the document in which the target is reached.  ``sizes`` is
    read several times and should be a stored table.
    """
    parts = max(1, sizes.count() // ROWS_PER_BUCKET)
    rows = (sizes.withColumn("_key", F.xxhash64("source"))
            .withColumn("_order", F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 40)))
            .withColumn("_part", F.floor(F.col("_order") * parts / float(1 << 40))))
    placed = running_totals(rows, "_key", "_part", [F.col("_order"), F.col("doc_id"), F.col("size")], {"_before": "size"})
    targets = source_targets(sizes, schedule, max_repeats).withColumnRenamed("source", "_source")
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    middle = F.col("_before") + F.col("size") / 2
    # Rounds whose copy of this document has its middle within the target.
    rounds = F.ceil((F.col("target") - middle) / F.greatest(F.col("source_size"), F.lit(1)))
    copies = F.when(F.col("source_size") == 0, 1).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(max_repeats), rounds))).cast("int")
    at = F.transform(
        F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>")),
        lambda k: moment(F.least(F.lit(1.0), (k * F.col("source_size") + middle)
                                 / F.greatest(F.col("target"), F.lit(1e-9))), F.col("w0"), F.col("w1")))
    return joined.select(*sizes.columns, "source_size", "target", at.alias("positions"))


def stored_sizes(docs: DataFrame) -> DataFrame:
    path = new_run_dir(docs.sparkSession, "curriculum")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    docs.select("doc_id", "source", size.alias("size")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the curriculum takes each document, and when."""
    plan = training_plan(stored_sizes(read_table(spark, tables_dir, "documents")))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("positions")).alias("taken"), "source", "positions")


def in_training_order(docs: DataFrame) -> DataFrame:
    """The documents as the curriculum takes them, repeats included, sorted by training position.

    Stored files may be read in any order, so the rows keep their ``position`` (0 to 1); sorting by it
    and then by doc_id restores the training order.
    """
    key, positions, position = (fresh_name(docs, n) for n in ("plan_id", "positions", "position"))
    plan = (training_plan(stored_sizes(docs)).groupBy(F.col("doc_id").alias(key))
            .agg(F.min("positions").alias(positions)))
    return (docs.join(plan, F.col("doc_id").eqNullSafe(F.col(key)))
            .select(*docs.columns, F.explode(positions).alias(position)).orderBy(position, "doc_id"))
