"""Quality rules: text statistics and a decision list learned from labelled documents.

Sequential covering learns one rule at a time.  A rule is a conjunction of thresholds on text
statistics that marks documents as poor; it is grown on one part of the labelled rows, pruned on
the other, and the rows it covers leave before the next rule is grown.  The finished list is an
ordered Spark conditional expression.  All counting runs as aggregates over the whole labelled
table; only sums per threshold reach the driver.

Defined results: a NULL or empty text has no words and fails the base limits.  Labels that are
NULL, or that name no document, are not used.  Without usable labels the list is empty and only
the base limits decide.  Repeated rows are each judged alike.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecraft.llm.common import fresh_name, read_table, words
from tablecraft.runtime import new_run_dir

#: What rules may test: a share or mean that does not depend on the length of the text.
FEATURES = ("symbols_per_word", "marks_per_word", "repeated_share", "repeated_lines_share", "chars_per_word")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

Condition = tuple[str, bool, float]  # feature, True for "at least", threshold


def with_statistics(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the struct ``name`` with the counts behind the rules.

    A repeated word lies in a three-word window that occurs twice or more in the text; windows
    are found by sorting (hash, position) pairs, so the work is n log n for any text.
    """
    w, g, s, p, t = (fresh_name(docs, f"{name}_{x}") for x in "wgspt")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn(t, body).withColumn(w, words(F.col(text)))
    rows = rows.withColumn(g, F.transform(F.col(w), lambda x: F.xxhash64(x)))
    windows = F.transform(
        F.when(F.size(g) >= 3, F.sequence(F.lit(0), F.size(g) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get(g, i), F.get(g, i + 1), F.get(g, i + 2)).alias("h"), i.alias("i")))
    rows = rows.withColumn(s, F.sort_array(windows))
    twice = F.filter(F.col(s), lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
    rows = rows.withColumn(p, F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        F.col(p), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end")),
        lambda a: a["n"])
    lines = F.filter(F.split(F.col(t), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.concat_ws("", F.col(w))).cast("long").alias("word_chars"),
        F.regexp_count(F.col(t), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(F.col(t), F.lit(r"[!?]")).cast("long").alias("n_marks"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"))
    return rows.select(*docs.columns, counts.alias(name))


def features(stats: Column) -> dict[str, Column]:
    n = F.greatest(stats["n_words"], F.lit(1))
    return {"symbols_per_word": stats["n_symbols"] / n, "marks_per_word": stats["n_marks"] / n,
            "repeated_share": stats["n_repeat_words"] / n,
            "repeated_lines_share": stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
            "chars_per_word": stats["word_chars"] / n}


def base_failed(stats: Column) -> Column:
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]))


def holds(rule: list[Condition], values: dict[str, Column]) -> Column:
    return reduce(and_, [values[f] >= x if at_least else values[f] < x for f, at_least, x in rule], F.lit(True))


def _passed(value: Column, points: list[float]) -> Column:
    """How many of the thresholds the value reaches."""
    return F.size(F.filter(F.array(*[F.lit(x) for x in points]), lambda x: value >= x))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 4, cuts: int = 16,
                min_precision: float = 0.9, min_covered: int = 5) -> list[list[Condition]]:
    """Learn rules that mark poor rows from columns ``FEATURES``, ``poor`` (0/1) and ``prune`` (boolean).

    Thresholds are quantiles of the poor and of the fine rows.  Each growth step is one aggregate
    over every labelled row still uncovered: rows counted per feature and threshold interval.  A
    rule enters the list only when at least ``min_precision`` of what it covers is poor.
    """
    quantiles = labelled.groupBy("poor").agg(*[
        F.percentile_approx(f, [i / cuts for i in range(cuts + 1)], 10_000).alias(f) for f in FEATURES]).collect()
    points = {f: sorted({x for row in quantiles for x in row[f] or []}) for f in FEATURES}
    path = new_run_dir(labelled.sparkSession, "quality_rules") + "/intervals"
    labelled.withColumn("intervals", F.array(*[_passed(F.col(f), points[f]) for f in FEATURES])).write.parquet(path)
    rows = labelled.sparkSession.read.parquet(path)
    values = {f: F.col(f) for f in FEATURES}

    def tally(where: Column) -> tuple[int, int]:
        """(poor, fine) rows."""
        n, p = rows.where(where).agg(F.count("*"), F.coalesce(F.sum("poor"), F.lit(0))).first()
        return p, n - p

    def options(where: Column) -> list[tuple[float, Condition]]:
        """Every threshold test with the information that it gains over ``where``."""
        found = (rows.where(where).select("poor", F.posexplode("intervals").alias("f", "k"))
                 .groupBy("f", "k").agg(F.sum("poor").alias("p"), F.count("*").alias("n")).collect())
        scored = []
        for i, f in enumerate(FEATURES):
            mine = [(r.k, r.p, r.n - r.p) for r in found if r.f == i]
            p0, n0 = sum(r[1] for r in mine), sum(r[2] for r in mine)
            for k, x in enumerate(points[f], 1):
                p, n = sum(r[1] for r in mine if r[0] >= k), sum(r[2] for r in mine if r[0] >= k)
                for at_least, p1, n1 in ((True, p, n), (False, p0 - p, n0 - n)):
                    if p1:
                        gain = p1 * (math.log2(p1 / (p1 + n1)) - math.log2(p0 / (p0 + n0)))
                        scored.append((gain, (f, at_least, float(x))))
        return scored

    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        left = reduce(and_, [~holds(r, values) for r in rules], F.lit(True))
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            gain, best = max(options(left & holds(rule, values) & ~F.col("prune")), key=lambda o: o[0],
                             default=(0, None))
            if gain <= 1e-9:
                break
            rule.append(best)
        if not rule:
            break
        worth = []
        for size in range(1, len(rule) + 1):
            p, n = tally(left & F.col("prune") & holds(rule[:size], values))
            worth.append(((p - n) / (p + n) if p + n else -1, -size))
        rule = rule[:-max(worth)[1]]
        p, n = tally(left & holds(rule, values))
        if p < min_covered or p < min_precision * (p + n):
            break
        rules.append(rule)
    return rules


def rules_from_labels(stats: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn from ``labels`` (doc_id, quality 0/1) over ``stats`` (doc_id, stats).

    Rows that fail the base limits are decided already and teach nothing.
    """
    good = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    named = features(F.col("stats"))
    return learn_rules(stats.where(~base_failed(F.col("stats"))).join(good, "doc_id").select(
        *[named[f].alias(f) for f in FEATURES], (F.col("quality") == 0).cast("int").alias("poor"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune")))


def verdict(stats: Column, rules: list[list[Condition]]) -> Column:
    """True to keep: the base limits first, then the learned rules in order."""
    values = features(stats)
    listed = F.when(base_failed(stats), False)
    for rule in rules:
        listed = listed.when(holds(rule, values), False)
    return listed.otherwise(True)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = new_run_dir(spark, "quality_rules") + "/statistics"
    with_statistics(docs, "text", "stats").select("doc_id", "stats").write.parquet(path)
    stats = spark.read.parquet(path)
    rules = rules_from_labels(stats, read_table(spark, tables_dir, "labels"))
    s = F.col("stats")
    return stats.select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                        "stats.n_repeat_words", base_failed(s).alias("base_failed"), verdict(s, rules).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base limits and the rules learned from ``labels``.

    Each text is counted once, where it is read, and stored with its counts: learning then joins
    the counts alone to the labels, and no text is shuffled.
    """
    name = fresh_name(docs, "stats")
    path = new_run_dir(docs.sparkSession, "quality_rules") + "/counted"
    with_statistics(docs, "text", name).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    rules = rules_from_labels(counted.select("doc_id", F.col(name).alias("stats")), labels)
    return counted.where(verdict(F.col(name), rules)).select(*docs.columns)
