"""Quality classifier: boosted trees over statistics of a text.

Every text is read once, for its statistics, which are stored.  The trees learn from at most
``TRAINING_ROWS`` labelled rows, drawn by a hash of the id; every document is scored.

Defined results: missing and empty texts have all statistics 0 and are scored by them.  A label that is
NULL, or that names no document, teaches nothing; of several labels of an id the highest counts.  Without
labels of both classes, every score is the smoothed share of label 1.  Repeated rows are scored alike.
Texts may be of any length.  Columns other than id and text play no part, whatever their names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecraft.llm.boosted_trees import Trees, train
from tablecraft.llm.common import read_table
from tablecraft.runtime import new_run_dir

TRAINING_ROWS = 20_000
PREDICT_FROM = 0.3
ROWS_AT_ONCE = 1000

STATISTICS = ("log_words", "chars_per_word", "longest_word", "distinct_words_share", "top_word_share",
              "repeated_neighbours_share", "distinct_lines_share", "words_per_line", "symbols_per_word", "marks_per_word",
              "stops_per_word", "digits_share", "capitals_share", "non_ascii_share", "control_share")
#: Sets of bytes that are counted together: symbols, marks, stops, digits, capitals, non-ASCII, control characters.
_KINDS = np.array([[b in kind for b in range(256)] for kind in (
    b"#*$%&|<>=~^_{}[]\\@+", b"!?", b".,;:", range(48, 58), range(65, 91), range(128, 256),
    [*range(9), 11, 12, *range(14, 32), 127])], np.int64)


def statistics(text: bytes | None) -> list[float]:
    """The values of ``STATISTICS`` for a UTF-8 text."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    n, n_bytes = len(words), len(text)
    lines = [x for x in text.split(b"\n") if x]
    symbols, marks, stops, digits, capitals, foreign, control = (
        _KINDS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)).tolist()
    counted = Counter(words)
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    return [math.log1p(n), sum(map(len, words)) / n, min(max(map(len, counted)), 1000), len(counted) / n,
            max(counted.values()) / n, neighbours / n, len(set(lines)) / len(lines), n / len(lines), symbols / n, marks / n,
            stops / n, digits / n_bytes, capitals / n_bytes, foreign / n_bytes, control / n_bytes]


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id and ``statistics``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = [statistics(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.float64()))],
                                                 names=["doc_id", "statistics"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary"))
    return rows.mapInArrow(run, "doc_id long, statistics array<double>")


def learn(described: DataFrame, labels: DataFrame, label: str, max_rows: int = TRAINING_ROWS) -> Trees:
    """Train on labelled rows of ``text_statistics``: all of them, or about ``max_rows`` drawn by a hash."""
    marked = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    rows = described.join(marked, "doc_id")
    share = max_rows / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    drawn = rows.select("doc_id", "statistics", "label").toArrow().sort_by("doc_id")
    x = drawn["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    return train(x, drawn["label"].to_numpy())


def with_scores(described: DataFrame, trees: Trees) -> DataFrame:
    """Replace the statistics by ``score``, the probability of label 1."""
    kept = [c for c in described.columns if c != "statistics"]
    kinds = ", ".join(f"`{c}` {described.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(trees.scores(x))],
                                             names=[*kept, "score"])

    return described.mapInArrow(run, f"{kinds}, score double")


def _held_out(doc_id: str = "doc_id") -> Column:
    """One id in five, drawn by its checksum, teaches nothing and shows how good the scores are."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the ``labels`` table without the held-out ids."""
    path = new_run_dir(spark, "quality_classifier") + "/statistics"
    text_statistics(read_table(spark, tables_dir, "documents")).write.parquet(path)
    described = spark.read.parquet(path).withColumn("held_out", _held_out())
    trees = learn(described.where(~F.col("held_out")), read_table(spark, tables_dir, "labels"), "quality")
    return with_scores(described, trees).withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))
