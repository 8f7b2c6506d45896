"""Ranked lexical search: the highest-scoring documents for each item of a query set.

Documents are scored term at a time.  Each task takes its documents block by block and, for each
item, adds up the postings of the rarest term first in one accumulator per document.  Once the terms
still to come cannot lift a new document to the k-th best partial score, no accumulator is created
any more; the existing ones are still updated exactly.  The best of all tasks are ranked at the end.

Texts are read once: the counts of the query terms are stored in the shared folder, and the document
frequencies and the scores come from there.  Only the query set travels to the tasks, in parts of at
most ``QUERY_BYTES`` of text, each with a pass of its own over the documents.

Defined results: missing texts have no terms, and items without a term found have no rows.  Equal rows
of an item count once; its different rows are one item whose terms add up.  Each document row is ranked
by itself, also if it repeats another.  Texts may be of any length.  Ids are whole numbers; columns
other than id and text play no part, whatever their names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecraft.llm.common import read_table
from tablecraft.runtime import new_run_dir

QUERY_BYTES = 32_000_000
ROWS_AT_ONCE = 1000
#: A-Z become a-z; bytes that belong to no term become spaces. All bytes of non-ASCII characters belong to terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters and digits and of all other characters."""
    return text.translate(_FOLD).split() if text else []


def term_counts(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the terms of the vocabulary in it with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                lengths, ends, ids, counts = [], [0], [], []
                for body in part.column(1).to_pylist():
                    found = terms_of(body)
                    mine = Counter(filter(vocabulary.__contains__, found))
                    lengths.append(len(found))
                    ids.extend(map(vocabulary.__getitem__, mine))
                    counts.extend(mine.values())
                    ends.append(len(ids))
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))],
                    names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs; each task sends one sum per term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["term", "df"])

    sums = counted.select("terms").mapInArrow(run, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    found, df = sums.toArrow(), np.zeros(n_terms, np.int64)
    df[found["term"].to_numpy()] = found["df"].to_numpy()
    return df


@dataclass
class Postings:
    """A block of documents by term: ``rows`` and ``impacts`` of term t lie at ``starts[t]:starts[t + 1]``."""

    starts: np.ndarray
    rows: np.ndarray
    impacts: np.ndarray
    peaks: np.ndarray  # the largest impact of each term
    n_rows: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_terms: int, n_docs: int, n_all_terms: int) -> Postings:
        """From rows of ``term_counts``; ``n_docs`` and ``n_all_terms`` describe the whole collection."""
        lengths = batch.column("n").to_numpy()
        terms, tf = batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        rows = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        norm = 25 + 75 * lengths * n_docs // max(n_all_terms, 1)
        order = np.argsort(terms, kind="stable")
        terms, rows, tf = terms[order], rows[order], tf[order]
        impacts = 1_000_000_000 * tf // (1000 * tf + 8 * norm[rows])
        starts, peaks = np.searchsorted(terms, np.arange(n_terms + 1)), np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(starts))
        if len(held):
            peaks[held] = np.maximum.reduceat(impacts, starts[held])
        return cls(starts, rows, impacts, peaks, batch.num_rows)


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def accumulate(block: Postings, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and exact scores of a block's documents that may be among the k best.

    ``terms`` come rarest first.  ``floor`` is a score that k documents of earlier blocks reach.
    """
    bounds = weights * block.peaks[terms]
    left = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # what terms j and later can add at most
    totals, j = np.zeros(block.n_rows, np.int64), 0
    while j < len(terms) and left[j] >= max(floor, 1):
        at = slice(block.starts[terms[j]], block.starts[terms[j] + 1])
        totals[block.rows[at]] += weights[j] * block.impacts[at]
        j += 1
        if left[j] < totals.max(initial=0):
            floor = max(floor, _kth(totals, k))
    rows = np.flatnonzero(totals)
    scores = totals[rows]
    for t, weight in zip(terms[j:], weights[j:], strict=True):
        theirs, impacts = (x[block.starts[t]:block.starts[t + 1]] for x in (block.rows, block.impacts))
        if len(theirs) and len(rows):
            at = np.minimum(np.searchsorted(theirs, rows), len(theirs) - 1)
            scores += np.where(theirs[at] == rows, weight * impacts[at], 0)
    return rows, scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by smaller id."""
    good = scores >= max(_kth(scores, k), 1)
    scores, ids = scores[good], ids[good]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search_part(docs: DataFrame, items: dict[int, Counter], doc_id: str, text: str, k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    n_terms, spark = len(vocabulary), docs.sparkSession
    path = new_run_dir(spark, "lexical_search") + "/term_counts"
    term_counts(docs, doc_id, text, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_all = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = document_frequencies(counted, n_terms)
    plans = {}
    for item, mine in items.items():
        ids = np.array([vocabulary[t] for t in mine], np.int64)
        weights = np.array([n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df[i]) + 1)))
                            for i, n in zip(ids, mine.values(), strict=True)], np.int64)
        order = np.lexsort((ids, df[ids]))
        order = order[(df[ids] > 0)[order]]
        plans[item] = ids[order], weights[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = dict.fromkeys(plans, (none, none))
        for batch in batches:
            block, doc_ids = Postings.of(batch, n_terms, n_docs, n_all), batch.column("doc_id").to_numpy()
            for item, (terms, weights) in plans.items():
                scores, ids = best[item]
                rows, new = accumulate(block, terms, weights, k, _kth(scores, k))
                best[item] = _best(np.append(scores, new), np.append(ids, doc_ids[rows]), k)
        for item, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), item), pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())],
                names=["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank, doc_id, score; ties by smaller doc_id."""
    items = queries.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("binary").alias("text")).dropna()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts, found = max(1, math.ceil(size / QUERY_BYTES)), []
    for part in range(parts):
        mine: dict[int, Counter] = {}
        for row in items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).distinct().collect():
            mine.setdefault(row.id, Counter()).update(terms_of(bytes(row.text)))
        found.append(_search_part(docs, mine, doc_id, text, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item the ten documents that match its words best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
