"""Approximate nearest neighbours with balanced posting lists.

Vectors belong to the lists of their nearest centroids.  A vector near a boundary is copied to every
list whose centroid is almost as near as the nearest one, so a search that misses the boundary by a
little still finds it.  Centroids are searched through an in-memory graph of neighbouring centroids;
a query reads the lists whose centroids are within a distance ratio of its nearest one.

The centroids are fitted on at most ``SAMPLE`` vectors by halving them along their main direction,
which keeps the lists balanced, and there are at most ``SAMPLE / LIST`` of them, so the graph that
is broadcast has a fixed size limit.  Every vector is indexed.  A list that outgrows ``BLOCK`` rows,
such as one that holds many copies of a vector, is searched as several blocks.

Defined results: vectors that are NULL, all zero, or hold a NULL, NaN or infinite component take no
part.  Vectors of different lengths have no distance: each length has an index of its own.  Ties go
to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.llm.common import read_table
from tablecraft.runtime import new_run_dir

SAMPLE, LIST, BLOCK = 50_000, 100, 5_000
#: Neighbours of a centroid in the graph.
DEGREE = 12
#: A vector joins lists up to this ratio of its nearest centroid's distance; a query reads up to that one.
COPY_RATIO, COPIES = 1.1, 4
READ_RATIO, LISTS_READ = 1.5, 96


class Centroids(NamedTuple):
    points: np.ndarray
    near: np.ndarray
    entries: np.ndarray


def fit_centroids(vectors: np.ndarray) -> Centroids:
    """Halve the sample until each part fits a list; join the parts' means to a graph."""
    parts, whole = [], [np.arange(len(vectors))]
    while whole:
        rows = whole.pop()
        x = vectors[rows] - vectors[rows].mean(0)
        direction = x[np.argmax((x * x).sum(1))]
        for _ in range(5):
            direction = x.T @ (x @ direction)
            direction = direction / max(np.linalg.norm(direction), 1e-30)
        along = x @ direction
        if len(rows) <= LIST or np.ptp(along) < 1e-6:
            parts.append(vectors[rows].mean(0))
            continue
        order = np.argsort(along, kind="stable")
        whole += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    points = np.array(parts, np.float32)
    near = np.array([np.argsort(((points - p) ** 2).sum(1), kind="stable")[:DEGREE + 1] for p in points])
    if near.shape[1] < DEGREE + 1:
        near = np.pad(near, ((0, 0), (0, DEGREE + 1 - near.shape[1])), mode="edge")
    # Searches start from centroids spread over all parts, which also covers a graph in pieces.
    return Centroids(points, near, np.linspace(0, len(points) - 1, min(len(points), 4 * DEGREE)).astype(int))


def nearest_centroids(vectors: np.ndarray, centroids: Centroids, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, ``wanted`` centroids nearest first, and their distances, by best-first search.

    All vectors advance together: the neighbours of the candidates become candidates, and the best
    stay, until none of them changes.
    """
    points, near, entries = centroids
    width = min(len(points), max(wanted, DEGREE))
    beam = np.broadcast_to(entries, (len(vectors), len(entries)))
    while True:
        wider = np.sort(np.concatenate([beam, near[beam].reshape(len(vectors), -1)], 1), 1)
        gap = np.sqrt(np.maximum(0, (vectors**2).sum(1)[:, None] + (points**2).sum(1)[wider]
                                 - 2 * np.einsum("nd,nkd->nk", vectors, points[wider], optimize=True)))
        gap[:, 1:][wider[:, 1:] == wider[:, :-1]] = np.inf
        best = np.argsort(gap, 1, kind="stable")[:, :width]
        new, gap = np.take_along_axis(wider, best, 1), np.take_along_axis(gap, best, 1)
        if new.shape == beam.shape and (np.sort(new, 1) == np.sort(beam, 1)).all():
            return new, gap
        beam = new


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(rows: DataFrame, shared, ratio: float, most: int) -> DataFrame:
    """Each (vec_id, vector) once per list that it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids, gap = nearest_centroids(_matrix(part.column(1), np.float32), shared.value, most)
                row, place = np.nonzero((gap <= ratio * gap[:, :1]) & (np.arange(gap.shape[1]) < most))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(ids[row, place], pa.int32())],
                                                 names=["vec_id", "vector", "list"])

    return rows.mapInArrow(run, "vec_id long, vector array<double>, list int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query, both (vec_id, vector); never the query's own id.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "posting_lists")
    rows, asked = (t.where(usable(F.col("vector"))).select("vec_id", F.col("vector").cast("array<double>"))
                   for t in (vectors, queries))
    rows.write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    lengths = sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())
    found = [_nearest_of_length(*(t.where(F.size("vector") == n) for t in (rows, asked)), k, f"{folder}/{n}") for n in lengths]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _nearest_of_length(rows: DataFrame, asked: DataFrame, k: int, folder: str) -> DataFrame:
    """Candidates (query_id, vec_id, score) from stored vectors of one length, the ``k`` best of each list."""
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    shared = spark.sparkContext.broadcast(fit_centroids(_matrix(sample.column(0).combine_chunks(), np.float32)))
    _lists(rows, shared, COPY_RATIO, COPIES).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    blocks = lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    asked = (_lists(asked, shared, READ_RATIO, LISTS_READ).join(F.broadcast(blocks), "list")
             .select("list", "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    held = lists.join(F.broadcast(blocks), "list").select(
        "list", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            held = held.combine_chunks().sort_by("vec_id")
            points, ids = _matrix(held.column("vector").combine_chunks(), np.float64), held.column("vec_id").to_numpy()
            for q, v in zip(asked.column("vec_id").to_pylist(), _matrix(asked.column("vector").combine_chunks(), np.float64), strict=True):
                gap = np.sqrt(((points - v) ** 2).sum(1))
                gap[ids == q] = np.inf
                limit = np.partition(gap, k - 1)[k - 1] if len(gap) > k else np.inf
                best = np.flatnonzero((gap <= limit) & (gap < np.inf))
                out += [(q, ids[i], gap[i]) for i in best[np.argsort(gap[best], kind="stable")[:k]]]
        q, i, s = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(i, pa.int64()), "score": pa.array(s, pa.float64())})

    return (asked.groupBy("list", "block").cogroup(held.groupBy("list", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score double").distinct())


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of each embedding whose id is divisible by ``every``."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows, rows.where(F.col("vec_id") % every == 0))
