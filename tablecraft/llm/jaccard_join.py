"""N-gram Jaccard join: documents whose sets of five-word shingles are similar, as linked groups.

The overlaps of documents are a sparse matrix product: the incidence matrix of documents by n-grams
times its transpose.  It is computed in blocks.  A block holds documents that may be similar, and a
row of its product, the overlaps of one document with all others, is kept only where the sizes of
the two sets allow the wanted similarity.  Rows whose partners all belong to the same group already
are skipped, so large groups of copies cost little more than one row per unlike member.

Blocks are the components of documents that agree on one of ``BANDS`` combinations of ``ROWS``
min-hash values.  A pair at the threshold of 0.8 misses every combination, and so its block, with
probability (1 - 0.8^6)^64 = 4e-9; the overlap test itself is exact.  Documents with equal sets are
merged first, and blocks too large for one task are dealt out as pairs of their parts.

Defined results: NULL, empty and blank texts have no shingles and link with nothing; a text of fewer
than five words is one shingle; rows of equal id count as one document with the largest set, but
``one_of_each_group`` treats each text of an id as a document of its own.  Texts may be of any length.
Columns other than id and text play no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecraft.llm.common import fresh_name, read_table
from tablecraft.llm.components import connected_components
from tablecraft.runtime import new_run_dir

WORDS, PERCENT = 5, 80
BANDS, ROWS = 64, 6
#: Shingles that one task compares at a time.
BLOCK_SHINGLES = 4_000_000
#: Hashes of words that a worker keeps, and the longest word among them in bytes.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 64


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


_HASHES = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a text as 64-bit hashes; A-Z count as a-z."""
    split = (text or "").encode().lower().split()
    h = np.fromiter(map(_HASHES.__getitem__, split), np.uint64, len(split))
    if not len(h):
        return h
    count = max(1, len(h) - WORDS + 1)
    total = np.full(count, len(h) if len(h) < WORDS else WORDS, np.uint64)
    for k in range(min(WORDS, len(h))):
        total = (total ^ h[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    return np.random.default_rng(1).integers(0, 2**63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that is not empty, ``BANDS`` keys; equal keys mean ``ROWS`` equal min-hashes."""
    if not sets:
        return np.zeros((0, BANDS), np.int64)
    every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    # The halves of a product serve as two hash values.
    least = np.concatenate([np.minimum.reduceat((every * m).view(np.uint32).reshape(-1, 2), starts, axis=0)
                            for m in _multipliers()], axis=1).reshape(len(sets), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), BANDS)).copy()
    for k in range(ROWS):
        keys = (keys ^ least[:, :, k]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            sets = [shingles(t) for t in rows.column(1).to_pylist()]
            keys = iter(band_keys([s for s in sets if len(s)]))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s) for s in sets]),
                 pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n", "same", "bands"])


def similar_rows(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets of similarity ``PERCENT`` or more, and no others."""
    sizes = np.array([len(s) for s in sets])
    columns, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[place] > 1  # an n-gram of one document adds to no overlap
    place, owner = place[shared], owner[shared]
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    group, done, links = np.arange(len(sets)), np.zeros(len(sets), bool), []
    row = np.zeros(len(columns), np.int32)

    def compare(i: int) -> None:
        done[i] = True
        able = ((group != group[i]) & ~done & (100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i])))
        if not able.any() or starts[i] == starts[i + 1]:
            return
        own = place[starts[i]:starts[i + 1]]
        row[own] = 1
        overlap = np.diff(np.concatenate([[0], np.cumsum(row[place])])[starts])
        row[own] = 0
        for j in np.flatnonzero(able & (100 * overlap >= PERCENT * (sizes + sizes[i] - overlap))).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]

    for i in range(min(8, len(sets))):
        compare(i)
    # Members of small groups first: then the largest group has nobody left to be compared with.
    _, at, members = np.unique(group, return_inverse=True, return_counts=True)
    for i in np.argsort(members[at], kind="stable").tolist():
        if not done[i]:
            compare(i)
    return links


def _block_links(block: pa.Table) -> pa.Table:
    ids = block.column("doc_id").to_pylist()
    pairs = similar_rows([np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()])
    return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()),
                     "b": pa.array([ids[j] for _, j in pairs], pa.int64())})


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sets], names=[*kept, "shingles"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """From (doc_id long, text) to (doc_id, n_shingles, component_id), one row per id."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard_join")
    (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
     .mapInArrow(_signatures, "doc_id long, n long, same binary, bands array<long>").write.parquet(f"{folder}/signatures"))
    signed = spark.read.parquet(f"{folder}/signatures")
    sets = signed.groupBy("same").agg(F.min("doc_id").alias("first"), F.first("n").alias("n")).where("n > 0")
    keys = (signed.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").where("n > 0")
            .select("doc_id", F.explode("bands").alias("key")))
    hub = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    near = keys.join(hub.select("key", "a"), "key").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()
    # One link for each document, to the smallest it meets, and the others from there: a large
    # group of near copies then has about as many links as members.
    near = near.withColumn("top", F.min("a").over(Window.partitionBy("b")))
    near = near.select(F.col("top").alias("a"), "b").union(near.where("a != top").select("top", "a")).distinct()
    blocks = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    blocks.join(signed.groupBy("doc_id").agg(F.max("n").alias("n")), "doc_id").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("block").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    cell = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda k: F.struct(F.least(k, mine).alias("i"), F.greatest(k, mine).alias("j")))
    # Stored, so that the planner knows how small it is before any text is shuffled to meet it.
    blocks.select("doc_id", "block").join(parts, "block").write.parquet(f"{folder}/members")
    members = (docs.select("doc_id", "text").join(spark.read.parquet(f"{folder}/members"), "doc_id")
               .mapInArrow(_shingle_rows, "doc_id long, block long, parts int, shingles binary"))
    (members.select("doc_id", "shingles", "block", F.explode(cell).alias("cell"))
     .groupBy("block", "cell").applyInArrow(_block_links, "a long, b long").write.parquet(f"{folder}/links"))
    groups = connected_components(spark.read.parquet(f"{folder}/links")).withColumnRenamed("node", "first")
    merged = (sets.join(groups, "first", "left")
              .select("same", F.coalesce("component", "first").alias("component_id")))
    return (signed.join(merged, "same", "left").groupBy("doc_id")
            .agg(F.max("n").alias("n_shingles"), F.min(F.coalesce("component_id", "doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that have a similar document of smaller id.

    Equal rows of an id and text are one document, of which one row stays.  Rows without an id, and
    different texts that share an id, are told apart by a hash of both, which then takes the place of
    the id in all comparisons.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "jaccard_join")
    key, again = fresh_name(docs, "document_key"), fresh_name(docs, "id_again")
    ids = docs.groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias(again))
    ids.where((F.col(again) > 1) | F.col(key).isNull()).select(key, F.lit(True).alias(again)).write.parquet(f"{folder}/shared_ids")
    shared = spark.read.parquet(f"{folder}/shared_ids")
    if not shared.isEmpty():
        marked = docs.join(shared, F.col("doc_id").eqNullSafe(F.col(key)), "left").drop(key)
        own = F.when(F.col(again), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
        marked = marked.withColumn(key, own)
        keyed = (marked.where(F.col(again).isNull())
                 .unionByName(marked.where(again).dropDuplicates([key])).drop(again))
        keyed.write.parquet(f"{folder}/keyed")
        keyed = spark.read.parquet(f"{folder}/keyed")
    else:
        keyed = docs.withColumn(key, F.col("doc_id"))
    (similar_documents(keyed.select(F.col(key).alias("doc_id"), "text")).where("doc_id != component_id")
     .select(F.col("doc_id").alias(key)).write.parquet(f"{folder}/repeats"))
    return keyed.join(spark.read.parquet(f"{folder}/repeats"), key, "left_anti").select(*docs.columns)
