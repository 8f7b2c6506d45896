"""LM scoring: the log probability of every text under a self-attention model and word frequencies.

Word counts and the attention model (``attention_model``) both come from all training texts.  Each task
starts from the same weights, learns from its texts, and passes on how far each row of weights moved;
the moves are averaged, each task counting as often as it used the row.  Before that, one task
learns from ``FIRST_TEXTS`` texts alone, so that all others agree on what each class stands for.

Only tables of fixed size are broadcast: the weights, one row for each subword id, and the ``COMMON`` most
frequent words.  Texts are first written as numbers of common words and the spelling of all others, so that
learning and scoring read them without spelling them again.  Other words are joined to the counts afterwards.

Defined results: a NULL or empty text is one end mark.  Without training texts every token has
probability one.  Rows of equal id are scored each on its own.  Very long texts are scored whole, in
overlapping windows.  Other columns than doc_id, text and held_out are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm import attention_model as attention
from tablecraft.llm.common import read_table
from tablecraft.runtime import new_run_dir

COMMON, FIRST_TEXTS = 200_000, 2_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 1_000_000
#: Texts split into words at once.
SPLIT_TEXTS = 1_000
#: Words for each training task, so that the weights it passes on stay small against the texts it reads.
TASK_WORDS = 1_000_000
#: Texts handled at once, and rows of weights passed on at once.
TEXTS, BLOCK = 200, 2_048
#: Words in a line that is encoded at once.
LINE_WORDS = 250


def split_words(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space, with A-Z as a-z, then one empty word for the end mark of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # A space at the end leaves an empty word after it; an empty text is one empty word already.
    closed = pc.binary_join_element_wise(trimmed, pc.if_else(pc.equal(trimmed, ""), "", " "), "")
    return pc.ascii_split_whitespace(closed)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their numbers in the texts; end marks are left out."""
    parts: list[pa.Table] = []

    def folded() -> pa.Table:
        return pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    for part in _parts(batches, SPLIT_TEXTS):
        words, n = split_words(part.column(0)).flatten().value_counts().flatten()
        parts.append(pa.table({"word": words.cast(pa.binary()), "n": n}).filter(pc.not_equal(words, "")))
        if sum(p.num_rows for p in parts) > COUNTED:
            parts = [folded()]
            if parts[0].num_rows > COUNTED // 2:
                yield from parts.pop().to_batches(50_000)
    if parts:
        yield from folded().to_batches(50_000)


class Speller:
    """Subword ids of words.  The end mark, an empty word, has the id after the last one of the tokenizer."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end = self.tokenizer.get_vocab_size()
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has.  Words are encoded one a line."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        lines = ["".join(f" {w.decode(errors='replace')}\n" for w in words[i:i + LINE_WORDS])
                 for i in range(0, len(words), LINE_WORDS)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int32) for e in encoded])
        feeds = np.flatnonzero(ids == self.line_feed)
        return ids[ids != self.line_feed], np.diff(feeds, prepend=-1) - 1


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of consecutive ``values``, cut at ``ends``."""
    offsets = np.append(0, ends * values.itemsize)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def _encoded(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Texts as ``numbers`` of common words, the end mark being 0, with -1 for each ``other`` word.

    ``ids`` holds the subword ids of the other words in a row, ``id_counts`` how many each has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, _, _, tokenizer = vocabulary.value
        speller, common = Speller(tokenizer), pa.array(common, pa.binary())
        for part in _parts(batches, SPLIT_TEXTS):
            split = split_words(part.column("text"))
            coded = split.flatten().dictionary_encode()
            different = coded.dictionary.cast(pa.binary())
            number = pc.fill_null(pc.index_in(different, common), -1).to_numpy()
            others = np.flatnonzero(number < 0)
            ids, counts = speller.spell(different.take(pa.array(others)).to_pylist())
            place = coded.indices.to_numpy()
            numbers, ends = number[place], np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
            # The other words of each text in order, and their ids.
            other = place[numbers < 0]
            other_ends = np.append(0, np.cumsum(numbers < 0))[ends]
            ids, counts = attention.Spelling(ids, counts).ids(np.searchsorted(others, other))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), _binary(numbers, ends),
                 pa.ListArray.from_arrays(pa.array(np.append(0, other_ends), pa.int32()), different.take(pa.array(other))),
                 _binary(ids, np.append(0, np.cumsum(counts))[other_ends]), _binary(counts.astype(np.int32), other_ends)],
                names=["doc_id", "held_out", "numbers", "other", "ids", "id_counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "held_out").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, numbers binary, other array<binary>, ids binary, id_counts binary")


def _numbers(part: pa.RecordBatch, n_common: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words, other words counting on from ``n_common``, and the length of each text."""
    numbers = _values(part.column("numbers")).astype(np.int64)
    other = np.flatnonzero(numbers < 0)
    numbers[other] = n_common + np.arange(len(other))
    return numbers, pc.binary_length(part.column("numbers")).to_numpy() // 4


def _parts(batches: Iterator[pa.RecordBatch], texts: int = TEXTS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, texts):
            yield batch.slice(at, texts)


def _learn(texts: DataFrame, vocabulary: Broadcast, weights: np.ndarray) -> np.ndarray:
    """Weights after one pass over all encoded ``texts``, averaged over its tasks."""
    start = texts.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common, ids, counts, _), learner = vocabulary.value, attention.Learner(start.value)
        for part in _parts(batches):
            spelling = attention.Spelling(np.append(ids, _values(part.column("ids"))),
                                          np.append(counts, _values(part.column("id_counts"))))
            learner.learn(*_numbers(part, len(common)), spelling)
        moved = (learner.weights - start.value).astype(np.float16)
        for at in range(0, len(moved), BLOCK):
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "moved": [moved[at:at + BLOCK].tobytes()],
                                              "uses": [learner.uses[at:at + BLOCK].tobytes()]})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, moved, uses in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                uses = np.frombuffer(uses, np.float32)[:, None]
                total, used = sums.get(block, (0, 0))
                sums[block] = total + np.frombuffer(moved, np.float16).reshape(len(uses), -1) * uses, used + uses
        for block, (total, used) in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "moved": [(total / np.maximum(used, 1)).astype(np.float32).tobytes()]})

    moves = (texts.select("numbers", "ids", "id_counts").mapInArrow(run, "block int, moved binary, uses binary").repartition("block")
             .mapInArrow(average, "block int, moved binary").toArrow().sort_by("block"))
    return weights + np.frombuffer(b"".join(moves.column("moved").to_pylist()), np.float32).reshape(weights.shape)


def _class_totals(counted: DataFrame, tokenizer: Broadcast, weights: Broadcast) -> np.ndarray:
    """Over all counted words, the sum of P(class | word) by frequency."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, total = Speller(tokenizer.value[-1]), np.zeros(attention.CLASSES)
        for batch in batches:
            if batch.num_rows:
                parts = attention.word_parts(weights.value, *speller.spell(batch.column("word").to_pylist()))
                total += (batch.column("n").to_numpy() + 1.0) @ attention.class_shares(parts)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["class", "total"])

    rows = counted.select("word", "n").mapInArrow(run, "class int, total double").groupBy("class").agg(F.sum("total"))
    return np.array([total for _, total in sorted(rows.collect())]) if rows else np.zeros(attention.CLASSES)


def score_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Score (doc_id, text, held_out); texts that are held out teach nothing.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (frequencies alone) and score.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    folder = new_run_dir(spark, "lm_scores")
    training = docs.where(~F.col("held_out"))
    (training.select("text").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
     .write.parquet(f"{folder}/words"))
    counted = spark.read.parquet(f"{folder}/words")
    n_texts = training.count()
    total, kinds = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + n_texts, kinds + (n_texts > 0)

    top = counted.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    common, logs = [b"", *top.column("word").to_pylist()], np.log10(np.append(n_texts, top.column("n").to_numpy()) + 1.0)
    tokenizer = Path(tokenizer_file).read_text()
    speller = Speller(tokenizer)
    flat, sizes = speller.spell(common[1:]) if len(common) > 1 else (np.zeros(0, np.int32), np.zeros(0, np.int64))
    vocabulary = share((common, np.append(np.int32(speller.end), flat), np.append(1, sizes), tokenizer))
    _encoded(docs, vocabulary).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    weights, ratio = attention.first_weights(speller.end + 1), np.ones(attention.CLASSES)
    if n_texts:
        first = training.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(FIRST_TEXTS)
        taught = encoded.where(~F.col("held_out"))
        weights = _learn(taught.join(F.broadcast(first), "doc_id", "left_semi").coalesce(1), vocabulary, weights)
        weights = _learn(taught.coalesce(-(-total // TASK_WORDS)), vocabulary, weights)
        mark = attention.class_shares(weights[speller.end:speller.end + 1])[0]
        ratio = (total + kinds) / (_class_totals(counted, vocabulary, share(weights)) + (n_texts + 1) * mark)
    # The weights stay the same from here on, so the parts of common words are worked out once.
    model = share((weights, ratio, logs, attention.word_parts(weights, *vocabulary.value[1:3])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, ratio, logs, common_parts = model.value
        row = TaskContext.get().partitionId() << 40
        for part in _parts(batches):
            numbers, sizes = _numbers(part, len(logs))
            seen, at = np.unique(numbers, return_inverse=True)
            parts = np.vstack([common_parts[seen[seen < len(logs)]],
                               attention.word_parts(weights, _values(part.column("ids")), _values(part.column("id_counts")))])
            gain = attention.gains(at, sizes, parts, attention.class_shares(parts) * ratio, weights) if n_texts else np.zeros(len(at))
            # Other words may be unknown, which only the join with the counts tells.
            is_common, starts = numbers < len(logs), np.cumsum(sizes) - sizes
            cuts = pa.array(np.append(0, np.cumsum(np.add.reduceat(~is_common, starts, dtype=np.int64))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(sizes)), pa.int64()), part.column("doc_id"), part.column("held_out"),
                 pa.array(sizes, pa.int64()),
                 pa.array(np.add.reduceat(np.where(is_common, logs[np.where(is_common, numbers, 0)], 0), starts)),
                 pa.array(np.add.reduceat(np.where(is_common, gain, 0), starts)),
                 part.column("other"), pa.ListArray.from_arrays(cuts, pa.array(gain[~is_common], pa.float32()))],
                names=["row", "doc_id", "held_out", "n_tokens", "logs", "gain", "other", "gains"])
            row += len(sizes)

    kind = docs.schema["doc_id"].dataType.simpleString()
    (encoded.mapInArrow(run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, logs double, gain double, "
                      "other array<binary>, gains array<float>")
     .write.parquet(f"{folder}/texts"))
    scored = spark.read.parquet(f"{folder}/texts")
    tail = (scored.select("row", F.inline(F.arrays_zip("other", "gains"))).groupBy("row", F.col("other").alias("word"))
            .agg(F.count("*").alias("k"), F.sum("gains").alias("gain")).join(counted, "word").groupBy("row")
            .agg(F.sum("k").alias("known"), F.sum(F.col("k") * F.log10(F.col("n") + 1)).alias("more"),
                 F.sum("gain").alias("more_gain")))
    known = F.col("n_tokens") - F.size("other") + F.coalesce("known", F.lit(0)) if n_texts else F.lit(0).cast("long")
    base = F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + kinds + 1))
    return scored.join(tail, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain") + F.coalesce("more_gain", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Score all documents; one in seven, chosen by a checksum of its id, is held out."""
    tokenizer_file = tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, tokenizer_file)
