"""SentencePiece encoding and decoding by a forward search that words with a common prefix share.

Text is cut into marked words (a word with the spaces before it; the text starts with one added
space).  The distinct words of a batch are sorted, which lays them out as a trie in depth-first
order: walking to the next word keeps the search states of the common prefix and computes only the
new suffix.  Cutting texts into words changes nothing as long as no piece has a space after another
character, which is checked when the pieces are loaded.

Two kinds of models are read.  One stores log probabilities: the state of a prefix is its best score
(Viterbi).  The other stores the order in which pairs of pieces merge: the state is the last piece of
the prefix's own encoding, and a piece may follow another only if merging leaves the two apart, which
one segmentation alone fulfils throughout.  Both give the ids of the SentencePiece library.

A character without a piece is written as its UTF-8 bytes, so decoding restores any text exactly.  So
is the mark that models use for a space; the library would turn it into a space.

Defined results: a NULL text has NULL pieces, an empty text has none.  Texts and words may be of any
length; what a worker remembers of them is limited in bytes.  New columns whose names are taken get
an underscore.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm.common import fresh_name, read_table

#: Bytes of encoded words and of judged pairs that a worker keeps, each.
CACHE_BYTES = 96_000_000
ENTRY_BYTES = 200
UNKNOWN_PENALTY = 10.0
#: What comes before the first piece, and a character that is written as bytes.
START, AS_BYTES = -2, -1
_RUNS = re.compile(r" +[^ ]*")


class Pieces(NamedTuple):
    """A vocabulary: spaces stand for themselves, not for the mark."""

    trie: list  # [next character -> node, id of the piece that ends here]
    ids: dict[str, int]
    spelled: list[bytes]
    lengths: list[int]
    scores: list[float]
    byte_ids: list[int]
    merged: bool  # scores tell the order of merges
    unknown: float


def load_pieces(model_file: str) -> Pieces:
    """Read a model file; models made by merging pairs store whole numbers (0, -1, -2, ...) as scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    trie, ids, spelled, byte_ids = [{}, None], {}, [], [0] * 256
    scores = [model.get_score(i) for i in range(model.get_piece_size())]
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            if " " in piece.lstrip(" "):
                raise ValueError(f"piece {i} spans two words")
            node = trie
            for char in piece:
                node = node[0].setdefault(char, [{}, None])
            node[1] = ids[piece] = i
            spelled.append(piece.encode())
    lengths = [len(s.decode(errors="replace")) for s in spelled]
    return Pieces(trie, ids, spelled, lengths, scores, byte_ids, all(s == int(s) for s in scores),
                  min((scores[i] for i in ids.values()), default=0.0) - UNKNOWN_PENALTY)


def merge_pairs(text: str, pieces: Pieces) -> list[str]:
    """Encode a short text by its definition: merge the neighbours of highest score, the leftmost first."""
    parts = list(text)
    while True:
        found = [(-pieces.scores[i], k) for k in range(len(parts) - 1)
                 if (i := pieces.ids.get(parts[k] + parts[k + 1])) is not None]
        if not found:
            return parts
        k = min(found)[1]
        parts[k:k + 2] = [parts[k] + parts[k + 1]]


class _Apart(dict):
    """Whether a piece may follow another: merging their joined text gives the two again."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) * ENTRY_BYTES > CACHE_BYTES:
            self.clear()
        parts = [self.pieces.spelled[i].decode() for i in pair if i >= 0]
        value = self[pair] = merge_pairs("".join(parts), self.pieces) == parts
        return value


class WordEncoder:
    """Encodes words and keeps their piece ids, as native 32-bit integers, from batch to batch."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.apart = pieces, _Apart(pieces)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: list[list[str]]) -> list[array]:
        """The ids of texts that are given as words."""
        if self.known_bytes > CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        for word, ids in encode_words({w for words in texts for w in words}.difference(self.known), self.pieces, self.apart):
            self.known[word] = ids
            self.known_bytes += ENTRY_BYTES + 4 * len(word) + len(ids)
        return [array("i", b"".join(map(self.known.__getitem__, words))) for words in texts]


def encode_words(words: Iterable[str], pieces: Pieces, apart: dict[tuple[int, int], bool]) -> Iterator[tuple[str, bytes]]:
    """Yield each distinct word with its piece ids.

    Every depth of the current word keeps the last piece of its prefix and, in models with log
    probabilities, the best score.  The pieces still open, as (start, place in the vocabulary's trie),
    are kept only for depths that the next word shares.
    """
    first, merged, scores = pieces.trie[0], pieces.merged, pieces.scores
    last, best, opened = [START], [0.0], [[]]
    order, shared = sorted(words), 0
    for number, word in enumerate(order):
        following = order[number + 1] if number + 1 < len(order) else ""
        next_shared = len(commonprefix((word, following)))
        del last[shared + 1:], best[shared + 1:], opened[shared + 1:]
        still = opened[shared]
        for depth in range(shared, len(word)):
            char = word[depth]
            still = [(begin, node) for begin, (after, _) in still if (node := after.get(char))]
            if char in first:
                still.append((depth, first[char]))
            piece = AS_BYTES
            if merged:
                for begin, (_, found) in still:
                    if found is not None and apart[last[begin], found]:
                        piece = found
                        break
            else:
                top = best[depth] + pieces.unknown
                for begin, (_, found) in still:
                    if found is not None and best[begin] + scores[found] > top:
                        top, piece = best[begin] + scores[found], found
                best.append(top)
            last.append(piece)
            if depth < next_shared:
                opened.append(still)
        ids, end = array("i"), len(word)
        while end:
            if last[end] >= 0:
                ids.append(last[end])
                end -= pieces.lengths[last[end]]
            else:
                ids.extend(pieces.byte_ids[b] for b in reversed(word[end - 1].encode()))
                end -= 1
        ids.reverse()
        yield word, ids.tobytes()
        shared = next_shared


def marked_words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it; together they spell ' ' + text."""
    if "  " in text or text[:1] == " ":
        return _RUNS.findall(" " + text)
    return [" " + w for w in text.split(" ")]


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> WordEncoder:
    """The encoder that this worker keeps from task to task."""
    return WordEncoder(shared.value)


def decode(ids: Iterable[int], pieces: Pieces) -> str:
    return b"".join(map(pieces.spelled.__getitem__, ids)).decode()[1:]


def encode_texts(docs: DataFrame, text: str, name: str, model_file: str) -> DataFrame:
    """Add ``name``, the piece ids of each text, and ``name``_restored: decoding gives the text back.

    Runs where the rows are, without a shuffle.  The vocabulary, whose size is fixed, is broadcast.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_pieces(model_file))
    name = fresh_name(docs, name)
    restored = fresh_name(docs, f"{name}_restored")
    schema = docs.withColumn(name, F.array(F.lit(0))).withColumn(restored, F.lit(True)).schema
    for field in schema.fields[-2:]:
        field.nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, encoder = shared.value, _encoder(shared)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                texts = rows.column(text).to_pylist()
                split = [marked_words(t) if t else [] for t in texts]
                encoded = encoder.encode(split)
                same = [None if t is None else (decode(ids, pieces) == t) for t, ids in zip(texts, encoded, strict=True)]
                ids = [None if t is None else memoryview(x) for t, x in zip(texts, encoded, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns, _lists(ids), pa.array(same, pa.bool_())],
                                                 names=[*rows.schema.names, name, restored])

    return docs.mapInArrow(run, schema)


def _lists(rows: list[memoryview | None]) -> pa.Array:
    offsets, at = [], 0
    for row in rows:
        offsets.append(None if row is None else at)
        at += len(row or ())
    values = pa.Array.from_buffers(pa.int32(), at, [None, pa.py_buffer(b"".join(r for r in rows if r is not None))])
    return pa.ListArray.from_arrays(pa.array([*offsets, at], pa.int32()), values)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    model_file = model_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, "text", "pieces", model_file).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "pieces_restored")
