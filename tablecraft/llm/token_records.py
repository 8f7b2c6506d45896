"""Token ids in length-delimited binary records, with an index for shuffled reads.

A record is: the byte length (unsigned 64-bit), its masked checksum, the ids, their masked
checksum; all little-endian.  This is the TFRecord framing with CRC-32C checksums.  Ids take two
bytes when the vocabulary allows, else four.  Files hold consecutive documents in id order; the
index table gives each record's file, offset and place in the corpus.

Tasks write data files through Arrow's file systems under names of their own, and only the index,
which Spark commits, makes them part of the data set.  A task that runs again leaves no trace in it.

Defined results: a NULL or empty text is a record with the end id alone; documents of equal id keep
records of their own, ordered by text; an empty table gives an empty index.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecraft.llm.common import read_table
from tablecraft.runtime import new_run_dir

HEADER, FOOTER = 12, 4
#: Encoded words that a worker holds at most, and how many of them it keeps when there are more.  The first
#: words met are mostly the common ones.  Every worker of a machine has its own, so they stay small.
CACHED_WORDS, KEPT_WORDS = 400_000, 200_000
#: New words encoded in one text; the tokenizer takes longer for each word of a long text.
LINE_WORDS = 30
#: Bytes that one vectorized checksum step takes from each record.
LANE = 256
#: White space next to white space, or the character that marks cuts.
_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_TIED = rf"{_SPACE}{_SPACE}|\x00"


@lru_cache(maxsize=1)
def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C over two bytes at once, and the effect of ``LANE`` zero bytes on each byte of a state."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, np.uint32(0x82F63B78), np.uint32(0))
    pair = np.arange(65536, dtype=np.uint32)
    for _ in range(2):
        pair = (pair >> 8) ^ one[pair & 255]
    skip = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(LANE):
        skip = (skip >> 8) ^ one[skip & 255]
    return pair, skip


def masked_checksums(records: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each record; records have an even length of two bytes or more.

    Records are cut into lanes that advance side by side; the states of a record's lanes are then
    joined from first to last.
    """
    pair, skip = _checksum_tables()
    n_lanes = np.array([-(-len(r) // LANE) for r in records])
    ends = np.cumsum(n_lanes)
    lanes = np.zeros(int(ends[-1]) * LANE if len(records) else 0, np.uint8)
    for r, end in zip(records, (ends * LANE).tolist(), strict=True):
        lanes[end - len(r):end] = np.frombuffer(r, np.uint8)
        lanes[end - len(r):end][:4] ^= 255
    state = np.zeros(len(lanes) // LANE, np.uint32)
    for column in np.ascontiguousarray(lanes.view("<u2").reshape(-1, LANE // 2).T):
        state = (state >> 16) ^ pair[(state ^ column) & 65535]
    total, first = np.zeros(len(records), np.uint32), ends - n_lanes
    for k in range(int(n_lanes.max(initial=0))):
        more = n_lanes > k
        t = total[more]
        total[more] = (skip[0][t & 255] ^ skip[1][t >> 8 & 255] ^ skip[2][t >> 16 & 255] ^ skip[3][t >> 24]
                       ^ state[first[more] + k])
    short = np.array([len(r) == 2 for r in records], bool)
    total[short] ^= 0xFFFF  # the half of the initial state that such a record doesn't reach
    total ^= 0xFFFFFFFF
    return ((total >> 15) | (total << 17)) + np.uint32(0xA282EAD8)


class WordEncoder:
    """Encodes texts word by word, keeping the ids of the words it has seen.

    Byte-level tokenizers never join characters across a line feed or the space before a word, as
    long as white space comes one character at a time; other texts are encoded whole.
    """

    def __init__(self, tokenizer_file: str, id_type: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.id_type = np.dtype("<u2" if id_type == "H" else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = '"ByteLevel"' in self.tokenizer.to_str().partition('"pre_tokenizer"')[2].partition("}")[0]
        self.line_feed = self.encode("\n")
        self.known: dict[str, bytes] = {"": b"", "\n": self.line_feed}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode new words, each followed by a line feed, and cut the ids at the line feeds."""
        if not words:
            return
        lines = ["\n".join([*words[i:i + LINE_WORDS], ""]) for i in range(0, len(words), LINE_WORDS)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), self.id_type)
        feed, width = np.frombuffer(self.line_feed, self.id_type)[0], self.id_type.itemsize
        ends = np.flatnonzero(ids == feed) * width
        raw, starts = ids.tobytes(), [0, *(ends[:-1] + width).tolist()]
        self.known.update(zip(words, map(raw.__getitem__, map(slice, starts, ends.tolist())), strict=True))

    def texts(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        column = pa.array(texts, pa.large_string())
        tied = pc.match_substring_regex(column, _TIED).to_pylist()
        apart = [self.by_word and not bad and not any(s in t for s in self.special) for t, bad in zip(texts, tied, strict=True)]
        # A space goes with the word after it; a line feed stands alone.
        marked = pc.replace_substring(pc.if_else(pa.array(apart), column, ""), "\n", "\0\n\0")
        split = pc.split_pattern(pc.replace_substring(marked, " ", "\0 "), "\0")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn([w for w in words if w not in self.known])
        ids = [self.known[w] for w in words]
        if len(self.known) > CACHED_WORDS:
            self.known = dict(islice(self.known.items(), KEPT_WORDS))

        # Lay the ids of all words end to end, then cut them by text.
        number, width = coded.indices.to_numpy(), self.id_type.itemsize
        size = np.array([len(i) for i in ids], np.int64) // width
        start, size = (np.cumsum(size) - size)[number], size[number]
        ends = np.cumsum(size)
        raw = np.frombuffer(b"".join(ids), self.id_type)[np.repeat(start - ends + size, size) + np.arange(size.sum())].tobytes()
        cuts = (np.append(0, ends)[split.offsets.to_numpy()] * width).tolist()
        return [raw[a:b] if ok else self.encode(t) for t, ok, a, b in zip(texts, apart, cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, id_type: str) -> WordEncoder:
    return WordEncoder(tokenizer_file, id_type)


def write_records(docs: DataFrame, row_id: str, text: str, folder: str, tokenizer_file: str, end_id: int) -> str:
    """Encode, write data files and the index under ``folder``; returns the index path.

    Index columns: the id, file, offset, bytes of ids, start and n_tokens.
    """
    from tokenizers import Tokenizer

    id_type = "H" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 65536 else "I"
    width, end = array(id_type).itemsize, array(id_type, [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, id_type)
        files, root = FileSystem.from_uri(f"{folder}/data")
        files.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.records"
        offset = tokens = 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    rows = batch.slice(at, 1000)
                    ids = [x + end for x in encoder.texts([t or "" for t in rows.column(1).to_pylist()])]
                    lengths = [len(r).to_bytes(8, "little") for r in ids]
                    sums = zip(lengths, masked_checksums(lengths).tolist(), ids, masked_checksums(ids).tolist(), strict=True)
                    out.write(b"".join(x for n, a, r, b in sums for x in (n, a.to_bytes(4, "little"), r, b.to_bytes(4, "little"))))
                    size = np.array([len(r) for r in ids], np.int64)
                    framed = size + HEADER + FOOTER
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array([name] * len(ids)),
                         pa.array(offset + np.cumsum(framed) - framed), pa.array(size),
                         pa.array(tokens + (np.cumsum(size) - size) // width), pa.array(size // width)],
                        names=[row_id, "part", "file", "offset", "bytes", "before", "n_tokens"])
                    offset, tokens = offset + int(framed.sum()), tokens + int(size.sum()) // width

    kind = docs.schema[row_id].dataType.simpleString()
    ordered = docs.select(row_id, text).repartitionByRange(row_id).sortWithinPartitions(row_id, text)
    ordered.mapInArrow(run, f"{row_id} {kind}, part int, file string, offset long, bytes long, before long, "
                            "n_tokens long").write.parquet(f"{folder}/parts")
    parts = docs.sparkSession.read.parquet(f"{folder}/parts")
    starts = parts.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    (parts.join(starts, "part").withColumn("start", F.col("first") + F.col("before"))
     .select(row_id, "file", "offset", "bytes", "start", "n_tokens", F.lit(width).alias("width"))
     .write.parquet(f"{folder}/index"))
    return f"{folder}/index"


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Add to index rows, in any order and number, the ``ids`` of their records as bytes.

    Rows are brought together by file and read in offset order.  A record that does not match its
    length or checksums is an error.
    """
    schema = index.withColumn("ids", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(f"{folder}/data")
        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                records = []
                for file, offset, size in zip(*(rows.column(c).to_pylist() for c in ("file", "offset", "bytes")), strict=True):
                    if file != name:
                        name, source = file, files.open_input_file(f"{root}/{file}")
                    source.seek(offset)
                    records.append(source.read(HEADER + size + FOOTER))
                ids = [r[HEADER:-FOOTER] for r in records]
                sums = np.array([[int.from_bytes(r[8:HEADER], "little"), int.from_bytes(r[-FOOTER:], "little")]
                                 for r in records], np.uint32)
                if ((sums[:, 0] != masked_checksums([r[:8] for r in records])).any()
                        or (sums[:, 1] != masked_checksums(ids)).any()
                        or any(int.from_bytes(r[:8], "little") != len(i) for r, i in zip(records, ids, strict=True))):
                    raise ValueError(f"damaged record in {name}")
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], names=[*rows.schema.names, "ids"])

    return index.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(run, schema)


def document_records(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token records, read them back and digest the ids."""
    tokenizer_file = tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    folder = new_run_dir(spark, "token_records")
    index = write_records(read_table(spark, tables_dir, "documents"), "doc_id", "text", folder, tokenizer_file, end_id=0)
    records = read_records(spark.read.parquet(index), folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = ["<u2" if w == 2 else "<u4" for w in batch.column("width").to_pylist()]
            sums = [zlib.crc32(np.frombuffer(r, t).astype("<u4")) for r, t in zip(batch.column("ids").to_pylist(), stored, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return records.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
