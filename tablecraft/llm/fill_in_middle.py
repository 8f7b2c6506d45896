"""Fill-in-the-middle transformation: a text's middle lines move behind the rest.

Texts are first stored as seekable compressed frames.  Two cuts between lines, drawn from a hash of the
document's id, divide a text into prefix, middle and suffix; only the frames that hold a cut are opened to
find it.  The transformed text streams the frames in their new order into frames of its own, from which
the original can be restored.

Defined results: missing and empty texts, and texts that hold one of the marks themselves, stay as they
are (form 'plain').  Rows that repeat an id are cut alike as far as their texts are alike.  Texts may be of
any length.  Columns other than id and text are not carried, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm.common import read_table
from tablecraft.llm.seekable_text import STORED_ARROW, STORED_TYPE, SeekableText, store
from tablecraft.runtime import new_run_dir

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ROWS_AT_ONCE = 500


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def store_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id and ``stored``, the text as seekable frames."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            stored = [store([body or b""]) for body in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(stored, STORED_ARROW)], names=["doc_id", "stored"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary")).mapInArrow(
        run, f"doc_id long, stored {STORED_TYPE}")


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def transform(text: SeekableText, doc_id: int | None, seed: int, percent: int, spm_percent: int) -> dict:
    """The form, the sizes of prefix and middle, and the transformed text as frames."""
    h1, h2, h3, h4 = draws(doc_id, seed)
    if not text.n_bytes or h3 % 100 >= percent or any(text.find(m) >= 0 for m in (PREFIX, SUFFIX, MIDDLE)):
        return {"form": "plain", "prefix_chars": None, "middle_chars": None, "output": store(text.read())}
    (a, a_chars), (b, b_chars) = [text.end_of_line(x) for x in sorted(h % (text.n_lines + 1) for h in (h1, h2))]
    spm = h4 % 100 < spm_percent
    prefix, suffix = chain([PREFIX], text.read(0, a)), chain([SUFFIX], text.read(b))
    pieces = chain(*((suffix, prefix) if spm else (prefix, suffix)), [MIDDLE], text.read(a, b))
    return {"form": "spm" if spm else "psm", "prefix_chars": a_chars, "middle_chars": b_chars - a_chars,
            "output": store(pieces)}


def restore(output: SeekableText, form: str) -> Iterator[bytes]:
    """The original text, read from a transformed one."""
    if form == "plain":
        return output.read()
    second = SUFFIX if form == "psm" else PREFIX
    first_end = output.find(second)
    second_end = output.find(MIDDLE, first_end)
    first, last = output.read(len(PREFIX), first_end), output.read(first_end + len(second), second_end)
    middle = output.read(second_end + len(MIDDLE))
    return chain(first, middle, last) if form == "psm" else chain(last, middle, first)


def fill_in_middle(stored: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """From rows of ``store_texts`` to doc_id, n (lines), form, prefix_chars, middle_chars and ``output``.

    ``percent`` of the texts are transformed, of these ``spm_percent`` with the suffix first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = [SeekableText(s) for s in part.column(1).to_pylist()]
            done = [transform(t, i, seed, percent, spm_percent)
                    for t, i in zip(texts, part.column(0).to_pylist(), strict=True)]
            columns = [pa.array([d[name] for d in done], kind) for name, kind in (
                ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                ("output", STORED_ARROW))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([t.n_lines for t in texts], pa.int64()), *columns],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return stored.select("doc_id", "stored").mapInArrow(
        run, f"doc_id long, n long, form string, prefix_chars long, middle_chars long, output {STORED_TYPE}")


def _digest(pieces: Iterable[bytes]) -> str:
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece)
    return total.hexdigest()


def with_digests(transformed: DataFrame) -> DataFrame:
    """Replace ``output`` by the SHA-256 of the transformed text and of the text restored from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            forms = part.column("form").to_pylist()
            texts = [SeekableText(s) for s in part.column("output").to_pylist()]
            digests = [pa.array([_digest(t.read()) for t in texts], pa.string()),
                       pa.array([_digest(restore(t, f)) for t, f in zip(texts, forms, strict=True)], pa.string())]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *digests],
                                             names=[*part.schema.names[:-1], "output_sha256", "restored_sha256"])

    return transformed.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                       "output_sha256 string, restored_sha256 string")


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut and form of every document, with digests of the transformed and the restored text."""
    path = new_run_dir(spark, "fill_in_middle") + "/stored"
    store_texts(read_table(spark, tables_dir, "documents")).write.parquet(path)
    return with_digests(fill_in_middle(spark.read.parquet(path)))
