"""Texts as independent zstandard frames that can be entered anywhere.

A stored text is a struct of its compressed frames and, before each frame and at the end, the lines,
code points and bytes so far.  A line or a byte is found by bisection, and only its own frame is
decompressed.  A text is written and read as a stream of frames and never needs to be whole in memory.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

FRAME_BYTES = 1 << 16
STORED_TYPE = "struct<frames:array<binary>,lines:array<bigint>,chars:array<bigint>,bytes:array<bigint>>"
_LISTS = pa.list_(pa.int64())
STORED_ARROW = pa.struct([("frames", pa.list_(pa.binary())), ("lines", _LISTS), ("chars", _LISTS), ("bytes", _LISTS)])


def count_chars(data: bytes) -> int:
    """Code points of a piece of UTF-8: all bytes but those that continue one."""
    return len(data) if data.isascii() else int(np.count_nonzero(np.frombuffer(data, np.int8) >= -64))


def store(pieces: Iterable[bytes], frame_bytes: int = FRAME_BYTES) -> dict:
    """Compress the joined pieces into frames of ``frame_bytes``; the last one may be shorter."""
    press = zstandard.ZstdCompressor(level=1).compress
    out = {"frames": [], "lines": [0], "chars": [0], "bytes": [0]}
    last = b"\n"

    def add(data: bytes) -> None:
        nonlocal last
        out["frames"].append(press(data))
        for name, n in (("lines", data.count(b"\n")), ("chars", count_chars(data)), ("bytes", len(data))):
            out[name].append(out[name][-1] + n)
        last = data[-1:]

    waiting = b""
    for piece in pieces:
        waiting = waiting + piece if waiting else piece
        full = len(waiting) // frame_bytes * frame_bytes
        for at in range(0, full, frame_bytes):
            add(waiting[at:at + frame_bytes])
        waiting = waiting[full:]
    if waiting:
        add(waiting)
    out["lines"][-1] += last != b"\n"  # a last line without a line feed
    return out


class SeekableText:
    """Reads a stored text."""

    def __init__(self, stored: dict):
        self.frames, self.lines, self.chars, self.bytes = (stored[k] for k in ("frames", "lines", "chars", "bytes"))
        self.n_lines, self.n_chars, self.n_bytes = self.lines[-1], self.chars[-1], self.bytes[-1]
        self._open = (-1, b"")

    def frame(self, i: int) -> bytes:
        if self._open[0] != i:
            self._open = i, zstandard.ZstdDecompressor().decompress(self.frames[i])
        return self._open[1]

    def end_of_line(self, line: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``line``-th line; 0 is the start of the text."""
        if line in (0, self.n_lines):
            return (self.n_bytes, self.n_chars) if line else (0, 0)
        i = bisect_left(self.lines, line) - 1
        data = self.frame(i)
        feeds = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        end = int(feeds[line - self.lines[i] - 1]) + 1
        return self.bytes[i] + end, self.chars[i] + count_chars(data[:end])

    def read(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, frame by frame."""
        end = self.n_bytes if end is None else min(end, self.n_bytes)
        i = bisect_right(self.bytes, start) - 1
        while start < end:
            data = self.frame(i)[start - self.bytes[i]:end - self.bytes[i]]
            yield data
            start, i = start + len(data), i + 1

    def find(self, wanted: bytes, start: int = 0) -> int:
        """Where ``wanted`` first lies at or after ``start``, -1 if nowhere; it may cross frames."""
        kept = b""
        for data in self.read(start):
            at = (kept + data).find(wanted)
            if at >= 0:
                return start - len(kept) + at
            start += len(data)
            kept = (kept + data)[-(len(wanted) - 1):]
        return -1
