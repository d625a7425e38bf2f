"""Long texts as zstandard frames that can be read from any character on.

A text is cut into frames of a fixed number of characters (Unicode code points), each compressed on its
own. The number of characters before each frame tells which one holds a given position, so cutting a
text unpacks only the frames at the cuts; whole frames move to another text as they are.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.batches import small_batches

FRAME_CHARS = 1 << 16
FRAMED = "starts array<bigint>, frames array<binary>"
FRAMED_FIELDS = [("starts", pa.list_(pa.int64())), ("frames", pa.list_(pa.binary()))]


class FramedText:
    """A text as frames; starts[i] characters lie before frame i, and the last start is the text's length."""

    def __init__(self, starts: list[int] | None = None, frames: list[bytes] | None = None):
        self.starts, self.frames = starts or [0], frames or []
        self.loose: list[str] = []
        self.unpacked: tuple[int, str] = (-1, "")

    def __len__(self) -> int:
        return self.starts[-1]

    def frame_text(self, number: int) -> str:
        if self.unpacked[0] != number:
            self.unpacked = number, zstandard.ZstdDecompressor().decompress(self.frames[number]).decode()
        return self.unpacked[1]

    def frames_between(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Number of each frame that holds characters of the range, and the range within the frame."""
        for number in range(bisect_right(self.starts, start) - 1, len(self.frames)):
            first, last = self.starts[number:number + 2]
            if first >= end:
                return
            yield number, max(start - first, 0), min(end, last) - first

    def pieces(self, start: int = 0, end: int | None = None) -> Iterator[str]:
        """The text between two positions, one frame at a time."""
        for number, a, b in self.frames_between(start, len(self) if end is None else end):
            yield self.frame_text(number)[a:b]

    def find(self, marker: str, start: int = 0) -> int:
        """Position of the first occurrence from `start` on, also across frames; -1 if there is none."""
        before, tail = start, ""
        for piece in self.pieces(start):
            piece = tail + piece
            if (at := piece.find(marker)) >= 0:
                return before + at
            tail = piece[max(len(piece) - len(marker) + 1, 0):]
            before += len(piece) - len(tail)
        return -1

    def append(self, text: str) -> FramedText:
        self.loose.append(text)
        return self

    def copy(self, source: FramedText, start: int, end: int) -> FramedText:
        """Append a range of another text; only frames that the range cuts are unpacked."""
        for number, a, b in source.frames_between(start, end):
            length = source.starts[number + 1] - source.starts[number]
            if b - a == length:
                self.close().frames.append(source.frames[number])
                self.starts.append(len(self) + length)
            else:
                self.loose.append(source.frame_text(number)[a:b])
        return self

    def close(self) -> FramedText:
        """Compress what was appended as text."""
        text, self.loose = "".join(self.loose), []
        for start in range(0, len(text), FRAME_CHARS):
            piece = text[start:start + FRAME_CHARS]
            self.frames.append(zstandard.ZstdCompressor(level=1).compress(piece.encode()))
            self.starts.append(len(self) + len(piece))
        return self


def frame_texts(docs: DataFrame, *columns) -> DataFrame:
    """doc_id, the given columns (expressions over the documents), and each whole text as frames; null counts as empty."""
    docs = docs.select(F.col("doc_id").cast("bigint"), *columns, F.coalesce("text", F.lit("")).alias("text"))
    kept = docs.drop("text").schema
    names = kept.names

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [FramedText().append(text.as_py()).close() for text in batch["text"]]
            yield pa.record_batch({name: batch[name] for name in names} | {
                "starts": pa.array([text.starts for text in texts], pa.list_(pa.int64())),
                "frames": pa.array([text.frames for text in texts], pa.list_(pa.binary()))})

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return docs.mapInArrow(compress, f"{schema}, {FRAMED}")
