"""Harmonic packing of token sequences for training.

Piece lengths fall into classes: class k holds pieces that fit a sequence k times, so any k of them
fill one, whatever worker made them. Documents may be cut, so a document's rest is cut at capacity / k
exactly; a full sequence of k such pieces has fewer than k tokens of padding.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.batches import small_batches
from llm.storage import checkpointed
from llm.token_files import append_id
from llm.tokenizing import WORD_VOCABULARY, vocabulary_path, word_encoder

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "worker int, place bigint")
PACKED = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
#: Rests below this length are not cut off; they would only scatter a document.
SHORTEST_CUT = 16
#: From this many pieces a sequence on, pieces are taken as they are: padding is below a piece's length.
MOST_CUT = 64


def cut_lengths(totals: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, start and length of the pieces of documents with these token counts."""
    full = totals // capacity
    docs = np.repeat(np.arange(len(totals)), full)
    starts = (np.arange(len(docs)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    found = [(docs, starts, np.full(len(docs), capacity))]
    docs, starts, rest = np.arange(len(totals)), full * capacity, totals % capacity
    while len(docs := docs[keep := rest > 0]):
        starts, rest = starts[keep], rest[keep]
        k = -(-capacity // rest)
        k += (capacity // k > rest)
        left = rest - capacity // k
        k += (left > 0) & (left < SHORTEST_CUT)
        length = np.where(k >= MOST_CUT, rest, capacity // k)
        found.append((docs, starts, length))
        starts, rest = starts + length, rest - length
    docs, starts, lengths = map(np.concatenate, zip(*found))
    order = np.lexsort((starts, docs))
    return docs[order], starts[order], lengths[order]


def places(keys: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Running number of each row among the rows of its key, after `taken[key]` earlier ones."""
    order = np.argsort(keys, kind="stable")
    counts = np.bincount(keys, minlength=len(taken))
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(taken, counts)
    taken += counts
    return numbers


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """Pieces of all documents, numbered among the pieces of their length within each task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, taken = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in small_batches(batches):
            ids, offsets = append_id(*word_encoder(tokenizer).encode(batch["text"]), end_id)
            totals = np.diff(offsets)
            rows, starts, lengths = cut_lengths(totals, capacity)
            first = offsets[rows] + starts
            raw = memoryview(ids.astype("<u4")).cast("B")
            pieces = [raw[4 * a:4 * b] for a, b in zip(first.tolist(), (first + lengths).tolist())]
            out = {"doc_id": batch["doc_id"].take(pa.array(rows)), "start": starts, "length": lengths,
                   "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64()), "doc_tokens": totals[rows],
                   "worker": np.full(len(rows), worker, np.int32), "place": places(lengths, taken)}
            yield pa.record_batch(out | ({"ids": pa.array(pieces, pa.binary())} if keep_ids else {}))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def fill_rest(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Best-fit decreasing: each piece goes to the fullest sequence that still has room for it."""
    room: list[tuple[int, int]] = []
    placed = []
    pieces = pieces.sort_values(["length", "worker", "place"], ascending=[False, True, True])
    for length in pieces["length"].tolist():
        at = bisect_left(room, (length, -1))
        free, sequence = room.pop(at) if at < len(room) else (capacity, len(placed))
        placed.append((sequence, capacity - free))
        insort(room, (free - length, sequence))
    sequences, starts = zip(*placed)
    return pieces.assign(sequence_id=np.array(sequences, np.int64) * (capacity + 1), offset=starts)


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = 4096,
         keep_ids: bool = False) -> DataFrame:
    """Place every token of every document, and the end id after it, in sequences of `capacity` tokens.

    Returns one row per piece: where it starts in its document, its sequence and its offset there. With
    `keep_ids` the rows carry the token ids too (little-endian, 32 bits), for `sequences`. A null text
    counts as empty and yields the end id alone; repeated rows are packed as often as they occur; an
    empty table gives no pieces; other columns are ignored.
    """
    pieces = checkpointed(cut_documents(docs, tokenizer or vocabulary_path(WORD_VOCABULARY), end_id, capacity, keep_ids))
    by_length = Window.partitionBy("length")
    counts = pieces.groupBy("length", "worker").agg(F.count("*").alias("n")).select(
        "length", "worker", F.sum("n").over(by_length).alias("total"),
        (F.sum("n").over(by_length.orderBy("worker")) - F.col("n")).alias("before"))
    each = F.expr(f"{capacity} div length")
    number = F.col("before") + F.col("place")
    numbered = pieces.join(counts, ["length", "worker"]).withColumns({
        "sequence_id": F.expr(f"(before + place) div ({capacity} div length)") * (capacity + 1) + F.col("length"),
        "offset": (number % each) * F.col("length"), "whole": number < F.col("total") - F.col("total") % each})
    # Fewer than `capacity / length` pieces of each length are left: a constant number for any input.
    columns = PACKED + ["ids"] * keep_ids
    rest = numbered.where("not whole").drop("whole")
    filled = rest.groupBy().applyInPandas(lambda pieces: fill_rest(pieces, capacity), rest.schema)
    return numbered.where("whole").select(columns).unionByName(filled.select(columns))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with `keep_ids`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("n_tokens"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"))
