"""Documents as blocks of hashed words, and how often each of their word sequences occurs in all blocks.

Sending one row per word would cost many times the size of the text. A block therefore sends its different
sequences as sorted arrays, one per range of hash values; each range is counted in one place, and the counts
return in the same order. Sequences that very many documents share are sent once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.batches import small_batches
from llm.storage import written

BLOCK_TOKENS = 500_000
#: Sequences counted together in one task, on average.
RANGE_KEYS = 2_000_000
#: Bits of a sequence's hash beyond those that number all sequences: one in 2^24 shares its hash with another.
SPARE_BITS = 24
BLOCKS = "deleted boolean, doc_ids array<bigint>, trained array<boolean>, lengths array<bigint>, words binary, codes binary"
#: Odd constants that mix two 64-bit hashes into one.
MIX = [np.uint64(value) for value in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
ONE = np.uint64(1)


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte column by byte column: the leading ones are mostly zero."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).data)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def mixed(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Even hashes of pairs; odd values are left to single words."""
    out = (before ^ (before >> np.uint64(31))) * MIX[0] + after * MIX[1]
    out = (out ^ (out >> np.uint64(32))) * MIX[2]
    return (out ^ (out >> np.uint64(32))) & ~ONE


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Odd hashes of all words, in lower case (A-Z only), and the number of words of each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    rows, words = pc.list_parent_indices(words), pc.list_flatten(words)
    full = pc.greater(pc.binary_length(words), 0)  # white space at either end yields an empty word
    words = words.filter(full).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words.dictionary.cast(pa.binary()).to_pylist()], np.uint64) | ONE
    return hashes[words.indices.to_numpy()], np.bincount(rows.filter(full).to_numpy(), minlength=len(texts))


#: Hashes of the marks around a text; the start mark is even, as it is no word.
START, END = np.uint64(0x5851F42D4C957F2C), np.uint64(0x14057B7EF767814F)


def token_blocks(docs: DataFrame) -> DataFrame:
    """A written table of blocks from doc_id, text, trained (counts towards the model) and deleted (held back in fitting).

    Each text is a start mark, its words and an end mark. `block` numbers the blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch], deleted: bool) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in small_batches(batches):
            hashes, lengths = hashed_words(batch["text"])
            ends = np.cumsum(lengths)
            tokens = np.insert(hashes, np.stack([ends - lengths, ends], 1).ravel(), np.tile([START, END], len(ends)))
            parts.append((batch["doc_id"], batch["trained"], lengths + 2, tokens))
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield block(parts, deleted)
                parts, size = [], 0
        if parts:
            yield block(parts, deleted)

    def block(parts: list[tuple], deleted: bool) -> pa.RecordBatch:
        doc_ids, trained, lengths, tokens = zip(*parts)
        words, codes, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small codes, which take less room
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        return pa.record_batch({
            "deleted": [deleted], "doc_ids": pa.array([pa.concat_arrays(doc_ids)], pa.list_(pa.int64())),
            "trained": pa.array([pa.concat_arrays(trained)], pa.list_(pa.bool_())),
            "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
            "words": [packed(words[order])], "codes": [packed(rank[codes])]})

    rows = docs.select("doc_id", "trained", "text")
    kept = rows.where(~docs["deleted"]).mapInArrow(lambda batches: blocks(batches, False), BLOCKS)
    held = rows.where(docs["deleted"]).mapInArrow(lambda batches: blocks(batches, True), BLOCKS)
    return written(kept.unionByName(held).withColumn("block", F.monotonically_increasing_id()), "token-blocks")


class Sequences:
    """The word sequences of one block, up to `order` words, that end at each of its tokens."""

    def __init__(self, words: bytes, codes: bytes, lengths: np.ndarray, order: int, bits: int):
        tokens = unpacked(words, np.uint64)[unpacked(codes, np.uint32)]
        self.starts = np.cumsum(lengths) - lengths
        keys = [tokens]
        for length in range(2, order + 1):
            longer = mixed(np.roll(keys[-1], 1), tokens)
            longer[self.starts] = START * np.uint64(length)  # nothing comes before a text
            keys.append(longer)
        hashes = np.concatenate(keys)
        hashes = (hashes >> np.uint64(64 - bits)) & ~ONE | hashes & ONE
        #: different sequences in ascending order, and which of them ends at each token, by length
        self.keys, inverse = np.unique(hashes, return_inverse=True)
        self.index = inverse.reshape(order, -1)


def hash_bits(blocks: DataFrame, order: int) -> tuple[int, int]:
    """How many bits tell the blocks' sequences apart, and how many of them vary within a range of hashes.

    Shorter hashes make smaller shuffles.
    """
    tokens = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    number = (order * tokens).bit_length()
    bits = min(number + SPARE_BITS, 63)
    return bits, bits - max(number - RANGE_KEYS.bit_length(), 0)


def count_sequences(blocks: DataFrame, order: int, bits: int, range_bits: int) -> DataFrame:
    """The blocks with `answers`: per hash range, how often their sequences occur in texts to learn from.

    `total` counts all those texts and `held` the deleted ones (deleted blocks only). `n_words` is the number
    of different words of the range that occur in them, on one answer of each range.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found = {name: batch[name][row] for name in batch.schema.names}
                lengths = found["lengths"].values.to_numpy()
                sequences = Sequences(found["words"].as_py(), found["codes"].as_py(), lengths, order, bits)
                learned = np.repeat(found["trained"].values.to_numpy(zero_copy_only=False), lengths)
                counts = sum(np.bincount(index[learned], minlength=len(sequences.keys)) for index in sequences.index)
                ranges = sequences.keys >> np.uint64(range_bits)
                cuts = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)]
                for a, b in zip(cuts, cuts[1:]):
                    yield pa.record_batch({
                        "hash_range": pa.array([int(ranges[a])], pa.int64()), "block": pa.array([found["block"].as_py()], pa.int64()),
                        "deleted": [found["deleted"].as_py()], "keys": [packed(np.diff(sequences.keys[a:b], prepend=np.uint64(0)))],
                        "counts": [packed(counts[a:b])]})

    def answer(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(data, np.uint64), dtype=np.uint64) for data in group["keys"].to_pylist()]
        ends = np.cumsum([0, *map(len, keys)])
        keys, index = np.unique(np.concatenate(keys), return_inverse=True)
        deleted = group["deleted"].to_numpy()
        total, held = np.zeros((2, len(keys)), np.int64)
        for data, own, a, b in zip(group["counts"].to_pylist(), deleted, ends, ends[1:]):
            counts = unpacked(data, np.int64)
            total[index[a:b]] += counts  # no sequence occurs twice in a block
            if own:
                held[index[a:b]] += counts
        n_words = int(((total > 0) & (keys & ONE > 0)).sum())
        spans = [index[a:b] for a, b in zip(ends, ends[1:])]
        return pa.table({
            "block": group["block"], "hash_range": group["hash_range"], "total": [packed(total[span]) for span in spans],
            "held": pa.array([packed(held[span]) if own else None for span, own in zip(spans, deleted)], pa.binary()),
            "n_words": pa.array([n_words, *[0] * (len(spans) - 1)], pa.int64())})

    questions = blocks.select("block", "deleted", "trained", "lengths", "words", "codes").mapInArrow(
        ask, "hash_range bigint, block bigint, deleted boolean, keys binary, counts binary")
    answers = questions.groupBy("hash_range").applyInArrow(
        answer, "block bigint, hash_range bigint, total binary, held binary, n_words bigint")
    return written(answers, "sequence-counts")
