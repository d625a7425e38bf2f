"""SentencePiece ids of whole texts, and the texts decoded from them.

No piece of the vocabulary crosses the white-space marker that begins a word. So a text can be cut
before each run of markers, every distinct marked word segmented once, and the ids joined back by
position, with the result that the library gives for the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from llm.batches import small_batches
from llm.chunks import ChunkTable
from llm.tokenizing import vocabulary_path

PIECE_MODEL = "piece_bpe_32k.model"
MARKER = "▁"
ENCODED = "doc_id bigint, ids array<int>"
DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def unused_character(texts: pa.Array) -> str:
    """A private-use character that none of the texts holds."""
    private = chain(range(0xE000, 0xF900), range(0xF0000, 0xFFFFE), range(0x100000, 0x10FFFE))
    return next(c for c in map(chr, private) if not pc.any(pc.match_substring(texts, c)).as_py())


class PieceEncoder:
    """Encodes and decodes whole texts exactly as the SentencePiece model does."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("pieces of this model cross white space, so words cannot be encoded on their own")
        self.words = ChunkTable(self._encode_words)
        self.numerals = np.array([str(i) for i in range(len(pieces))], object)
        self.marker = [self.model.piece_to_id(MARKER)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # the library itself puts one marker before a text, unless the text is empty
        encoded = self.model.encode([word[1:] for word in words], num_threads=1)
        return [self.marker if word == " " else ids for word, ids in zip(words, encoded)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's offsets in it; null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
        cut = unused_character(texts)
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        return self.words.encode(pc.split_pattern(pc.replace_substring_regex(marked, "( +)", cut + r"\1"), cut))

    def digests(self, ids: np.ndarray) -> tuple[str, str]:
        """Hashes of the ids, written as numbers with commas, and of the text decoded from them."""
        return (hashlib.sha256(",".join(self.numerals[ids].tolist()).encode()).hexdigest(),
                hashlib.sha256(self.model.decode(ids.tolist()).encode()).hexdigest())


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that its table is filled once."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and ids of every row's whole text, without begin or end ids.

    A null or empty text has no ids. Repeated rows are kept; other columns are ignored.
    """
    path = model or vocabulary_path(PIECE_MODEL)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, offsets = piece_encoder(path).encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": lists})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, ENCODED)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and the text decoded from each row's ids; no ids or null give an empty text."""
    path = model or vocabulary_path(PIECE_MODEL)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [piece_encoder(path).model.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def piece_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Number of ids, hash of the ids and hash of the decoded text of every row, in one pass."""
    path = model or vocabulary_path(PIECE_MODEL)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in small_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            found = [encoder.digests(ids[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            hashes, decoded = zip(*found)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets),
                                   "ids_sha256": pa.array(hashes), "decoded_sha256": pa.array(decoded)})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, DIGESTS)


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return piece_digests(spark.read.parquet(f"{source_dir}/documents.parquet"))
