"""Token ids of documents in compressed files that give quick access to single documents.

A file set is a folder with two tables. `dictionary` holds one zstandard dictionary and its hash.
`blocks` holds runs of documents in ascending id order: each document's ids are compressed on their
own with the shared dictionary, so that even short ones shrink, and an offset index tells where each
begins in the block's payload. Reading one document touches one block and unpacks one frame.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.batches import small_batches
from llm.storage import new_folder
from llm.tokenizing import WORD_VOCABULARY, vocabulary_path, word_encoder

IDS = np.dtype("<u2")
BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10

BLOCKS = ("part int, start bigint, first_id bigint, last_id bigint, dictionary_hash string, "
          "doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, payload binary")
TOKENS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def append_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents' ids with the end id after each document, and the new offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def train_dictionary(texts: list[str], tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary for serialised ids; empty if there is too little text to learn from."""
    ids, offsets = append_id(*word_encoder(tokenizer).encode(pa.array(texts, pa.string())), end_id)
    samples = [ids[a:b].astype(IDS).tobytes() for a, b in zip(offsets, offsets[1:])]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                      sample_docs: int = 500) -> None:
    """Encode every whole text, append the end id and write the files to the new folder `path`.

    Only the dictionary is fitted on `sample_docs` documents; it affects sizes, not contents. A null
    text counts as empty and yields the end id alone. Rows with equal or null doc_id are kept; nulls
    come first. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or vocabulary_path(WORD_VOCABULARY)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sample = [row.text for row in docs.select(F.substring("text", 1, 20_000).alias("text")).limit(sample_docs).collect()]
    dictionary = train_dictionary(sample, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, start = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, limit=BLOCK_BYTES):
            ids, offsets = append_id(*word_encoder(tokenizer).encode(batch["text"]), end_id)
            raw = memoryview(ids.astype(IDS)).cast("B")
            frames = [compressor.compress(raw[2 * a:2 * b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            doc_ids, n_tokens = batch["doc_id"].to_pylist(), np.diff(offsets)
            ends = np.cumsum([0, *map(len, frames)])
            cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // BLOCK_BYTES)) + 1).tolist(), len(frames)]
            for a, b in zip(cuts, cuts[1:]):
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start": start, "first_id": doc_ids[a], "last_id": doc_ids[b - 1],
                    "dictionary_hash": digest, "doc_ids": doc_ids[a:b], "n_tokens": n_tokens[a:b].tolist(),
                    "offsets": (ends[a:b + 1] - ends[a]).tolist(), "payload": b"".join(frames[a:b])}], schema=block_schema)
                start += int(n_tokens[a:b].sum())

    block_schema = pa.schema([
        ("part", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
        ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())), ("payload", pa.binary())])
    spark.createDataFrame([(digest, dictionary)], "dictionary_hash string, dictionary binary") \
        .write.parquet(f"{path}/dictionary")
    # Texts are dealt out before they are encoded: finding the range bounds reads the input once more.
    order = ["doc_id", F.xxhash64("text")]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compress, BLOCKS).write.parquet(f"{path}/blocks")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row.dictionary_hash, bytes(row.dictionary)


def _decompressor(written_with: str, dictionary_hash: str, dictionary: bytes) -> zstandard.ZstdDecompressor:
    if written_with != dictionary_hash:
        raise ValueError("the block was written with another dictionary")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def _frames(block: dict, dictionary_hash: str, dictionary: bytes) -> Iterator[np.ndarray]:
    """Each document's token ids, in the block's order."""
    unpack = _decompressor(block["dictionary_hash"], dictionary_hash, dictionary)
    payload = memoryview(block["payload"])
    for a, b in zip(block["offsets"], block["offsets"][1:]):
        yield np.frombuffer(unpack.decompress(payload[a:b]), IDS)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document in file order: the ids before it, its number of ids, and the ids' checksum."""
    dictionary_hash, dictionary = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = (blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("total"))
             .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found = batch.slice(row, 1).to_pylist()[0]
                sums = [zlib.crc32(ids.astype("<u4")) for ids in _frames(found, dictionary_hash, dictionary)]
                lengths = np.array(found["n_tokens"], np.int64)
                yield pa.record_batch({
                    "doc_id": pa.array(found["doc_ids"], pa.int64()),
                    "start": found["before"] + found["start"] + np.cumsum(lengths) - lengths,
                    "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())})

    # one row per written partition, so its size does not depend on the number of documents
    return blocks.join(F.broadcast(parts), "part").mapInArrow(check, TOKENS)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """Token ids of the documents with this id.

    Only blocks whose id range holds it are read, and only the documents' own frames leave them and are unpacked.
    """
    dictionary_hash, dictionary = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)
                                                        | F.col("first_id").isNull())
    place = F.explode(F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.get("doc_ids", i) == doc_id))
    begin, end = F.get("offsets", F.col("place")), F.get("offsets", F.col("place") + 1)
    found = blocks.select("dictionary_hash", "offsets", "payload", place.alias("place")).select(
        "dictionary_hash", F.substring("payload", (begin + 1).cast("int"), (end - begin).cast("int")).alias("frame")).collect()
    return [np.frombuffer(_decompressor(written_with, dictionary_hash, dictionary).decompress(frame), IDS).tolist()
            for written_with, frame in found]


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token files of all documents and describe each document as read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    return read_token_index(spark, path)
