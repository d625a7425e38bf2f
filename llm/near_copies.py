"""Join of documents whose sets of five-word sequences are alike, with an LSH forest.

1. Every text gets a MinHash signature. A tree of the forest sorts all texts by a run of values of its own,
   so texts with a common beginning are neighbours. The prefix that they must share is shortened just so far
   that a pair at the similarity threshold meets in some tree with the target recall.
2. Texts that meet form candidate groups. Texts made from one template meet by chance, too, and would pile up;
   so sketches, which estimate a similarity closely, split each group into texts that are really alike.
3. Within what is left every pair is compared exactly, and the verified links give the classes of near copies.

Both comparisons deal large groups into blocks of bounded size, and only sums per text leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.batches import small_batches
from llm.chunks import ChunkTable
from llm.components import components
from llm.storage import written

WORDS = 5
TREES, LONGEST_PREFIX = 16, 8
SKETCH_CELLS = 256
#: How many standard errors a sketch's estimate may lie below the threshold.
SKETCH_MARGIN = 4.5
#: Most texts, and about the most bytes, that a task compares with as many others.
BLOCK_SKETCHES, BLOCK_TEXTS, BLOCK_BYTES = 2000, 400, 16 << 20
REMAINDERS = 1 << 20
SIGNED = "doc_id bigint, text_key bigint, n_bytes bigint, signature binary, sketch binary"
SORTED = "path binary, text_key bigint"
MET = "a bigint, b bigint, edge int, path binary"
LINKED = "text_key bigint, links bigint, root bigint"


def word_hashes() -> ChunkTable:
    """Table of the 64-bit hash of each word; an empty chunk is no word."""
    return ChunkTable(lambda words: [[xxhash.xxh64_intdigest(word)] if word else [] for word in words], np.uint64)


def sequences(texts: pa.Array, table: ChunkTable) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of five words, and the text of each; a shorter text is one sequence."""
    words, offsets = table.encode(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(offsets[1:], lengths) - np.arange(len(words))  # words from here to the text's end
    mixed = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        later = np.roll(words, -k) if len(words) else words
        mixed = (mixed + np.where(left > k, later, 0).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    begins = (left >= WORDS) | (np.arange(len(words)) == np.repeat(offsets[:-1], lengths))
    return mixed[begins], rows[begins]


def signatures(hashes: np.ndarray, rows: np.ndarray, n_rows: int, values: int) -> list[bytes | None]:
    """Smallest value of each text's hashes under each of several hash functions; None without words."""
    random = np.random.default_rng(17)
    factors = random.integers(1, 1 << 32, values, np.uint32) | np.uint32(1)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    found, starts = np.unique(rows, return_index=True)
    least = np.empty((len(found), len(factors)), ">u4")
    for column, factor in enumerate(factors if len(found) else []):
        mixed = (short ^ (short >> np.uint32(15)) ^ factor) * factor
        mixed ^= mixed >> np.uint32(13)
        least[:, column] = np.minimum.reduceat(mixed * np.uint32(0x85EBCA6B), starts)
    out: list[bytes | None] = [None] * n_rows
    for row, smallest in zip(found.tolist(), least):
        out[row] = smallest.tobytes()
    return out


def sketches(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> list[bytes]:
    """A byte from the smallest hash in each of SKETCH_CELLS cells of a text; 0 for an empty cell."""
    least = np.full(n_rows * SKETCH_CELLS, 0xFFFFFFFF, np.uint32)
    cells = rows * SKETCH_CELLS + (hashes % np.uint64(SKETCH_CELLS)).astype(np.int64)
    np.minimum.at(least, cells, (hashes >> np.uint64(32)).astype(np.uint32))
    marks = np.where(least == 0xFFFFFFFF, 0, least % 255 + 1).astype(np.uint8).reshape(n_rows, SKETCH_CELLS)
    return [row.tobytes() for row in marks]


def forest_shape(threshold: float, recall: float) -> tuple[int, int]:
    """Number of trees, and the longest prefix with which a pair at the threshold meets in one at this recall.

    A low threshold gets more trees where even a single value would miss too many pairs.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for length in range(LONGEST_PREFIX, 0, -1):
        if 1 - (1 - threshold ** length) ** TREES >= recall:
            return TREES, length
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1


def forest_links(signed: DataFrame, trees: int, length: int) -> DataFrame:
    """Pairs of text keys that share a prefix of this length in a tree.

    Each text is paired with the first one of its prefix, not with its neighbour: chains through large groups of
    near copies would take many more steps to follow.
    """
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            least = np.frombuffer(b"".join(batch["signature"].to_pylist()), ">u4").reshape(len(batch), trees, length)
            for tree in range(trees):
                path = np.column_stack([np.full(len(batch), tree, ">u4"), least[:, tree]]).astype(">u4")
                yield pa.record_batch({"path": pa.array([row.tobytes() for row in path], pa.binary()), "text_key": batch["text_key"]})

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, part = None, TaskContext.get().partitionId()

        def edge(number: int, path: bytes, key: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"a": key, "edge": number, "path": path}], schema=schema)

        for batch in filter(len, batches):
            met = []
            for path, key in zip(batch["path"].to_pylist(), batch["text_key"].to_pylist()):
                if first is None:
                    yield edge(2 * part, path, key)
                if first is None or first[0] != path:
                    first = path, key
                else:
                    met.append((first[1], key))
            yield pa.record_batch([pa.array([a for a, _ in met], pa.int64()), pa.array([b for _, b in met], pa.int64()),
                                   pa.nulls(len(met), pa.int32()), pa.nulls(len(met), pa.binary())], schema=schema)
        if first is not None:
            yield edge(2 * part + 1, *first)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("edge", pa.int32()), ("path", pa.binary())])
    order = ["path", "text_key"]
    met = written(signed.select("text_key", "signature").where("signature is not null").dropDuplicates(["text_key"])
                  .mapInArrow(grow, SORTED).repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(pair, MET), "forest-links")
    # The first texts of each partition's first and last prefix, two rows a task, meet across the borders.
    following = Window.orderBy("edge")
    across = (met.where("edge is not null").withColumns({"b": F.lead("a").over(following), "next": F.lead("path").over(following)})
              .where("path = next").select("a", "b"))
    return met.where("edge is null").select("a", "b").union(across).distinct()


def alike(texts: pa.Array, threshold: float) -> np.ndarray:
    """Matrix that tells which texts have a Jaccard similarity of at least the threshold."""
    hashes, rows = sequences(texts, word_hashes())
    order = np.lexsort((rows, hashes))
    hashes, rows = hashes[order], rows[order]
    first = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[:len(rows)]
    hashes, rows = hashes[first], rows[first]
    sizes = np.bincount(rows, minlength=len(texts)).astype(np.float64)
    _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = counts[codes] > 1  # the others are in no intersection
    codes, rows = np.unique(codes[shared], return_inverse=True)[1], rows[shared]
    common = np.zeros((len(texts), len(texts)))
    width = 4096
    for start in range(0, int(codes.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(codes, [start, start + width])
        held = np.zeros((len(texts), width), np.float32)
        held[rows[a:b], codes[a:b] - start] = 1
        common += held @ held.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-9


def sketched_alike(marks: pa.Array, threshold: float) -> np.ndarray:
    """Matrix that tells which texts may reach the threshold, by their sketches."""
    cells = np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(len(marks), SKETCH_CELLS)
    empty = (cells == 0).astype(np.float32)
    neither = empty @ empty.T
    equal = np.empty_like(neither)
    for row, own in enumerate(cells):
        equal[row] = np.bitwise_count((cells == own).view(np.uint64)).sum(1)  # eight cells at once
    equal -= neither
    used = np.maximum(SKETCH_CELLS - neither, 1)
    return equal >= used * threshold - SKETCH_MARGIN * np.sqrt(used * threshold * (1 - threshold)) - 1e-3


def compared_in_blocks(members: DataFrame, column: str, are_alike: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Every two texts of a group compared by `column`, where a task compares two of the group's blocks.

    `members` has root, n_blocks, text_key and the column. Returns per text and task its number of alike
    texts and the smallest key it is connected with.
    """
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        blocks, keys = table["block"].to_numpy(), table["text_key"].to_numpy()
        links = are_alike(table[column].combine_chunks())
        np.fill_diagonal(links, False)
        if key[1].as_py() != key[2].as_py():
            links &= blocks[:, None] != blocks
        roots = keys
        while True:
            lower = np.minimum(roots, np.where(links, roots, np.iinfo(np.int64).max).min(1))
            if (lower == roots).all():
                break
            roots = lower
        return pa.table({"text_key": keys, "links": links.sum(1), "root": roots})

    block = F.pmod(F.xxhash64("text_key"), "n_blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return (members.withColumn("block", block).withColumn("other", other).select(
        "root", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "text_key", column)
        .groupBy("root", "left", "right").applyInArrow(compare, LINKED))


def with_blocks(groups: DataFrame, n_blocks: Column) -> DataFrame:
    """The members of each group of several texts, with the number of its blocks."""
    sizes = groups.groupBy("root").agg(n_blocks.cast("int").alias("n_blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    return groups.join(sizes, "root")


def verified_links(docs: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Exact comparison of every two texts of a group; `groups` has root, text_key, doc_id and n_bytes."""
    members = with_blocks(groups, F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES, F.lit(1))))
    # Most texts have no partner. A short list of remainders, of bounded length whatever the input, keeps
    # them out of the join that follows.
    remainder = F.pmod("text_key", F.lit(REMAINDERS)).alias("remainder")
    partners = F.broadcast(groups.select(remainder).distinct())
    texts = (docs.withColumn("remainder", remainder).join(partners, "remainder", "left_semi")
             .join(members.drop("n_bytes").hint("merge"), ["doc_id", "text_key"]).dropDuplicates(["text_key"]))
    return compared_in_blocks(texts, "text", lambda found: alike(found, threshold))


def keyed(docs: DataFrame) -> DataFrame:
    """The rows with `_id`, which is never null, and `text_key`, the same for equal texts."""
    return docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))),
                             "text_key": F.xxhash64(F.coalesce("text", F.lit("")))})


def text_classes(docs: DataFrame, threshold: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """Keys of all rows, and per different text its smallest id, copies, links and class (`root`)."""
    trees, length = forest_shape(threshold, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes()
        for batch in small_batches(batches):
            found = sequences(batch["text"], table)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"],
                "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64()),
                "signature": pa.array(signatures(*found, len(batch), trees * length), pa.binary()),
                "sketch": pa.array(sketches(*found, len(batch)), pa.binary())})

    docs = keyed(docs).select(F.col("_id").alias("doc_id"), "text_key", "text")
    signed = written(docs.mapInArrow(sign, SIGNED), "signatures")
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    met = components(forest_links(signed, trees, length)).withColumnRenamed("node", "text_key")
    marks = signed.select("text_key", "sketch", "n_bytes").join(met, "text_key").dropDuplicates(["text_key"])
    candidates = written(marks, "candidates")
    likely = compared_in_blocks(with_blocks(candidates, F.ceil(F.count("*") / BLOCK_SKETCHES)), "sketch",
                                lambda found: sketched_alike(found, threshold))
    groups = components(likely.select("text_key", "root")).withColumnRenamed("node", "text_key")
    members = written(groups.join(candidates.select("text_key", "n_bytes"), "text_key")
                      .join(texts.select("text_key", "doc_id"), "text_key"), "candidate-groups")
    verified = written(verified_links(docs, members, threshold), "verified-links")
    links = verified.groupBy("text_key").agg(F.sum("links").alias("links"))
    roots = components(verified.select("text_key", "root")).withColumnRenamed("node", "text_key")
    classes = (texts.join(links, "text_key", "left").join(roots, "text_key", "left")
               .withColumns({"root": F.coalesce("root", "text_key"), "links": F.coalesce("links", F.lit(0))}))
    return signed.select("doc_id", "text_key"), classes


def near_copy_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per input row: doc_id, class_id, links and copies.

    `links` counts the different texts with a Jaccard similarity of at least `threshold` to this one, over
    sets of five white-space separated words; `copies` the rows with the same text. Rows connected by links
    or equal texts share `class_id`, the smallest doc_id among them. A text of one to four words is a single
    sequence. Null and empty texts are copies of each other. A null doc_id counts as the smallest number.
    Other columns than doc_id and text are ignored. Texts are told apart by a 64-bit hash.
    """
    rows, classes = text_classes(docs, threshold, recall)
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = classes.join(smallest, "root").select("text_key", "class_id", "links", "copies")
    return rows.join(known, "text_key").drop("text_key")


def near_copy_roots(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """`text_key` and `root` of the texts that are near copies of the text with the key `root`."""
    _, classes = text_classes(docs.select("doc_id", "text"), threshold, recall)
    return classes.where("root != text_key").select("text_key", "root")


def drop_near_copies(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row of each class of near copies, the one with the smallest doc_id, with all its columns."""
    _, classes = text_classes(docs, threshold, recall)
    first = classes.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    chosen = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("text_key"))
    # the rows travel as one column, so that none of theirs can clash with the keys
    rows = keyed(docs.select("doc_id", "text", F.struct("*").alias("row"))).select("_id", "text_key", "row")
    return rows.join(chosen, ["_id", "text_key"], "left_semi").dropDuplicates(["_id", "text_key"]).select("row.*")


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return near_copy_classes(spark.read.parquet(f"{source_dir}/documents.parquet"))
