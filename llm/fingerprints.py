"""Document fingerprints that tell how much two versions share, and which passages differ.

A fingerprint is an invertible Bloom lookup table of a text's passages. Each passage digest is added to
three cells; a cell holds the XOR of its digests, the XOR of their check values and their number. Subtracting two tables leaves only the
passages that differ, and cells with a single one left give it away, which frees further cells. When this
peeling gets stuck, the tables were too small for the difference, and it starts again with larger ones.
Equal digests in one text cancel out in tables of any size. So when tables with ample cells for
all passages do not peel, the sorted digests are compared.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.batches import small_batches
from llm.storage import written

#: A passage ends with a sentence or line, and after a few words at the latest.
PASSAGE = re.compile(r"(?:[^\s.!?]+[^\S\n]*){1,5}[.!?]*\s*|[.!?]+\s*|\s+")
CELLS = 24
GROWTH = 4
HASHES = 3
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Added to a digest before each of the hash functions that choose its cells, and before the one of its check value.
SHIFTS = np.arange(1, HASHES + 2, dtype=np.uint64) * MIX

COMPARED = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
            "near_edited double, near_next double")
EDGE = "part int, is_last boolean, text string"


def scramble(values: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit number for each."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def check_values(digests: np.ndarray) -> np.ndarray:
    """A value that follows from each digest, so that a mix of several is recognised."""
    return (scramble(digests + SHIFTS[HASHES]) >> np.uint64(32)).astype(np.uint32)


def passage_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the texts' passages, and the text of each. The n-th repeat of a passage has its own."""
    found = [PASSAGE.findall(text) for text in texts]
    rows = np.repeat(np.arange(len(texts)), list(map(len, found)))
    plain = np.fromiter((xxhash.xxh64_intdigest(p) for passages in found for p in passages), np.uint64, len(rows))
    order = np.lexsort((plain, rows))
    plain, rows = plain[order], rows[order]
    begins = np.concatenate([[True], (plain[1:] != plain[:-1]) | (rows[1:] != rows[:-1])])[:len(rows)]
    starts = np.flatnonzero(begins)
    repeat = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
    return scramble(plain + repeat.astype(np.uint64) * MIX), rows


def cell_numbers(digests: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """One cell in each third of a table for every digest; `cells` are the tables' sizes."""
    third = (cells // HASHES).astype(np.uint64)
    mixed = [scramble(digests + SHIFTS[k]) % third + np.uint64(k) * third for k in range(HASHES)]
    return np.stack(mixed).astype(np.int64)


def build(digests: np.ndarray, tables: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of many tables, one after the other: XOR of the digests in each, XOR of their check values, and their number."""
    total = int(sizes.sum())
    at = (cell_numbers(digests, sizes[tables]) + starts[tables]).ravel()
    order = np.argsort(at, kind="stable")
    mixed, values, at = np.tile(digests, HASHES)[order], np.tile(check_values(digests), HASHES)[order], at[order]
    sums, checks = np.zeros(total, np.uint64), np.zeros(total, np.uint32)
    if len(at):
        begins = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        sums[at[begins]] = np.bitwise_xor.reduceat(mixed, begins)
        checks[at[begins]] = np.bitwise_xor.reduceat(values, begins)
    return sums, checks, np.bincount(at, minlength=total)


def peel(sums: np.ndarray, checks: np.ndarray, counts: np.ndarray, starts: np.ndarray,
         sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take the differing digests out of many subtracted tables at once.

    Returns the digests, the table of each, and which tables were emptied, which is success.
    """
    tables = np.repeat(np.arange(len(sizes)), sizes)
    found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for _ in range(int(sizes.max(initial=0))):  # a mix taken for a digest would come and go for ever
        single = np.flatnonzero(np.abs(counts) == 1)
        single = single[check_values(sums[single]) == checks[single]]
        digests, owner, signs = sums[single], tables[single], counts[single]
        own = (cell_numbers(digests, sizes[owner]) + starts[owner] == single).any(0)
        _, first = np.unique(np.stack([owner[own].astype(np.uint64), digests[own]]), axis=1, return_index=True)
        digests, owner, signs = digests[own][first], owner[own][first], signs[own][first]
        if not len(digests):
            break
        found.append(digests)
        owners.append(owner)
        at = (cell_numbers(digests, sizes[owner]) + starts[owner]).ravel()
        np.bitwise_xor.at(sums, at, np.tile(digests, HASHES))
        np.bitwise_xor.at(checks, at, np.tile(check_values(digests), HASHES))
        np.subtract.at(counts, at, np.tile(signs, HASHES))
    full = np.bincount(tables, (counts != 0) | (sums != 0) | (checks != 0), len(sizes)) > 0
    return np.concatenate(found), np.concatenate(owners), ~full


def differing_when_sorted(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray],
                          chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as `differing_passages` for the pairs marked in `chosen`, from the sorted digests themselves."""
    (digests, rows), (other, others) = ((d[chosen[r]], r[chosen[r]]) for d, r in (left, right))
    signs = np.repeat([1, -1], [len(digests), len(other)])
    digests, rows = np.concatenate([digests, other]), np.concatenate([rows, others])
    order = np.lexsort((digests, rows))
    digests, rows = digests[order], rows[order]
    begins = np.flatnonzero(np.concatenate([[True], (digests[1:] != digests[:-1]) | (rows[1:] != rows[:-1])])[:len(rows)])
    surplus = np.abs(np.add.reduceat(signs[order], begins)) if len(begins) else begins
    return np.repeat(digests[begins], surplus), np.repeat(rows[begins], surplus)


def differing_passages(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], n: int,
                       cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Digests that only one of two texts has, for n pairs of texts, and the pair of each.

    All pairs begin with tables of `cells` cells; those that do not peel go on with larger ones, up
    to twice as many cells as the two texts have passages, which is ample for all of them.
    """
    ample = 2 * (np.bincount(left[1], minlength=n) + np.bincount(right[1], minlength=n))
    found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    waiting = np.arange(n)
    while len(waiting):
        number = np.full(n, -1)
        number[waiting] = np.arange(len(waiting))
        sizes = np.full(len(waiting), cells)
        starts = np.cumsum(sizes) - sizes
        (sums, checks, counts), (other, other_checks, others) = (
            build(digests[number[rows] >= 0], number[rows][number[rows] >= 0], starts, sizes) for digests, rows in (left, right))
        digests, tables, done = peel(sums ^ other, checks ^ other_checks, counts - others, starts, sizes)
        keep = done[tables]
        found.append(digests[keep])
        owners.append(waiting[tables[keep]])
        waiting = waiting[~done]
        stuck = np.zeros(n, bool)
        stuck[waiting[ample[waiting] <= cells]] = True
        if stuck.any():
            digests, rows = differing_when_sorted(left, right, stuck)
            found.append(digests)
            owners.append(rows)
        waiting, cells = waiting[~stuck[waiting]], cells * GROWTH
    return np.concatenate(found), np.concatenate(owners)


def likeness(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Share of their passages that the two texts of each pair have in common; 1 if both have none."""
    total = np.bincount(left[1], minlength=n) + np.bincount(right[1], minlength=n)
    different = np.bincount(differing_passages(left, right, n)[1], minlength=n)
    return 1 - different / np.maximum(total, 1)


def fingerprints(passages: tuple[np.ndarray, np.ndarray], n: int) -> list[bytes]:
    """The smallest table of each text: its cells' digests, then their check values and counts modulo 65,536."""
    sizes = np.full(n, CELLS)
    cells = [part.astype(kind).reshape(n, CELLS) for part, kind in
             zip(build(*passages, np.cumsum(sizes) - sizes, sizes), ("<u8", "<u2", "<u2"))]
    return [b"".join(part.tobytes() for part in parts) for parts in zip(*cells)]


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following text."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def compare_versions(doc_ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Each text but the last against its edited version and against the text after it."""
    n = len(texts) - 1
    versions = [edited(text, following) for text, following in zip(texts, texts[1:])]
    digests, rows = passage_digests(texts)
    own, after = (digests[rows < n], rows[rows < n]), (digests[rows > 0], rows[rows > 0] - 1)
    new = passage_digests(versions)
    return pa.record_batch({
        "doc_id": pa.array(doc_ids[:n], pa.int64()), "n_chars": pa.array(map(len, texts[:n]), pa.int64()),
        "edited_sha256": [hashlib.sha256(version.encode()).hexdigest() for version in versions],
        "fingerprint": pa.array(fingerprints(own, n), pa.binary()),
        "edited_fingerprint": pa.array(fingerprints(new, n), pa.binary()),
        "near_edited": likeness(own, new, n), "near_next": likeness(own, after, n)})


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare it with that and the next document.

    The edited version has the last third of the characters replaced by the beginning of the next document
    in descending order of doc_id; the last document is followed by the first. Equal ids are ordered by a
    hash of the text, and null ids come last. A null text counts as empty; an only document follows itself.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, part = [], [], TaskContext.get().partitionId()
        for batch in small_batches(batches):
            new = batch["text"].to_pylist()
            if not texts:
                yield row(part, False, batch["doc_id"][0].as_py(), new[0])
            ids, texts = ids[-1:] + batch["doc_id"].to_pylist(), texts[-1:] + new
            if len(texts) > 1:
                compared = compare_versions(ids, texts)
                blank = {"part": np.full(len(compared), part, np.int32), "is_last": pa.nulls(len(compared), pa.bool_()),
                         "text": pa.nulls(len(compared), pa.string())}
                yield pa.record_batch({name: compared[name] for name in compared.schema.names} | blank)
        if texts:
            yield row(part, True, ids[-1], texts[-1])

    def row(part: int, is_last: bool, doc_id: int | None, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "is_last": is_last, "doc_id": doc_id, "text": text}], schema=schema)

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in batch.to_pylist():
                yield compare_versions([found["doc_id"], None], [found["text"], found["following"]])

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64()), ("part", pa.int32()), ("is_last", pa.bool_()), ("text", pa.string())])
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.desc("doc_id"), F.xxhash64("text")]
    compared = written(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInArrow(compare, f"{COMPARED}, {EDGE}"), "fingerprints")
    # The first and last text of each partition, two rows a task: each last one meets the next part's first.
    ends = compared.where("is_last is not null").select("part", "is_last", "doc_id", "text")
    in_order = Window.orderBy("part", "is_last")
    first = F.first("text").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last = (ends.withColumn("following", F.coalesce(F.lead("text").over(in_order), first))
            .where("is_last").select("doc_id", "text", "following").mapInArrow(join_ends, COMPARED))
    return compared.where("is_last is null").select(last.columns).unionByName(last).withColumns(
        {name: F.base64(name) for name in ("fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return version_fingerprints(spark.read.parquet(f"{source_dir}/documents.parquet"))
