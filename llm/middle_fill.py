"""Documents rearranged for fill-in-the-middle training: a model sees both ends and then writes the middle.

Texts are stored as compressed frames, see `llm.frames`. Two cuts, taken from a hash of the document's id,
split a text; only the frames at the cuts are unpacked to rearrange it. Digests stream the frames in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.frames import FRAMED, FRAMED_FIELDS, FramedText, frame_texts
from llm.storage import written

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
#: Order of the marked parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FILLED = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"


def drawn(seed: int, number: int) -> Column:
    """The given one of eight 32-bit numbers drawn from the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("bigint")


def store_texts(docs: DataFrame) -> DataFrame:
    """The documents as a written table of frames, marked where a text already contains a marker."""
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    return written(frame_texts(docs, F.length(text).cast("bigint").alias("n"), marked.alias("marked")), "framed-texts")


def rearrange(source: FramedText, form: str, prefix: int, middle: int) -> FramedText:
    """The text's parts in the order of the form, each after its marker."""
    if form not in FORMS:
        return source
    spans = {PREFIX: (0, prefix), MIDDLE: (prefix, prefix + middle), SUFFIX: (prefix + middle, len(source))}
    out = FramedText()
    for marker in FORMS[form]:
        out.append(marker).copy(source, *spans[marker])
    return out.close()


def restored_pieces(filled: FramedText, form: str) -> Iterator[str]:
    """The original text, from a rearranged one and its form alone."""
    if form not in FORMS:
        yield from filled.pieces()
        return
    at = [0]
    for marker in FORMS[form][1:]:
        at.append(filled.find(marker, at[-1] + len(PREFIX)))
    spans = dict(zip(FORMS[form], zip(at, [*at[1:], len(filled)])))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        start, end = spans[marker]
        yield from filled.pieces(start + len(marker), end)


def fill_in_middle(framed: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearranged texts, as frames, from the table that `store_texts` wrote.

    Returns doc_id, n (characters), form (plain, psm or spm), prefix_chars and middle_chars (null if plain),
    and the new text as starts and frames. Empty texts, texts that hold a marker, and `plain_percent` of the rest
    stay as they are. Equal ids are cut at equal draws; a null id draws as an empty one. Repeated rows are kept.
    A task holds one text's frames and up to two unpacked ones, however long the text is.
    """
    cuts = [drawn(seed, i) % (F.col("n") + 1) for i in (1, 2)]
    plain = (F.col("n") == 0) | F.col("marked") | (drawn(seed, 3) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(drawn(seed, 4) % 100 < spm_percent, "spm").otherwise("psm")
    planned = framed.select(
        "doc_id", "n", form.alias("form"), F.when(~plain, F.least(*cuts)).alias("prefix_chars"),
        F.when(~plain, F.greatest(*cuts) - F.least(*cuts)).alias("middle_chars"), "starts", "frames")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [rearrange(FramedText(starts.as_py(), frames.as_py()), form.as_py(), prefix.as_py(), middle.as_py())
                     for form, prefix, middle, starts, frames in zip(*batch.columns[2:])]
            columns = [pa.array([getattr(text, name) for text in texts], kind) for name, kind in FRAMED_FIELDS]
            yield pa.record_batch([*batch.columns[:5], *columns], names=batch.schema.names)

    return planned.mapInArrow(fill, f"{FILLED}, {FRAMED}")


def filled_texts(filled: DataFrame, restore: bool = False) -> DataFrame:
    """doc_id and the rearranged texts as strings, or the original ones restored from them."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, form, starts, frames in zip(*batch.columns):
                text = FramedText(starts.as_py(), frames.as_py())
                pieces = restored_pieces(text, form.as_py()) if restore else text.pieces()
                yield pa.record_batch({"doc_id": pa.array([doc_id.as_py()], pa.int64()), "text": pa.array(["".join(pieces)], pa.string())})

    return filled.select("doc_id", "form", "starts", "frames").mapInArrow(unpack, "doc_id bigint, text string")


def digest(pieces: Iterator[str]) -> str:
    """SHA-256 of the text in UTF-8, one piece at a time."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.encode())
    return state.hexdigest()


def fill_digests(filled: DataFrame) -> DataFrame:
    """Per document: the digest of the rearranged text, and of the text restored from it."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for form, starts, frames in zip(batch["form"], batch["starts"], batch["frames"]):
                text = FramedText(starts.as_py(), frames.as_py())
                found.append((digest(text.pieces()), digest(restored_pieces(text, form.as_py()))))
            columns = [pa.array(values, pa.string()) for values in zip(*found)] or [pa.array([], pa.string())] * 2
            yield pa.record_batch([*batch.columns[:5], *columns], names=[*batch.schema.names[:5], "output_sha256", "restored_sha256"])

    return filled.mapInArrow(digests, f"{FILLED}, output_sha256 string, restored_sha256 string")


def middle_fill_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange all documents and prove by digests that each text comes back from its new form."""
    return fill_digests(fill_in_middle(store_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))))
