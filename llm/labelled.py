"""Which labelled documents a classifier may learn from, and which are held out to judge it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Text and label of at most `per_class` documents of each class, chosen by a hash of the id.

    Rows without a label are left out. The chosen ids are few by construction, so they are broadcast. Of rows that
    repeat an id, one counts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out(F.col("doc_id")))
    chosen = reduce(DataFrame.union, [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)])
    found = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
