"""Arrow batches of bounded size, whatever the length of the texts in them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Arrays made from a batch take some 20 times its size, and a worker process keeps that memory for its next tasks.
BATCH_BYTES = 1 << 20


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about `limit` bytes of text; a longer text gets a slice of its own."""
    for batch in filter(len, batches):
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        blocks = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def rows_where(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, whose texts `keep` marks as true."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(keep(batch["text"])))

    return docs.mapInArrow(choose, docs.schema)
