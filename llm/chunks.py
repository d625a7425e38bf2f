"""Encode every distinct chunk of text once and put the ids back in place.

Tokenizers whose pieces never cross white space give each word the same ids wherever it stands.
Natural text repeats its words, so looking a word up in a table is far cheaper than segmenting it
again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """0 and the running totals of the lengths."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))]).astype(np.int64)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def put_back(ids: np.ndarray, bounds: np.ndarray, rows: np.ndarray, documents: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the documents in one array, and the documents' offsets in it.

    `rows` numbers the documents' chunks one after the other; chunk k has the ids from bounds[k] to bounds[k + 1].
    """
    lengths = bounds[rows + 1] - bounds[rows]
    ends = documents.offsets.to_numpy() - documents.offsets[0].as_py()
    return ids[spans(bounds[rows], lengths)], np.concatenate([[0], np.cumsum(lengths)])[ends]


class ChunkTable:
    """Ids of the distinct chunks seen so far.

    encode_new(chunks) returns one id list per chunk. The table starts afresh once it holds `limit`
    chunks, which bounds its memory and changes no result.
    """

    def __init__(self, encode_new: Callable[[list[str]], list], dtype=np.uint16, limit: int = 400_000):
        self.encode_new, self.dtype, self.limit = encode_new, dtype, limit
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids = np.empty(0, self.dtype)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        encoded = self.encode_new(new)
        lengths = offsets(map(len, encoded))
        self.starts = np.concatenate([self.starts, self.starts[-1] + lengths[1:]])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), self.dtype, lengths[-1])])

    def encode(self, documents: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the documents, each a list of chunks, in one array; and the documents' offsets in it."""
        if len(self.numbers) > self.limit:
            self._clear()
        chunks = documents.flatten().dictionary_encode()
        known = len(self.numbers)
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        rows = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        if len(self.numbers) > known:
            self._learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        return put_back(self.ids, self.starts, rows[chunks.indices.to_numpy(zero_copy_only=False)], documents)
