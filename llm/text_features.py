"""Numbers that describe how a text is written, computed for a whole Arrow batch at a time."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURES = ["log_bytes", "log_words", "bytes_per_word", "distinct_words", "upper_case", "symbols", "exclamations",
            "punctuation", "digits", "lines_per_word", "repeated_lines", "compressed_size"]

#: Byte classes counted per text.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"#*$%&|<>=+~^@\\{}[]_", "exclamations": b"!?",
           "punctuation": b".,;:", "digits": b"0123456789", "lines": b"\n"}


def byte_counts(texts: pa.Array, classes: dict[str, bytes] = CLASSES) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Bytes of each class in every text, and the texts' sizes."""
    texts = pc.cast(texts, pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    sizes, starts = np.diff(ends), ends[:-1] - ends[0]
    data = np.append(data, np.uint8(0))  # so that an empty last text has a place to start
    counts = {}
    for name, members in classes.items():
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        counts[name] = np.where(sizes > 0, np.add.reduceat(table[data], starts, dtype=np.int64), 0)
    return counts, sizes


def distinct_per_row(rows: np.ndarray, values: pa.Array, n_rows: int) -> np.ndarray:
    """Number of different values in each row; `rows` holds the row of each value."""
    codes = values.dictionary_encode()
    width = len(codes.dictionary) + 1
    return np.bincount(np.unique(rows * width + codes.indices.to_numpy()) // width, minlength=n_rows)


def distinct_counts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Number of items and of distinct items in each list."""
    lengths = np.diff(lists.offsets.to_numpy())
    return lengths, distinct_per_row(np.repeat(np.arange(len(lists)), lengths), lists.flatten(), len(lists))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text with the values named in FEATURES; null counts as empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.empty((0, len(FEATURES)))
    counts, sizes = byte_counts(texts)
    words, distinct = distinct_counts(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
    lines, distinct_lines = distinct_counts(pc.split_pattern(texts, "\n"))
    packed = np.array([len(zlib.compress(text.as_buffer(), 1)) for text in pc.cast(texts, pa.large_binary())])
    whole = np.maximum(sizes, 1)
    return np.column_stack([
        np.log1p(sizes), np.log1p(words), sizes / words, distinct / words, counts["upper"] / whole,
        counts["symbols"] / whole, counts["exclamations"] / whole, counts["punctuation"] / whole,
        counts["digits"] / whole, counts["lines"] / words, 1 - distinct_lines / lines, packed / (whole + 20)])
