"""Quality rules on repeated passages, found with suffix arrays over words.

In the sorted suffixes of a text, neighbours share the longest beginnings. The common length with the
nearer neighbour is the longest passage at that place which the text repeats; the union of these passages
is what the text says more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.batches import small_batches
from llm.text_features import byte_counts, distinct_per_row

WHITE_SPACE = r"[\t-\r]"
SYMBOLS = {"symbols": b"#*$%&|<>"}
#: Words from which on a repeated sequence counts as a repeated passage.
PASSAGE = 5
RULES = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
         "longest_repeat bigint, repeated_share double, base_failed boolean, kept boolean")


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order of the keys, and where in it each run of equal keys begins."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.concatenate([[True], ordered[1:] != ordered[:-1]])


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it on that occurs elsewhere in its text.

    `words` are numbers of words, `texts` the ascending numbers of the texts they stand in. The suffix
    array comes from prefix doubling: suffixes that are already told apart are not sorted again.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    order, begins = dense_ranks(texts * (int(words.max()) + 1) + words)
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.flatnonzero(begins)[np.cumsum(begins) - 1]
    rank[n] = -1
    text_ends = np.append(np.searchsorted(texts, texts, "right"), n)
    levels, step = [rank.copy()], 1
    ends = np.append(begins[1:], True)
    tied = np.flatnonzero(~(begins & ends))  # places in the order
    while len(tied):
        suffixes = order[tied]
        follow = suffixes + step
        second = np.where(follow < text_ends[suffixes], rank[np.minimum(follow, n)], -1)
        inner, begins = dense_ranks(rank[suffixes] * (n + 1) + second + 1)
        order[tied] = suffixes[inner]
        rank = rank.copy()
        rank[order[tied]] = tied[begins][np.cumsum(begins) - 1]
        levels.append(rank)
        step *= 2
        tied = tied[~(begins & np.append(begins[1:], True))]
    # Equal ranks at level k mean 2**k equal words: add them up from the longest to the single word.
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = (levels[k][left] == levels[k][right]) & (left < n) & (right < n)
        length = np.where(same, 1 << k, 0)
        common += length
        left, right = np.minimum(left + length, n), np.minimum(right + length, n)
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def covered(lengths: np.ndarray, shortest: int) -> np.ndarray:
    """Whether each word lies in a passage of at least `shortest` words that begins at it or before it."""
    places = np.arange(len(lengths))
    return np.maximum.accumulate(np.where(lengths >= shortest, places + lengths, 0)) > places


def describe_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for the rules, one value per text; null counts as empty."""
    texts, n = pc.fill_null(texts, ""), len(texts)
    chunks = pc.split_pattern(pc.replace_substring_regex(texts, WHITE_SPACE, " "), " ")
    flat = chunks.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(n), np.diff(chunks.offsets.to_numpy()))[real]
    words = flat.filter(pa.array(real))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    lines = pc.split_pattern(texts, "\n")
    written = pc.match_substring_regex(lines.flatten(), r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    line_rows = np.repeat(np.arange(n), np.diff(lines.offsets.to_numpy()))[written]
    repeats = longest_repeats(codes, rows)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, rows, repeats)
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": np.bincount(rows, pc.utf8_length(words).to_numpy(), n).astype(np.int64),
        "n_symbols": byte_counts(texts, SYMBOLS)[0]["symbols"],
        "n_dup_lines": np.bincount(line_rows, minlength=n) - distinct_per_row(line_rows, lines.flatten().filter(pa.array(written)), n),
        "n_repeat_words": np.bincount(rows, covered(repeats, PASSAGE), n).astype(np.int64),
        "longest_repeat": longest}


def repetition_rules(docs: DataFrame, min_words: int = 10, max_repeated: int = 20, max_longest: float = 0.1) -> DataFrame:
    """Counts and verdict for every row.

    `base_failed`: fewer than `min_words` words, or over `max_repeated` percent of them in repeated
    passages of five words or more. `kept`: the base rules hold, and the longest passage that occurs
    more than once has at most the share `max_longest` of the words. A null or empty text has no words and fails.
    Repeated rows are kept; other columns than doc_id and text are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = describe_texts(batch["text"])
            n_words = found["n_words"]
            failed = (n_words < min_words) | (100 * found["n_repeat_words"] > max_repeated * n_words)
            kept = ~failed & (found["longest_repeat"] <= np.maximum(max_longest * n_words, PASSAGE - 1))
            share = found["n_repeat_words"] / np.maximum(n_words, 1)
            yield pa.record_batch({"doc_id": batch["doc_id"], **found, "repeated_share": share, "base_failed": failed, "kept": kept})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(judge, RULES)


def repetition_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts and verdicts of all documents."""
    return repetition_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
