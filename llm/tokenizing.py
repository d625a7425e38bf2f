"""Token ids of whole texts from the word-level BPE vocabulary, one Arrow batch at a time."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from llm.chunks import ChunkTable, put_back

WORD_VOCABULARY = "word_bpe_49k.json"
PUNCTUATION = ".,;:!?*&$#%|()"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def without_tails(words: pa.StringArray) -> pa.ListArray:
    """Each word as two parts: its letters, with A to Z in lower case, and the punctuation after them.

    Words of other characters stay whole. So do those with a capital sigma, which depends on its place in the word, and
    with a dotted capital I, which ends in a combining dot that the tokenizer joins with the punctuation after it.
    """
    cores = pc.utf8_rtrim(words, PUNCTUATION)
    divided = pc.and_not(pc.utf8_is_alpha(cores), pc.match_substring_regex(cores, "[Σİ]"))
    parts = pc.if_else(divided, pc.ascii_lower(words), words)
    sizes = pc.binary_length(pc.if_else(divided, cores, words)).to_numpy()
    # both parts of a word lie side by side in the words' own buffer
    starts = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset:parts.offset + len(parts) + 1]
    bounds = np.append(np.column_stack([starts[:-1], starts[:-1] + sizes]).ravel(), starts[-1]).astype(np.int32)
    halves = pa.StringArray.from_buffers(2 * len(parts), pa.py_buffer(bounds), parts.buffers()[2])
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(halves) + 1, 2, np.int32)), halves)


class WordEncoder:
    """Encodes whole texts exactly as the tokenizer file does, without special tokens around them.

    The tokenizer lower-cases, drops white space and splits letters from punctuation, so a word has
    the same ids in any text, case and punctuation.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = ChunkTable(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        plain = [part.isascii() and part.isalpha() and part.islower() for part in parts]
        others = [part for part, is_plain in zip(parts, plain) if not is_plain]
        encodings = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        return [[token.id for token in tokenize(part)] if is_plain else next(encodings).ids for part, is_plain in zip(parts, plain)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's offsets in it; null counts as empty."""
        texts = pc.fill_null(texts, "")
        documents = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = documents.flatten().dictionary_encode()
        ids, bounds = self.parts.encode(without_tails(words.dictionary.cast(pa.string())))
        return put_back(ids, bounds, words.indices.to_numpy(zero_copy_only=False), documents)


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that its table is filled once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
