"""Token files, packing and SentencePiece ids against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from llm.packing import cut_lengths, pack, sequences
from llm.pieces import PIECE_MODEL, decode_pieces, encode_pieces, piece_digests, piece_encoder
from llm.token_files import read_document, read_token_index, write_token_files
from llm.tokenizing import WORD_VOCABULARY, WordEncoder, vocabulary_path, word_encoder
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose


@pytest.fixture(scope="module")
def words():
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def random_texts(n: int) -> list[str]:
    pick = random.Random(4)
    parts = ["a", "b ", "  ", " ", "▁", "th", "\n", "é", "漢", "\t", "The", "\x00", "</s>", "'s", "Σ", "İ", "İ", "9", "!", ".", "),", "<|endoftext|>"]
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(n)]


def test_word_ids_equal_the_library(words):
    texts = ODD_TEXTS + random_texts(1500) + [prose(500, 3)]
    ids, offsets = word_encoder(vocabulary_path(WORD_VOCABULARY)).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [words(text) for text in texts]


def test_a_word_is_learned_once_for_any_case_and_punctuation():
    encoder = WordEncoder(vocabulary_path(WORD_VOCABULARY))
    texts = [word + tail for word in ["harbour", "Harbour", "HARBOUR"] for tail in ["", ".", ",", "!", "?!", ")."]]
    texts += ["Σ.", "ΟΔΟΣ,", "İ.", "J\u030c!", "J\u030c.", "", "...", None]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [e.ids for e in encoder.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected
    assert sum("harbour" in part.lower() for part in encoder.parts.numbers) == 1


def test_piece_ids_equal_the_library():
    model = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    texts = ODD_TEXTS + random_texts(1500) + [prose(500, 3)]
    ids, offsets = piece_encoder(vocabulary_path(PIECE_MODEL)).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [model.encode(text or "") for text in texts]


def test_texts_that_hold_every_usual_private_character():
    model = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    text = "a b " + "".join(map(chr, range(0xE000, 0xF900)))
    ids, _ = piece_encoder(vocabulary_path(PIECE_MODEL)).encode(pa.array([text]))
    assert ids.tolist() == model.encode(text)


def test_piece_digests_and_decoding(spark):
    model = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    docs, texts = odd_documents(spark)
    expected = sorted((len(ids := model.encode(text or "")), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                       hashlib.sha256(model.decode(ids).encode()).hexdigest()) for text in texts)
    assert sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_digests(docs).collect()) == expected
    decoded = sorted(r.text for r in decode_pieces(encode_pieces(docs)).collect())
    assert decoded == sorted(model.decode(model.encode(text or "")) for text in texts)
    assert piece_digests(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, words):
    docs, texts = odd_documents(spark)
    path = f"{tempfile.mkdtemp(prefix='token-files-')}/t"
    write_token_files(docs.repartition(3), path)
    rows = sorted(read_token_index(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id is None for r in rows] == sorted((r.doc_id is None for r in rows), reverse=True)
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids) and len(rows) == len(texts)
    before = 0
    for row in rows:
        assert row.start == before
        before += row.n_tokens
    crc = lambda text: zlib.crc32(np.array(words(text) + [1], "<u4"))
    assert sorted(r.ids_crc32 for r in rows) == sorted(map(crc, texts))
    assert read_document(spark, path, 4) == [words("word") + [1]]
    assert read_document(spark, path, 10_000) == []
    counted = Counter(ids)
    for doc_id in counted:
        found = read_document(spark, path, doc_id)
        assert sorted(zlib.crc32(np.array(ids, "<u4")) for ids in found) == sorted(r.ids_crc32 for r in rows if r.doc_id == doc_id)


def test_token_files_of_an_empty_table(spark):
    path = f"{tempfile.mkdtemp(prefix='token-files-')}/t"
    write_token_files(documents(spark, ["x"]).limit(0), path)
    assert read_token_index(spark, path).count() == 0


def test_cut_lengths_cover_every_token():
    totals = np.arange(1, 9000, 7)
    docs, starts, lengths = cut_lengths(totals, 4096)
    assert (np.bincount(docs, lengths) == totals).all() and lengths.max() == 4096 and lengths.min() > 0
    same = docs[1:] == docs[:-1]
    assert (starts[1:][same] == (starts + lengths)[:-1][same]).all()


def test_packing_places_every_token_once(spark, words):
    docs, texts = odd_documents(spark)
    more = documents(spark, [prose(n, n) for n in range(20, 900, 9)], doc_id=range(1000, 2000))
    packed = pack(docs.select(more.columns).union(more).repartition(4), keep_ids=True, capacity=512)
    pieces = packed.collect()
    by_sequence, by_document = {}, {}
    for piece in pieces:
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
        if piece.doc_id is not None and piece.doc_id >= 1000:
            by_document.setdefault(piece.doc_id, []).append(piece)
        assert piece.ids_crc32 == zlib.crc32(piece.ids) and len(piece.ids) == 4 * piece.length
    used = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]] and ends[-1] <= 512
        used += ends[-1]
    assert used > 0.97 * 512 * len(by_sequence)
    assert used == sum(len(words(t)) + 1 for t in texts) + sum(len(words(r.text)) + 1 for r in more.collect())
    for row in more.collect():
        parts = sorted(by_document[row.doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == words(row.text) + [2]
    assert sequences(packed).agg({"n_tokens": "sum"}).first()[0] == used
    assert pack(docs.limit(0)).count() == 0
