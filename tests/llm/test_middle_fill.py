"""Fill-in-the-middle forms against a plain version, and texts restored from them."""

from __future__ import annotations

import hashlib
import random

import pytest

from llm import frames
from llm.frames import FramedText
from llm.middle_fill import fill_digests, fill_in_middle, filled_texts, store_texts
from tests.llm.rows import documents, odd_documents, prose


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    """The rule, spelled out for one document."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, sha(text), sha(text)
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if h4 % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(text), form, a, b - a, sha(out), sha(text)


def sort_key(row: tuple) -> str:
    return repr(tuple(row))


def test_digests_equal_a_plain_version(spark):
    docs, texts = odd_documents(spark)
    ids = [row.doc_id for row in docs.select("doc_id").collect()]
    found = fill_digests(fill_in_middle(store_texts(docs))).collect()
    assert sorted(map(tuple, found), key=sort_key) == sorted(map(expected_row, ids, texts), key=sort_key)


def test_markers_and_halves_of_markers_in_texts(spark):
    parts = ["<", "P", ">", "<P", "S>", "<<", "M", "é", "👍🏽", "<M", "x"]
    pick = random.Random(5)
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(12))) for _ in range(400)]
    framed = store_texts(documents(spark, texts))
    filled = fill_in_middle(framed)
    assert sorted(map(tuple, fill_digests(filled).collect()), key=sort_key) == sorted(map(expected_row, range(400), texts), key=sort_key)
    assert dict(filled_texts(filled, restore=True).collect()) == dict(enumerate(texts))
    assert {form for form, in filled.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert fill_digests(fill_in_middle(store_texts(documents(spark, [])))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_frames_cut_and_find_like_strings(monkeypatch, size):
    monkeypatch.setattr(frames, "FRAME_CHARS", size)
    text = prose(40, 3) + "<M>ü漢🎉" * 3
    framed = FramedText().append(text).close()
    pick = random.Random(size)
    for _ in range(50):
        a, b = sorted((pick.randrange(len(text) + 1), pick.randrange(len(text) + 1)))
        assert "".join(framed.pieces(a, b)) == text[a:b]
        moved = FramedText().append("<S>").copy(framed, a, b).append("end").close()
        assert "".join(moved.pieces()) == f"<S>{text[a:b]}end" and len(moved) == b - a + 6
        assert framed.find("<M>", a) == text.find("<M>", a)


def test_whole_frames_are_moved_without_unpacking(monkeypatch):
    monkeypatch.setattr(frames, "FRAME_CHARS", 100)
    framed = FramedText().append(prose(2000, 1)).close()
    unpacked = set()
    original = FramedText.frame_text
    monkeypatch.setattr(FramedText, "frame_text", lambda self, number: unpacked.add(number) or original(self, number))
    FramedText().copy(framed, 150, 9050).close()
    assert unpacked == {1, 90}
