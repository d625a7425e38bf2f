"""Near copies, fingerprints and site lines against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from llm.batches import small_batches
from llm.components import components
from llm.fingerprints import edited, likeness, passage_digests, differing_passages, version_fingerprints
from llm.near_copies import (drop_near_copies, forest_links, near_copy_classes, sequences, sketched_alike, sketches,
                             word_hashes)
from llm.site_lines import drop_site_lines
from llm.storage import checkpointed
from tests.llm.rows import documents, odd_documents, prose


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def classes_by_brute_force(rows):
    """Groups of row numbers connected by a similarity of 0.8 or equal texts, and links per text."""
    groups, links, sets = list(range(len(rows))), defaultdict(set), [shingles(text) for _, text in rows]
    for i, j in combinations(range(len(rows)), 2):
        a, b = rows[i][1] or "", rows[j][1] or ""
        near = len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0
        if near and a != b:
            links[a].add(b)
            links[b].add(a)
        if near or a == b:
            groups = [groups[i] if g == groups[j] else g for g in groups]
    return groups, links


def near_copies():
    """A text with many slightly changed copies, pairs at about the threshold, and lone texts."""
    pick = random.Random(8)
    texts = [prose(n, n) for n in (80, 200, 400)]
    base = texts[1].split(" ")
    for changes in [1] * 12 + [2] * 12 + [3] * 12 + [8] * 4:
        words = list(base)
        for _ in range(changes):
            words[pick.randrange(len(words))] = f"new{pick.randrange(999)}"
        texts.append(" ".join(words))
    return texts + [texts[0], texts[0], "a b c", "a b c", "a  b c", "a b c d", "", None]


def test_near_copies_match_brute_force(spark):
    texts = near_copies()
    rows = list(enumerate(texts))
    groups, links = classes_by_brute_force(rows)
    found = {r.doc_id: r for r in near_copy_classes(documents(spark, texts).repartition(3)).collect()}
    smallest = {g: min(i for i, other in enumerate(groups) if other == g) for g in set(groups)}
    assert [found[i].class_id for i in range(len(rows))] == [smallest[g] for g in groups]
    assert [found[i].links for i in range(len(rows))] == [len(links[text or ""]) for text in texts]
    assert found[0].copies == 3
    kept = drop_near_copies(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(smallest.values())


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("llm.near_copies.BLOCK_TEXTS", 7)
    monkeypatch.setattr("llm.near_copies.BLOCK_SKETCHES", 9)
    texts = near_copies()
    _, links = classes_by_brute_force(list(enumerate(texts)))
    assert {r.doc_id: r.links for r in near_copy_classes(documents(spark, texts)).collect()} == {
        i: len(links[text or ""]) for i, text in enumerate(texts)}


def test_near_copies_of_odd_rows(spark):
    docs, texts = odd_documents(spark)
    assert near_copy_classes(docs).count() == len(texts)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({text or "" for text in texts})
    assert near_copy_classes(docs.limit(0)).count() == 0


def test_recall_at_other_thresholds(spark):
    """Made-up pairs of texts at and above each threshold: hardly one is missed, in any number of partitions."""
    pick, texts = random.Random(3), []
    for number in range(300):
        words = [f"w{number}x{i}" for i in range(120)]
        changed = list(words)
        for i in pick.sample(range(120), 1 + number % 12):
            changed[i] = "new"
        texts += [" ".join(words), " ".join(changed)]
    sets = [shingles(text) for text in texts]
    likenesses = [len(a & b) / len(a | b) for a, b in zip(sets[::2], sets[1::2])]
    for threshold in (0.3, 0.5, 0.9):
        found = near_copy_classes(documents(spark, texts).repartition(7), threshold).where("links > 0").count() / 2
        expected = sum(likeness >= threshold for likeness in likenesses)
        assert 0.99 * expected <= found <= expected


def test_texts_of_one_template_do_not_pile_up(spark):
    """2,000 made-up texts that share 60% of their words in one piece have a similarity of some 0.4, and no near copy."""
    template = prose(120, 1)
    texts = [template + " " + " ".join(f"own{n}x{i}" for i in range(80)) for n in range(2000)]
    signed = [sequences(pa.array(texts[i:i + 500]), word_hashes()) for i in range(0, 2000, 500)]
    marks = [mark for found in signed for mark in sketches(*found, 500)]
    likely = sketched_alike(pa.array(marks, pa.binary()), 0.8)
    assert likely.diagonal().all() and likely.sum() == len(texts)
    assert near_copy_classes(documents(spark, texts)).where("links > 0 or class_id != doc_id").isEmpty()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_links_of_a_large_group_need_few_rounds(spark, monkeypatch):
    """Made-up signatures: 500 texts that share every prefix come as stars, which no round has to change."""
    rounds = []
    monkeypatch.setattr("llm.components.checkpointed", lambda df: rounds.append(1) or checkpointed(df))
    signed = spark.range(500).select(F.col("id").alias("text_key"), F.lit(bytes(4 * 2 * 3)).alias("signature"))
    found = components(forest_links(signed.coalesce(1), 2, 3)).collect()
    assert sorted(found) == [(i, 0) for i in range(500)]
    assert len(rounds) <= 2


def test_a_worker_holds_a_megabyte_of_texts_at_a_time():
    texts = pa.record_batch({"text": ["x" * 1000] * 9000})
    sizes = [batch.num_rows for batch in small_batches([texts])]
    assert sum(sizes) == 9000 and max(sizes) * 1000 <= 1.01 * (1 << 20)


def test_peeling_recovers_the_differing_passages():
    texts = [prose(n, n) for n in (5, 60, 700, 3000)]
    changed = [edited(text, prose(400, 9)) for text in texts]
    left, right = passage_digests(texts), passage_digests(changed)
    digests, owners = differing_passages(left, right, len(texts))
    for row in range(len(texts)):
        expected = set(left[0][left[1] == row].tolist()) ^ set(right[0][right[1] == row].tolist())
        assert sorted(digests[owners == row].tolist()) == sorted(expected)
    assert (likeness(left, left, len(texts)) == 1).all()


def test_equal_digests_in_one_text_are_compared():
    """Made-up digests: two passages of the first text share one, which tables of any size cannot give away."""
    digests, rows = passage_digests([prose(200, 1), prose(300, 2)])
    left = np.append(digests, digests[0]), np.append(rows, 0)
    right = digests[1:], rows[1:]
    found, owners = differing_passages(left, right, 2)
    assert found.tolist() == [digests[0]] * 2 and owners.tolist() == [0, 0]


def test_fingerprints_follow_descending_ids(spark):
    texts = [prose(n, n) for n in range(30, 90)] + ["", None, "ab"]
    rows = {r.doc_id: r for r in version_fingerprints(documents(spark, texts).repartition(5)).collect()}
    for i, text in enumerate(texts):
        following = texts[i - 1] or ""  # the one before in ascending order; the first is followed by the last
        assert rows[i].edited_sha256 == hashlib.sha256(edited(text or "", following).encode()).hexdigest()
        assert rows[i].n_chars == len(text or "")
    long = [rows[i] for i in range(60)]
    assert np.mean([r.near_edited for r in long]) > 0.5 > 0.1 > np.mean([r.near_next for r in long])
    assert rows[60].fingerprint == rows[61].fingerprint and rows[60].near_next == 0 < rows[61].near_next


def test_fingerprints_of_odd_rows(spark):
    docs, texts = odd_documents(spark)
    rows = version_fingerprints(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert version_fingerprints(docs.limit(0)).count() == 0
    only = version_fingerprints(docs.where("doc_id = 4")).first()
    assert only.near_next == 1


def test_site_lines(spark):
    """Made-up pages: a menu on every page of one site, the same line once on another."""
    pages = [f"MENU home\nbody {i}\n\n  MENU home  " for i in range(20)] + ["MENU home\nother", "plain", None, "MENU home"]
    sites = ["a"] * 20 + ["b", "b", "a", "a"]
    rows = {r.doc_id: r for r in drop_site_lines(documents(spark, pages, source=sites)).collect()}
    assert all(rows[i].text == f"body {i}\n" and rows[i].lines_dropped == 2 and rows[i].n_chars == len(rows[i].text) for i in range(20))
    assert rows[20].text == pages[20] and rows[22].text is None and rows[23].text == ""


def test_a_site_that_is_mostly_menu(spark):
    """Made-up pages of twelve menu lines and one line of their own, which makes them near copies of each other."""
    menu = [f"Menu entry number {i} of this site" for i in range(12)]
    pages = ["\n".join([*menu[:6], f"Own line {i}", *menu[6:]]) for i in range(60)]
    assert [r.text for r in drop_site_lines(documents(spark, pages)).orderBy("doc_id").collect()] == [f"Own line {i}" for i in range(60)]


def test_dropped_lines_equal_a_plain_count(spark):
    """Pages that are no near copies: shares of lines counted in plain Python."""
    pick = random.Random(3)
    stock = [f"stock line {i}" for i in range(12)]
    pages = []
    for i in range(300):
        body = prose(60, i).replace("\n", " ").split(". ")
        for n, line in enumerate(stock):
            if pick.random() < 0.02 * (n + 1):
                body.insert(pick.randrange(1, len(body)) if len(body) > 1 else 0, line)
        pages.append("\n".join(["first " + str(i), *body, "last " + str(i)]))
    count = Counter(line for page in pages for line in set(map(str.strip, page.split("\n"))))
    dropped = {line for line, n in count.items() if n >= 5 and n > 0.08 * len(pages)}
    assert 3 < len(dropped) < 12
    expected = ["\n".join(line for line in page.split("\n") if line.strip() not in dropped) for page in pages]
    assert [r.text for r in drop_site_lines(documents(spark, pages)).orderBy("doc_id").collect()] == expected


def test_copied_pages_are_no_boilerplate(spark):
    texts = ["copied page\nits second line"] * 50 + [f"page {i}" for i in range(30)]
    assert drop_site_lines(documents(spark, texts)).where("lines_dropped > 0").count() == 0


def test_headers_of_a_minority_language_go(spark):
    """Made-up site in two languages: the header of the rarer one is on 3% of its pages, a short sentence on 5%."""
    pages = [f"{prose(40, i)}\n{'So it is.' if i % 20 == 0 else 'So be it ' + str(i)}\n{prose(40, 1000 + i)}" for i in range(400)]
    headed = [("Zur Startseite\nKontakt\n" if i % 33 == 1 else "") + page for i, page in enumerate(pages)]
    rows = {r.doc_id: r for r in drop_site_lines(documents(spark, headed)).collect()}
    assert [rows[i].text for i in range(400)] == pages


def test_lines_of_near_copies_stay(spark):
    """Made-up pages: twelve versions of one page that differ in a word, among many other pages."""
    start, end = prose(150, 1), prose(150, 2)
    texts = [f"{start}\nversion{i}\n{end}" for i in range(12)] + [prose(60, 100 + i) for i in range(100)]
    assert drop_site_lines(documents(spark, texts)).where("lines_dropped > 0").count() == 0


def test_site_lines_of_odd_rows(spark):
    docs, texts = odd_documents(spark)
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, F.col("source")))
    cleaned = drop_site_lines(docs)
    assert cleaned.columns == docs.columns + ["lines_dropped"]
    assert sorted(r.text or "" for r in cleaned.collect()) == sorted(text or "" for text in texts)
    assert drop_site_lines(docs.limit(0)).count() == 0
