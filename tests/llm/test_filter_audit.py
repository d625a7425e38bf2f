"""The filter audit against a loop over all orders and documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from llm.filter_audit import audit_filters
from tests.llm.rows import documents, odd_documents, prose

LABELS = "doc_id bigint, quality int, toxic int"


def audited(rows: list[tuple], labels: dict[int, tuple[int, int]]) -> set[tuple]:
    """Apply the filters one after another to (doc_id, text, lang) rows, in every order."""
    fails = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                      "E": any((other or "") == text and i is not None and (doc_id is None or i < doc_id) for i, other, _ in rows)})
    found = set()
    for part in {lang or "" for _, _, lang in rows}:
        here = [i for i, row in enumerate(rows) if (row[2] or "") == part]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = here
            for step, letter in enumerate(order, 1):
                removed = [i for i in left if fails[i][letter]]
                redundant = sum(fails[i][letter] for i in here) - len(removed)
                left = [i for i in left if not fails[i][letter]]
                shapley[letter] += len(removed)
                marks = [labels.get(rows[i][0], (0, 0)) for i in removed]
                steps.append((part, "".join(order), step, len(left), len(removed), redundant,
                              sum(fails[i][letter] and sum(fails[i].values()) == 1 for i in here),
                              sum(quality == 1 for quality, _ in marks), sum(toxic == 1 for _, toxic in marks)))
        found |= {row + (shapley[row[1][row[2] - 1]],) for row in steps}
    return found


def test_audit_equals_a_loop_over_orders(spark):
    unlike = [" ".join(f"w{i * 997 + seed}" for i in range(120)) for seed in range(6)]
    texts = [*unlike, unlike[0], unlike[0], unlike[1] + " #", unlike[2].upper(), unlike[3].upper() + " $", prose(90, 1), prose(400, 2),
             prose(400, 2), "A", "", None, "a", "a", "a"]
    languages = ["en", "de", None, ""] * 5
    docs = documents(spark, texts).drop("lang").join(spark.createDataFrame(list(enumerate(languages)), "doc_id bigint, lang string"), "doc_id")
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 20, 1) if i % 5}
    table = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()], LABELS)
    rows = list(zip(range(20), texts, languages))
    found = audit_filters(docs, table).collect()
    assert len(found) == 3 * 600 and set(map(tuple, found)) == audited(rows, labels)


def test_odd_rows_and_empty_table(spark):
    docs, texts = odd_documents(spark)
    rows = [(row.doc_id, text, "en") for row, text in zip(docs.select("doc_id").collect(), texts)]
    no_labels = spark.createDataFrame([], LABELS)
    assert set(map(tuple, audit_filters(docs, no_labels).collect())) == audited(rows, {})
    assert audit_filters(docs.limit(0), no_labels).count() == 0
