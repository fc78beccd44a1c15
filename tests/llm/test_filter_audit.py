"""The filter audit against applying the filters to every document in every order."""

from __future__ import annotations

import re
from itertools import permutations

from gavel.llm import filter_audit

PLAIN = " ".join(f"w{i}" for i in range(210))
#: Made up for the test: each filter is failed alone, with others, and not at all.
ROWS = [
    (1, PLAIN, "a"), (2, PLAIN, "b"), (3, None, "a"), (4, "", None), (5, "word " * 300, "a"), (6, PLAIN.upper(), "a"), (7, PLAIN + " 5%", "a"),
    (8, "Short & LOUD", ""), (9, "Short & LOUD", "a"), (10, PLAIN + " x", "b"), (10, PLAIN + " x", "b"), (11, PLAIN + " x", "b"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, None), (6, 1, 0), (7, None, 1), (9, 0, 1), (99, 1, 1), (None, 1, 1)]


def fails(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None, "E": any((other or "") == text and i < doc_id for i, other, _ in ROWS),
    }


def replay():
    good = {i for i, quality, _ in LABELS if quality == 1}
    toxic = {i for i, _, bad in LABELS if bad == 1}
    expected = {}
    for part in {source or "" for *_, source in ROWS}:
        docs = [(i, fails(i, text)) for i, text, source in ROWS if (source or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                shares[letter] += len(gone)
                failing = sum(f[letter] for _, f in docs)
                alone = sum(f[letter] and sum(f.values()) == 1 for _, f in docs)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), alone, sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)
                ]
        for (of, order, step), counts in expected.items():
            if of == part:
                counts.append(shares[order[step - 1]])
    return expected


def test_every_order(spark):
    docs = spark.createDataFrame([(*row, "x") for row in ROWS], "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    failures = filter_audit.count_failures(filter_audit.measure(docs), labels)
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit(failures, "ABCDE").collect()}
    assert len(got) == 3 * 120 * 5
    assert got == replay()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.count_failures(filter_audit.measure(docs), labels), "ABCDE").count() == 0
