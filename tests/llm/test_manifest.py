"""The manifest against a tree built level by level on one machine."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from gavel.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and per node its siblings before and after it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])))
        nodes, at = [h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def leaf(row):
    return h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def expected(rows):
    """``rows`` are (doc_id, source, lang, n_chars, text, current_text)."""
    sources = sorted({row[1] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for source in sources:
        members = sorted((row for row in rows if row[1] == source), key=lambda row: (row[0], leaf(row[:5])))
        trees[source] = (members, *tree([leaf(row[:5]) for row in members]))
    root, tops = tree([trees[source][1] for source in sources])
    found = []
    for source, top in zip(sources, tops):
        members, subroot, paths = trees[source]
        for row, path in zip(members, paths):
            folded = leaf((*row[:4], row[5]))
            for before, after in path + top:
                folded = h(before + folded + after)
            found.append((row[0], leaf(row[:5]), subroot, root, h("".join(x + y for x, y in path + top)), folded, folded == root))
    return sorted(found)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, current_text string, leaf string"


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 2, 300], [4400, 1, 16, 257, *[3] * 15]])
def test_every_proof(spark, sizes):
    rows = []
    for k, size in enumerate(sizes):
        source = None if k == 1 else "é" if k == 2 else f"s{k}"
        rows += [(len(rows) * 7 % 5003, source, None, i, f"Text {i}" if i % 5 else None, f"Text {i}" if i % 5 and i % 3 else None) for i in range(size)]
    rows += rows[:1] if len(sizes) == 3 else []  # a repeated row
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = sorted(tuple(r) for r in manifest.check_documents(frame).collect())
    assert got == expected(rows)
    assert all(ok for *_, ok in got) == all(row[4] == row[5] for row in rows)


def test_more_rounds(spark):
    """Trees of single nodes, whose last ancestor is incomplete on several levels."""
    widths = {"a": 1, "b": 16, "c": 273, "d": 4100}
    nodes = {key: [h(f"{key}{i}") for i in range(n)] for key, n in widths.items()}
    rows = [(key, i, len(digests), digest) for key, digests in nodes.items() for i, digest in enumerate(digests)]
    lifted = manifest.exchange(spark.createDataFrame(rows, "tree string, number long, width long, digest string"), "tree")
    got = {(r.tree, r.number): (r.digest, [tuple(level) for level in r.proof]) for r in lifted.collect()}
    for key, digests in nodes.items():
        root, paths = tree(digests)
        assert [got[key, i] for i in range(len(digests))] == [(root, path) for path in paths]


def test_no_documents(spark):
    assert manifest.check_documents(spark.createDataFrame([], SCHEMA).withColumn("lang", F.lit("x"))).count() == 0
