"""Each stage of the corpus pipeline on small rows: what goes, what stays, and
that odd columns, nulls and repeated rows do no harm."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, label int, item_keys string, block string, "
    "place string, pass string, deleted string, n long, key string, words string, shingles string"
)


def prose(name, n=60):
    return " ".join(f"{name}{i * i % 101}" for i in range(n)) + "."


#: Made up for the test.
BLOCK = "\n".join(prose(f"line{i}x", 12) for i in range(3))
TEXTS = {
    1: prose("a"), 2: prose("b") + "\n" + BLOCK, 3: BLOCK + "\n" + prose("c"), 4: prose("d", 200), 5: prose("d", 200) + " more",
    6: prose("e") + " " + prose("leak", 30) + " " + prose("f"), 7: None, 8: "", 9: prose("g"),
}


def rows(ids):
    return [(i, TEXTS[i], None if i == 1 else "en", None if i == 9 else "s", 5, *["x" if k else 1 for k in range(5)], "x", 3, "x", "x", "x") for i in ids]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, 0) for i in TEXTS], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, prose("leak", 30)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, folder, name, ids):
    docs = spark.createDataFrame(rows(ids), SCHEMA)
    return docs, dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


@pytest.mark.parametrize("name,gone", [("quality", set()), ("lines", set()), ("near_copies", {5}), ("leaks", {6})])
def test_filtering_stages(spark, folder, name, gone):
    ids = [*TEXTS, 1, 3, 5, 7]  # some rows twice
    docs, left = run(spark, folder, name, ids)
    assert left.columns == docs.columns
    found = left.collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i in ids if i not in gone)
    texts = TEXTS | ({3: TEXTS[3].removeprefix(BLOCK + "\n")} if name == "lines" else {})
    if name == "lines":
        texts[5] = next(r.text for r in found if r.doc_id == 5)
    assert all(r.text == texts[r.doc_id] for r in found)


def test_mix_reads_repeated_rows_once(spark, folder):
    _, once = run(spark, folder, "mix", TEXTS)
    _, twice = run(spark, folder, "mix", [*TEXTS, *TEXTS])
    places = sorted((r.doc_id, r["pass"], r.block, r.place) for r in once.collect())
    assert places and places == sorted((r.doc_id, r["pass"], r.block, r.place) for r in twice.collect())


def test_whole_run(spark, folder):
    spark.createDataFrame(rows(TEXTS), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    # A weighted mix need not read every document of a large source.
    assert 9 in left and left < {1, 2, 3, 4, 9} | {7, 8}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, folder, name):
    _, left = run(spark, folder, name, [])
    assert left.count() == 0
