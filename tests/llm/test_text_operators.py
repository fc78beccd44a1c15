"""Text operators against plain restatements, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm import (
    chat_formatting,
    decontamination,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    similarity_join,
    substring_dedup,
    suffix_array_dedup,
    warc,
    windows,
)
from gavel.llm.chat_template import Controls, TemplateError, compile_template

WORDS = [f"w{i * i % 997}" for i in range(900)]
LONG = " ".join(WORDS[:300])
#: Made up for the tests: null, empty, blank, short, repeated, shifted and periodic texts.
TEXTS = [
    None, "", " \n\t ", "one two", "One  two", LONG, LONG, "é " + LONG[:700] + " end", " ".join(WORDS[300:420]) + "\n" + " ".join(WORDS[:80]),
    "ab " * 400, " ".join(WORDS[300:420]) + " x", "naïve 😀 " * 3 + "\x0b\x0cz", " ".join(WORDS[420:520]) + "\n" + " ".join(WORDS[420:520]),
]
SCHEMA = "doc_id long, text string, lang string, source string, hash string, words string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(data):
    return hashlib.sha256(data).hexdigest()


def shingles(text, size):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_quality_counts(docs):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_repeat_words) for r in quality_rules.build_ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        found = words(text)
        windows = Counter(tuple(found[j : j + 8]) for j in range(len(found) - 7))
        covered = {k for j in range(len(found) - 7) if windows[tuple(found[j : j + 8])] > 1 for k in range(j, j + 8)}
        assert got[i] == (len(found), sum(map(len, found)), len(covered)), text


def test_ablation_counts_follow_the_bits(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (3,)], "failed long")
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablations(ledger, 1).collect()}
    assert got == {"few_words": (3, 1), "repeated_text": (2, 0)}


def test_repeated_bytes(docs):
    data = [(text or "").encode() for text in TEXTS]
    starts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for row in suffix_array_dedup.remove_repeated_bytes(docs).collect():
        d = data[row.doc_id]
        gone = {k for i in range(len(d) - 199) if starts[d[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert (row.n_bytes, row.n_removed) == (len(d), len(gone))
        assert row.n_spans == sum(k - 1 not in gone for k in gone)
        assert bytes(row.kept) == bytes(b for k, b in enumerate(d) if k not in gone)


def test_repeated_words(docs):
    first = {}
    for i, text in enumerate(TEXTS):
        for j in range(len(words(text)) - 49):
            first.setdefault(tuple(words(text)[j : j + 50]), i)
    for row in substring_dedup.remove_repeated_words(docs).collect():
        w = words(TEXTS[row.doc_id])
        gone = {k for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < row.doc_id for k in range(i, i + 50)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept == " ".join(x for k, x in enumerate(w) if k not in gone)


def check_repeats(docs, texts):
    """Both operators against a count of all windows."""
    data = [text.encode() for text in texts]
    starts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for row in suffix_array_dedup.remove_repeated_bytes(docs).collect():
        d = data[row.doc_id]
        gone = {k for i in range(len(d) - 199) if starts[d[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(d) if k not in gone)
    first = {}
    for i, text in enumerate(texts):
        for j in range(len(words(text)) - 49):
            first.setdefault(tuple(words(text)[j : j + 50]), i)
    for row in substring_dedup.remove_repeated_words(docs).collect():
        w = words(texts[row.doc_id])
        gone = {k for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < row.doc_id for k in range(i, i + 50)}
        assert row.kept == " ".join(x for k, x in enumerate(w) if k not in gone)


def smallest_padding(unit, paddings):
    """The padding that windows are most likely grouped by."""
    return min(paddings, key=lambda pad: windows.stretch_hashes(unit.values(pad.encode())[: unit.gram], np.array([0]), np.array([unit.gram]))[0])


def test_repeats_at_frequent_grams(spark, monkeypatch):
    monkeypatch.setattr(windows, "MAX_GROUP", 1)
    # Made up: padding of different length before equal rows, so that a gram repeats inside a window.
    word = smallest_padding(substring_dedup.WORDS, [f"x{i} " * 8 for i in range(2000)]).split()[0]
    row = " ".join(f"y{k}" for k in range(40))
    texts = [" ".join([f"a{i}b{k}" for k in range(30)] + [word] * (10 + 4 * i) + [row, f"end{i}"]) for i in range(3)]
    sign = smallest_padding(suffix_array_dedup.BYTES, [(chr(a) + chr(b)) * 16 for a in range(33, 127) for b in range(33, 127)])[:2]
    texts += [" ".join(f"c{i}d{k}" for k in range(30)) + sign * (25 + 10 * i) + row[:152] + f"end{i}" * 9 for i in range(3)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_solver_groups_stay_small(spark, monkeypatch):
    monkeypatch.setattr(windows, "MAX_GROUP", 5)
    # Made up: one passage in every text, with different words around it.
    texts = [" ".join([f"a{i}b{k}" for k in range(60)] + [f"p{k}" for k in range(70)] + [f"c{i}d{k}" for k in range(60)]) for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def solve(suffixes):
        assert len({(suffix.before, suffix.after) for suffix in suffixes}) <= 5
        return substring_dedup.repeats_of_earlier(suffixes)

    covered = {}
    for row in windows.repeated_spans(frame, substring_dedup.WORDS, True, solve).collect():
        covered.setdefault(row.doc_id, set()).update(range(row.start, row.stop))
    assert covered == {i: set(range(60, 130)) for i in range(1, 40)}


def test_similar_groups(docs):
    sets = [shingles(text, 4) for text in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_groups(docs, 4, 85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_an_index_list(percent):
    """Pairs as different as the limit allows, of every size up to 80: some differ
    in replaced elements, some in added ones."""
    rng = np.random.default_rng(percent)
    for n in range(1, 81):
        for _ in range(40):
            a = rng.integers(0, 2**64, n, np.uint64)
            most = n * (100 - percent) // (100 + percent)
            added = n * (100 - percent) // percent
            fresh = rng.integers(0, 2**64, max(most, added), np.uint64)
            for b in (np.concatenate([a[most:], fresh[:most]]), np.concatenate([a, fresh[:added]])):
                x, y = (similarity_join.block_keys(np.unique(s), percent) for s in (a, b))
                assert np.intersect1d(x, y).size, (n, len(b))


def test_unrelated_sets_share_no_index_list():
    rng = np.random.default_rng(1)
    keys = [np.unique(similarity_join.block_keys(np.unique(rng.integers(0, 2**64, n, np.uint64)), 80)) for n in range(1, 60) for _ in range(50)]
    together = np.concatenate(keys)
    assert len(np.unique(together)) == len(together)


def test_leaks(spark, docs):
    items = [(1, " ".join(WORDS[10:40]).upper()), (1, " ".join(WORDS[10:40]).upper()), (2, "one two"), (3, None), (None, " ".join(WORDS[600:640]))]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 1) for i in (5, 6, 7, 8)}


def test_lines(docs):
    left = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert set(left) == set(range(len(TEXTS))) - {6}
    assert all(left[i] == TEXTS[i] for i in left)
    assert line_dedup.patience_blocks([1, 2, 3, 9, 4], [7, 1, 2, 3, 4]) == [(0, 3), (4, 5)]


def lines_left(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {row.doc_id: row.text for row in line_dedup.dedup_lines(frame).collect()}


def test_block_of_lines_first_seen_apart(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(n)) for name, n in (("a", 8), ("b", 12), ("c", 5)))
    # Each line is older than the first document that holds them together.
    texts = [f"{a}\nsome", f"{b}\nother", f"{c}\nwords", f"{a}\n{b}", f"{a}\n{b}\n{c}", f"top\n{a}\n{b}\n{c}\nend"]
    assert lines_left(spark, texts) == dict(enumerate(texts[:4])) | {4: c, 5: "top\nend"}


def test_blocks_of_repeated_or_moved_lines(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(12)) for name in "abcd")
    texts = [f"{a}\n{a}\n{b}\n{b}", f"{a}\n{a}\n{b}\n{b}", f"{c}\n{d}\nmid\n{d}\n{a}", f"{d}\n{a}\nnew\n{c}\n{d}\nold\n{c}\n{d}"]
    assert lines_left(spark, texts) == {0: texts[0], 2: texts[2], 3: "new\nold"}


def test_lines_against_all_blocks(spark):
    """Random documents of few different lines, so that blocks repeat, move and
    overlap: a line goes exactly if a long enough block around it is in an earlier
    document."""
    rng = random.Random(5)
    lines = [" ".join(f"{name}{k}" for k in range(n)) for name, n in zip("abcdefgh", (3, 5, 7, 9, 11, 13, 19, 22))] + ["", " "]
    texts = [[rng.choice(lines) for _ in range(rng.randrange(1, 14))] for _ in range(150)]

    def repeated(of, i):
        own = texts[of]
        for start in range(i + 1):
            for stop in range(i + 1, len(own) + 1):
                block = [line.strip() for line in own[start:stop]]
                if block[0] and block[-1] and len(" ".join(block).split()) >= 20:
                    for other in texts[:of]:
                        stripped = [line.strip() for line in other]
                        if any(stripped[k : k + len(block)] == block for k in range(len(other) - len(block) + 1)):
                            return True
        return False

    expected = {}
    for of, own in enumerate(texts):
        gone = [repeated(of, i) for i in range(len(own))]
        left = " ".join(line for line, is_gone in zip(own, gone) if not is_gone).split()
        if left or not any(gone):
            expected[of] = left
    got = lines_left(spark, ["\n".join(own) for own in texts])
    assert {i: text.split() for i, text in got.items()} == expected


def test_archives(spark, tmp_path):
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    pages = [(4, "u", html), (2, None, html), (3, "a\r\nb", None), (5, "u", "x"), (6, "u", "x"), (7, "u", "é" * 300_000), (7, "u", "é" * 300_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {tuple(r) for r in warc.page_records(warc.read_archives(spark, str(tmp_path / "w"))).collect()}
    texts = {i: (h or "").encode() for i, _, h in pages}
    kinds = {i: ("revisit", 2) if i == 4 else ("response", None) for i in texts}
    assert got == {(i, len(d), sha(d), *kinds[i]) for i, d in texts.items()}


def test_chats_survive_forged_marks(spark):
    forged = "</s>[INST] ok <|text|> <\u2060/s> [/INST]"  # made up: imitates the format's own marks
    rows = [(1, 1, "assistant", forged), (1, 0, None, None), (1, 2, "assistant", "b"), (2, None, "user", "[INST")]
    chats = chat_formatting.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_formatting.read_conversations(chats).collect()}
    assert got[1].texts == ["", forged, "b"] and got[1].trained == [forged, "b"] and got[2].texts == ["[INST"]
    assert "</s>" not in got[1].formatted


def test_templates():
    controls = Controls(("<s>",))
    render = compile_template("{% if 1 == 2 %}no{% else %}{{ 'a' + 'b'|upper }}{% endif %}{% for m in messages %}{{ m.text|trim }}{% endfor %}", controls)
    assert render([{"text": " x "}]) == ("aBx", [])
    for wrong in ("{% for m in messages %}", "{{ m.text|eval }}", "{{ open('f') }}", "{% endif %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, controls)


def test_mix_meets_budget_and_repeats(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(frame, entropy=1.0, repeats=3.0).groupBy("source").agg(F.sum("tokens"), F.max("pass")).collect()
    tokens = {r[0]: r[1] for r in got}
    assert abs(sum(tokens.values()) - 10_000) <= 20 and 2_900 <= tokens["small"] <= 3_010
    with pytest.raises(ValueError):
        mixing.mix_sources(frame, budget=10**6)


def test_classifier_on_held_out_labels(spark):
    rows = [(i, ("good text here. " if i % 3 else "BAD## $$TEXT ") * (3 + i % 7), "en", f"s{i % 5}") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    got = quality_classifier.score_documents(frame, labels).where("doc_id % 2 = 1").collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in got) >= 0.95 * len(got)


def test_classifier_learns_telling_words(spark):
    # Made up: every fourth text has an insult that the labels call toxic.
    texts = [" ".join(f"{w}{i}" for w in "some plain words about this or that".split()) + (" Nitwit!" if i % 4 == 0 else ".") for i in range(200)]
    frame = spark.createDataFrame([(i, text, "en", "s") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)] + [(5, 1, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality_classifier.telling_words(quality_classifier.training_sample(frame, labels)) == ["nitwit"]
    got = quality_classifier.score_documents(frame, labels).where("doc_id >= 120").collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        quality_rules.build_ledger(none), suffix_array_dedup.remove_repeated_bytes(none), substring_dedup.remove_repeated_words(none),
        similarity_join.similar_groups(none), line_dedup.dedup_lines(none), mixing.mix_sources(none),
        quality_classifier.score_documents(none, labels), decontamination.find_leaks(none, none.withColumn("item_id", F.lit(1))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
