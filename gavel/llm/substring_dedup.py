"""Remove word sequences that an earlier document has, by suffix trees.

Suffixes are partitioned by the words they start with, and a partition that
would be too large by a longer stretch of words, so each fits in memory. Each
gets its own suffix tree. An inner node is a sequence of words that several
suffixes start with; with what precedes them it gives the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gavel.llm.windows import Context, Suffix, Unit, common_prefix, contexts, merge_spans, repeated_spans, with_spans, word_values

MIN_WORDS = 50
#: Bytes of a word's hash.
WIDTH = 8


def inner_nodes(leaves: list[Context]) -> Iterator[tuple[int, list[Context]]]:
    """The inner nodes of the suffix tree over sorted leaves: depth in words,
    and the leaves below."""
    pending = [leaves]
    while pending:
        below = pending.pop()
        if len(below) < 2:
            continue
        depth = common_prefix(below[0].after, below[-1].after) // WIDTH
        yield depth, below
        step = slice(depth * WIDTH, (depth + 1) * WIDTH)
        for word, child in groupby(below, key=lambda leaf: leaf.after[step]):
            if word:
                pending.append(list(child))


def _reach_to_earlier(leaves: list[Context]) -> Iterator[tuple[Context, int]]:
    """For leaves sorted by what precedes them, how many preceding words each
    has in common with one of a smaller ``doc_id``: the nearest such on this
    side has the most. Without one there is no result."""
    waiting: list[tuple[Context, int]] = []
    previous = None
    for leaf in leaves:
        shared = common_prefix(previous.before, leaf.before) // WIDTH if previous else 0
        # What two leaves share is the least that neighbours between them share.
        while waiting and waiting[-1][0].doc_id >= leaf.doc_id:
            shared = min(shared, waiting.pop()[1])
        if waiting:
            yield leaf, shared
        waiting.append((leaf, shared))
        previous = leaf


def repeats_of_earlier(suffixes: list[Suffix], min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, int]]:
    """Stretches ``doc_id, start, stop`` of at least ``min_words`` words that a
    document with a smaller id has too."""
    leaves = contexts(suffixes)
    for depth, below in inner_nodes(leaves):
        members = sorted(below, key=lambda leaf: leaf.before)
        for side in (members, members[::-1]):
            for leaf, left in _reach_to_earlier(side):
                if left + depth >= min_words:
                    leaf.extend(left, depth)
    for leaf in leaves:
        before, after = len(leaf.before) // WIDTH, len(leaf.after) // WIDTH
        for suffix in leaf.suffixes:
            if suffix.doc_id > leaf.doc_id and before + after >= min_words:
                yield suffix.doc_id, suffix.at - before, suffix.at + after
            elif leaf.right:
                yield suffix.doc_id, suffix.at - leaf.left, suffix.at + leaf.right


WORDS = Unit(word_values, word_values, MIN_WORDS, 8, WIDTH)


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every document.

    Each word inside a window of 50 words that a document with a smaller id
    also has is removed; ``kept`` has the other words, joined by one space. A
    null text has no words. Rows that share a ``doc_id`` don't remove each other.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in batch.itertuples(index=False):
                words = (text or "").encode().split()
                merged = merge_spans(spans) if spans is not None else []
                edges = [0, *(edge for span in merged for edge in span), len(words)]
                kept = [word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    spans = repeated_spans(docs, WORDS, True, repeats_of_earlier)
    return with_spans(docs, spans).mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_words_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document an earlier one has, and the digest of the rest."""
    cleaned = remove_repeated_words(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256")
