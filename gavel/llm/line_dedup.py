"""Delete blocks of lines that an earlier document has.

Blocks long enough to be more than a stock phrase are deleted from the later
document. Every such block is made up of shortest runs of lines that are long
enough, and each of these points to the first document that has it. So a
document is compared with few others however common its lines are, and none
of its blocks is left without a partner.

The two documents are then aligned, and the alignment alone decides what is
deleted. It is a patience diff: lines found once in both anchor it, and blocks
grow around them. Lines that it leaves over may still belong to a block that
was moved or whose lines repeat; these are aligned by whole runs instead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.text import stored, words_of
from gavel.llm.windows import stretch_hashes

#: Words that an aligned block must have to be deleted.
MIN_BLOCK_WORDS = 20


def line_table(docs: DataFrame) -> DataFrame:
    """Per document its lines as hashes, and the words in each; a line without
    words has none and the hash 0."""
    lines = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    counted = F.transform("lines", lambda line: F.size(words_of(line)))
    with_counts = lines.select("doc_id", "lines", counted.alias("n_words"))
    hashes = F.zip_with("lines", "n_words", lambda line, n: F.when(n > 0, F.xxhash64(F.trim(line))).otherwise(F.lit(0)))
    return with_counts.select("doc_id", hashes.alias("hashes"), "n_words")


def run_table(hashes: list[np.ndarray], n_words: list[np.ndarray], min_words: int) -> tuple[np.ndarray, ...]:
    """The runs of lines with ``min_words`` words that have fewer without their
    last or without their first line: the number of the document, a hash of the
    content, and the places of the first and last line. Any longer block is
    covered by those inside it."""
    sizes = np.array([len(x) for x in hashes])
    owner, offsets = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    lines, words = np.concatenate(hashes), np.concatenate(n_words).astype(np.int64)
    worded = np.flatnonzero(words)
    ends = np.cumsum(words[worded])
    begins, each = ends - words[worded], np.arange(len(worded))
    starts = np.concatenate([each, np.searchsorted(begins, ends - min_words, "right") - 1])
    lasts = np.concatenate([np.searchsorted(ends, begins + min_words), each])
    inside = (starts >= 0) & (lasts < len(worded))
    start, last = (worded[i] for i in np.divmod(np.unique(starts[inside] * len(worded) + lasts[inside]), max(1, len(worded))))
    whole = owner[start] == owner[last]
    start, last = start[whole], last[whole]
    run = stretch_hashes(lines.view(np.uint64), start, last + 1).view(np.int64)
    of = owner[start]
    return of, run, start - offsets[of], last - offsets[of]


def shortest_runs(table: DataFrame, min_words: int) -> DataFrame:
    """The runs of ``run_table`` of every document: ``doc_id`` and ``run``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                of, run, _, _ = run_table(batch["hashes"].tolist(), batch["n_words"].tolist(), min_words)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[of], "run": run})

    return table.where("doc_id is not null").select("doc_id", "hashes", "n_words").mapInPandas(scan, "doc_id long, run long")


def _anchors(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """The longest increasing matching of lines that occur once in either range."""
    once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    place = {line: j for j, line in enumerate(b[b0:b1], b0) if once_b[line] == 1}
    pairs = [(i, place[line]) for i, line in enumerate(a[a0:a1], a0) if line and once_a[line] == 1 and line in place]
    tails: list[int] = []
    chains: list[tuple] = []
    for i, j in pairs:
        k = bisect_left(tails, j)
        link = (i, j, chains[k - 1] if k else None)
        tails[k:k + 1], chains[k:k + 1] = [j], [link]
    chain, found = chains[-1] if chains else None, []
    while chain:
        found.append(chain[:2])
        chain = chain[2]
    return found[::-1]


def patience_blocks(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Ranges of ``a`` that are aligned with equal ranges of ``b``."""
    blocks, pending = [], [(0, len(a), 0, len(b))]
    while pending:
        a0, a1, b0, b1 = pending.pop()
        at, bt = a0, b0
        for i, j in _anchors(a, b, a0, a1, b0, b1):
            if i < at or j < bt:
                continue
            start, stop = i, i + 1
            while start > at and j - (i - start) > bt and a[start - 1] == b[j - (i - start) - 1]:
                start -= 1
            while stop < a1 and j + stop - i < b1 and a[stop] == b[j + stop - i]:
                stop += 1
            blocks.append((start, stop))
            pending.append((at, start, bt, j - (i - start)))
            at, bt = stop, j + stop - i
        if (at, bt) != (a0, b0):
            pending.append((at, a1, bt, b1))
    return sorted(blocks)


def common_lines(a: np.ndarray, a_words: np.ndarray, b: np.ndarray, b_words: np.ndarray, min_words: int) -> np.ndarray:
    """The places of the lines of ``a`` in blocks of at least ``min_words`` words that ``b`` has too."""
    found = np.zeros(len(a), bool)
    for start, stop in patience_blocks(a.tolist(), b.tolist()):
        found[start:stop] |= a_words[start:stop].sum() >= min_words
    if np.isin(a[~found & (a_words > 0)], b).any():
        of, run, starts, lasts = run_table([a, b], [a_words, b_words], min_words)
        both = (of == 0) & np.isin(run, run[of == 1])
        for start, last in zip(starts[both].tolist(), lasts[both].tolist(), strict=True):
            found[start : last + 1] = True
    return np.flatnonzero(found)


def repeated_lines(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """For each document with lines in a block which an earlier document has:
    ``doc_id`` and ``deleted``, the places of those lines."""
    table = stored(line_table(docs), "lines")
    runs = shortest_runs(table, min_block_words)
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    pairs = stored(runs.join(firsts, "run").where("doc_id > first_id").select("doc_id", "first_id").distinct(), "pairs")
    earlier = table.select(F.col("doc_id").alias("first_id"), F.col("hashes").alias("first_hashes"), F.col("n_words").alias("first_words"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [common_lines(*row[1:], min_block_words) for row in batch.itertuples(index=False)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "deleted": found})

    both = pairs.join(table, "doc_id").join(earlier, "first_id").select("doc_id", "hashes", "n_words", "first_hashes", "first_words")
    places = F.array_distinct(F.flatten(F.collect_list("deleted"))).alias("deleted")
    return stored(both.mapInPandas(align, "doc_id long, deleted array<int>").groupBy("doc_id").agg(places), "repeated-lines")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated blocks deleted from ``text``, and documents
    of which nothing is left dropped. Other columns stay as they are.

    "Earlier" means a smaller ``doc_id``. Documents without text stay, as do
    lines repeated within a document only. Rows that share a ``doc_id`` are
    taken as copies of one document: each stays or goes, with the same lines.
    """
    deleted = repeated_lines(docs).select(F.col("doc_id").alias("_of"), F.col("deleted").alias("_deleted"))
    # Asked for, so that the plan is the same at every size: the list of deleted lines grows with the corpus.
    joined = docs.join(deleted.hint("merge"), F.col("doc_id") == F.col("_of"), "left")
    joined = joined.withColumn("_lines", F.when(F.col("_of").isNotNull(), F.split("text", "\n")))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_deleted")
    left = F.array_join(F.transform(places, lambda i: F.get("_lines", i)), "\n")
    cleaned = joined.withColumn("text", F.when(F.col("_lines").isNotNull(), left).otherwise(F.col("text")))
    return cleaned.where(F.col("_lines").isNull() | F.col("text").rlike(r"[^\x09-\x0D ]")).select(docs.columns)


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the blocks of earlier documents."""
    return dedup_lines(spark.read.parquet(f"{root}/documents.parquet"))
