"""Remove byte strings that repeat anywhere, by an enhanced suffix array.

The suffixes at shared grams are sorted, and a scan with a stack over the
common prefixes of neighbours gives the tree of common-prefix intervals: each
interval has all suffixes that agree so far, not just neighbours. What precedes
its members then tells how far the repeat extends to the left for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gavel.llm.windows import Suffix, Unit, byte_values, common_prefix, contexts, merge_spans, repeated_spans, with_spans

MIN_BYTES = 200


def prefix_intervals(after: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals ``length, first, last`` of sorted suffixes."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(after) + 1):
        common = common_prefix(after[i - 1], after[i]) if i < len(after) else -1
        first = i - 1
        while stack and stack[-1][0] > common:
            length, first = stack.pop()
            yield length, first, i - 1
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def maximal_repeats(suffixes: list[Suffix], min_bytes: int = MIN_BYTES) -> Iterator[tuple[int, int, int]]:
    """All occurrences ``doc_id, start, stop`` of repeats of ``min_bytes`` or more.

    Where all members of an interval are preceded alike, the repeat goes on to
    the left; where they differ, each extends as far as it agrees with another.
    """
    order = contexts(suffixes)
    for context in order:
        if len(context.suffixes) > 1 and len(context.before) + len(context.after) >= min_bytes:
            context.extend(len(context.before), len(context.after))
    for length, first, last in prefix_intervals([context.after for context in order]):
        members = sorted(order[first : last + 1], key=lambda context: context.before)
        shared = [0, *(common_prefix(a.before, b.before) for a, b in zip(members, members[1:])), 0]
        for i, context in enumerate(members):
            left = max(shared[i], shared[i + 1])
            if left + length >= min_bytes:
                context.extend(left, length)
    for context in order:
        for suffix in context.suffixes if context.right else ():
            if suffix.copies == 1:
                yield suffix.doc_id, suffix.at - context.left, suffix.at + context.right


BYTES = Unit(byte_values, lambda text: np.frombuffer(text, np.uint8), MIN_BYTES, 32, 1)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    Each byte inside a string of 200 bytes that also starts anywhere else, in
    the same document too, is removed; ``kept`` has the other bytes. A null
    text is empty. Repeated rows are copies of each other.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in batch.itertuples(index=False):
                data = (text or "").encode()
                merged = merge_spans(spans) if spans is not None else []
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(data), len(data) - len(kept), len(merged), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs, BYTES, False, maximal_repeats)
    return with_spans(docs, spans).mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of the rest."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256")
