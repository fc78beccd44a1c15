"""What each filter of a chain removes, for every order of the filters.

Which filter gets the blame for a removed document depends on the order. The
documents are counted once by the set of filters that they fail. A coalition
of filters removes the documents that fail any of its members; a step in an
order is the difference between two coalitions; and the potential of a
coalition, computed from those of its smaller ones, gives the share that each
filter has on average over all orders: the potential of all filters less that
of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.text import stored, words_of


@dataclass(frozen=True)
class Filter:
    """A document fails where ``fails``, a SQL condition on its measurements, holds."""

    letter: str
    fails: str


FILTERS = (
    Filter("A", "n_words < 200"),
    Filter("B", "100 * n_distinct < 50 * n_words"),
    Filter("C", "100 * n_capitals > 2 * n_chars"),
    Filter("D", "has_symbols"),
    Filter("E", "is_copy"),
)

STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``part`` (its source, empty if null), a
    digest of its text, and its measurements. A null text is empty. A text is a
    copy if a smaller ``doc_id`` has the same; rows that share both are not
    copies of each other, and a row without ``doc_id`` is none."""
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words_of(text).alias("words"))
    measured = parts.select(
        "doc_id", "part",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length("text").alias("n_chars"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
        F.col("text").rlike(r"[#$%&*|]").alias("has_symbols"),
    )
    measured = stored(measured, "measured")
    # Joined on both columns, so that a text with many copies is spread by their ids.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    return measured.join(firsts, ["digest", "doc_id"], "left").withColumn("is_copy", F.expr("is_first is null and doc_id is not null"))


def count_failures(measured: DataFrame, labels: DataFrame, filters: tuple[Filter, ...] = FILTERS) -> DataFrame:
    """Per part and set of failed filters (``failed``, a bit for each): documents,
    and those labelled good and toxic. A label that is missing counts as neither;
    of several for a document, the highest counts."""
    failed = sum((F.when(F.expr(f.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(filters)), F.lit(0))
    label = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    marked = measured.select("doc_id", "part", failed.alias("failed")).join(label, "doc_id", "left")
    return marked.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("n_toxic")
    )


def potentials(removed: np.ndarray, n_filters: int) -> np.ndarray:
    """The potential of every coalition times the number of orders, which makes
    it whole. ``removed`` has a column per coalition, numbered by its bits."""
    found = np.zeros_like(removed)
    for coalition in range(1, removed.shape[1]):
        members = [i for i in range(n_filters) if coalition >> i & 1]
        smaller = sum(found[:, coalition ^ (1 << i)] for i in members)
        found[:, coalition] = (factorial(n_filters) * removed[:, coalition] + smaller) // len(members)
    return found


def audit(failures: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, from ``count_failures``.

    ``removed`` documents fall at the step, ``kept`` ones are left after it,
    ``redundant`` ones fail its filter but fell before, ``unique_fails`` fail no
    other, and ``shapley`` is what its filter removes summed over all orders.
    """
    n, everything = len(letters), (1 << len(letters)) - 1
    coalitions = np.arange(everything + 1)
    hit = (coalitions[:, None] & coalitions[None, :] != 0).astype(np.int64)
    orders = np.array(list(permutations(range(n))))
    names = np.repeat(["".join(letters[i] for i in order) for order in orders], n)
    after = np.cumsum(1 << orders, axis=1).ravel()
    at = orders.ravel()
    before = after - (1 << at)

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, *counts in batch.itertuples(index=False):
                # A row each for all, good and toxic documents; a column per coalition.
                removed = np.array([list(x) for x in counts], np.int64) @ hit
                fallen = removed[:, after] - removed[:, before]
                potential = potentials(removed[:1], n)[0]
                yield pd.DataFrame({
                    "part": part, "filter_order": names, "step": np.tile(np.arange(1, n + 1), len(orders)),
                    "kept": sum(counts[0]) - removed[0, after], "removed": fallen[0],
                    "redundant": removed[0, 1 << at] - fallen[0],
                    "unique_fails": removed[0, everything] - removed[0, everything ^ (1 << at)],
                    "good_lost": fallen[1], "toxic_lost": fallen[2],
                    "shapley": potential[everything] - potential[everything ^ (1 << at)],
                })

    def by_failures(column: str) -> F.Column:
        return F.array(*(F.sum(F.when(F.col("failed") == i, F.col(column)).otherwise(0)) for i in coalitions.tolist())).alias(column)

    return failures.groupBy("part").agg(*map(by_failures, ("n", "n_good", "n_toxic"))).mapInPandas(steps, STEP_SCHEMA)


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the standard filters over every document, by source."""
    measured = measure(spark.read.parquet(f"{root}/documents.parquet"))
    failures = count_failures(measured, spark.read.parquet(f"{root}/labels.parquet"))
    return audit(failures, "".join(f.letter for f in FILTERS))
