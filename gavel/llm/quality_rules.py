"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a new policy, or the question what a rule
costs, is answered from the ledger without reading the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.text import shingle_hashes, words_of

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails``, a SQL condition on the measurements, holds."""

    name: str
    fails: str


#: A rule's position is its bit. Append new rules; never reorder them.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_text", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "3 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
)

#: Versioned policies: the rules that a document must not fail.
POLICIES = {
    1: ("few_words", "repeated_text"),
    2: ("few_words", "repeated_text", "symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_mask(version: int) -> int:
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in POLICIES[version])


def _repeated_words(hashes: str, order: str) -> Column:
    """Words covered by windows whose hash occurs twice or more. ``order``
    names the array of (hash, position), sorted."""
    last = F.size(order) - 1

    def position_if_repeated(entry: Column, i: Column) -> Column:
        before = (i > 0) & (F.get(F.col(order), i - 1)["hash"] == entry["hash"])
        after = (i < last) & (F.get(F.col(order), i + 1)["hash"] == entry["hash"])
        return F.when(before | after, entry["at"])

    starts = F.array_sort(F.array_compact(F.transform(F.col(order), position_if_repeated)))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda seen, at: F.struct(
            (seen["total"] + F.least(F.lit(REPEAT_WINDOW), at - seen["last"])).alias("total"), at.alias("last")
        ),
        lambda seen: seen["total"],
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)


def measure(docs: DataFrame) -> DataFrame:
    """One row per document with its counts.

    A null or empty text has zero of everything. Other columns are ignored;
    repeated rows are measured each on their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(
        "doc_id",
        text.alias("text"),
        words_of(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x09-\x0D ]")).alias("lines"),
    )
    counted = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        shingle_hashes("words", REPEAT_WINDOW).alias("hashes"),
    )
    # Only texts that repeat a window pay for sorting their windows.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    pairs = F.transform("hashes", lambda value, i: F.struct(value.alias("hash"), i.alias("at")))
    sorted_windows = counted.withColumn("order", F.when(repeats, F.sort_array(pairs)))
    return sorted_windows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(_repeated_words("hashes", "order"), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failed``, the bits of the
    rules that it fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """``ledger`` with ``kept``: true where no rule of the policy fails."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that would
    be kept if it alone were dropped. Documents are first counted by their
    bits, so the rest works on a handful of rows."""
    mask = policy_mask(version)
    by_bits = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    names = [rule.name for rule in RULES]
    rules = F.array(*(F.struct(F.lit(x).alias("rule"), F.lit(1 << names.index(x)).alias("bit")) for x in POLICIES[version]))
    return (
        by_bits.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether the current policy keeps it."""
    ledger = apply_policy(build_ledger(spark.read.parquet(f"{root}/documents.parquet")), max(POLICIES))
    base_failed = F.col("failed").bitwiseAND(F.lit(policy_mask(1))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "kept", "failed",
    )
