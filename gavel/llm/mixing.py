"""Mix sources to target weights.

Each source's share of all tokens is raised to an exponent and normalised: 1
keeps the natural mix, 0 weighs all sources alike. The exponent is found by
bisection so that the mix reaches a wanted entropy without repeating any
source more often than allowed. The weights are then realised as a schedule:
each source is read in passes, each pass a permutation of its documents drawn
block by block, until its token budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gavel.llm.text import stored, words_of

#: Documents whose order is drawn together.
BLOCK_DOCS = 10_000
#: Tokens in a block of the finished mix, in which every source has its share.
MIX_BLOCK_TOKENS = 1_000_000
BISECTIONS = 30


def mixing_exponent(sources: DataFrame, entropy: float, repeats: float, budget: int) -> float:
    """The exponent in [0, 1] whose mix has ``entropy`` as a share of the
    highest possible, or the nearest above it that reads no source more than
    ``repeats`` times. ``sources`` has ``tokens`` per source."""

    def outcome(exponent: float) -> tuple[float, float]:
        power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
        total, mean_log, most, n = sources.agg(
            F.sum(power), F.sum(power * F.log("tokens")), F.max(power / F.col("tokens")), F.count("*")
        ).first()
        reached = math.log(total) - exponent * mean_log / total
        return (reached / math.log(n) if n > 1 else 1.0), budget * most / total

    low, high = 0.0, 1.0
    if outcome(low)[0] <= entropy and outcome(low)[1] <= repeats:
        return low
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        reached, repeated = outcome(middle)
        low, high = (middle, high) if reached > entropy or repeated > repeats else (low, middle)
    return high


def mix_sources(
    docs: DataFrame, entropy: float = 0.95, repeats: float = 4.0, budget: int | None = None, seed: int = 0
) -> DataFrame:
    """The schedule of the mix: ``doc_id, source, tokens, pass, block, place``.

    Read it in order of ``block`` and ``place``. ``budget`` is the tokens
    (words) to deliver, by default as many as there are; a source may exceed
    its part by less than one document. A null source is a source of its own.
    Sources without any word are left out, and repeated rows are documents of
    their own.
    """
    counted = stored(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("tokens")), "tokens")
    by_source = counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    sources = stored(by_source.where("tokens > 0"), "sources")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    if budget > repeats * total:
        raise ValueError(f"{budget} tokens would repeat every source more than {repeats} times")
    exponent = mixing_exponent(sources, entropy, repeats, budget) if total else 1.0
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    plan = stored(
        sources.select(
            F.col("source").alias("of_source"),
            F.col("tokens").alias("source_tokens"),
            (power / norm * budget).alias("quota"),
            F.ceil(F.col("docs") / BLOCK_DOCS).alias("blocks"),
        ),
        "mix-plan",
    )
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("quota") / F.col("source_tokens")) - 1, F.lit(0)).cast("int"))
    drawn = (
        counted.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("pass", F.explode(passes))
        .withColumn("draw", F.xxhash64(F.lit(seed), "pass", "doc_id"))
        .withColumn("part", F.pmod(F.col("draw"), F.col("blocks")))
    )
    # Where each block begins in its source's sequence of all passes.
    parts = drawn.groupBy("source", "pass", "part").agg(F.sum("tokens").alias("part_tokens"))
    before = Window.partitionBy("source").orderBy("pass", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(
        parts.select(
            F.col("source").alias("of_source"), F.col("pass").alias("of_pass"), F.col("part").alias("of_part"),
            F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("begin"),
        ),
        "mix-blocks",
    )
    same = (
        F.col("source").eqNullSafe(begins["of_source"]) & (F.col("pass") == F.col("of_pass")) & (F.col("part") == F.col("of_part"))
    )
    inside = Window.partitionBy("source", "pass", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = drawn.drop("of_source").withColumn("inside", F.sum("tokens").over(inside) - F.col("tokens"))
    placed = reached.join(begins, same).withColumn("at", (F.col("begin") + F.col("inside")) / F.col("quota"))
    mix_blocks = max(1, math.ceil(budget / MIX_BLOCK_TOKENS))
    return placed.where("at < 1").select(
        "doc_id", "source", "tokens", "pass",
        F.floor(F.col("at") * mix_blocks).alias("block"),
        F.xxhash64(F.lit(seed + 1), "pass", "doc_id").alias("place"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with their places in the schedule, once for each pass that reads
    them. ``pass``, ``block`` and ``place`` take the place of columns of these
    names. Of rows that share a ``doc_id`` one is read, and documents without
    ``doc_id`` are left out."""
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id"])
    places = ("pass", "block", "place")
    schedule = stored(mix_sources(docs).select("doc_id", *places), "schedule")
    return docs.drop(*places).join(schedule, "doc_id")


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """A schedule over all documents, evened out to 95% of the highest entropy."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
