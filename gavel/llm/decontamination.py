"""Find benchmark items inside documents.

An item is a small set of word shingles and a document a large one, so plain
Jaccard similarity is near zero even where the item is there word for word.
The search asks for containment instead. Items are partitioned by size, and
each partition gets a MinHash sketch just long enough that a document holding
the wanted share of an item must hold one of its sketch hashes: with at most
m shingles missing, one of the m + 1 smallest is present. Candidates are then
verified by exact containment over all shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.text import exploded, shingle_hashes, stored, words_of

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Sketch rows (about 24 bytes each) up to which every executor gets a copy;
#: a larger benchmark is joined by shuffling both sides.
MAX_BROADCAST_ROWS = 2_000_000
#: Letters and digits make words here: punctuation must not hide a leak.
PUNCTUATION = r"[^\p{L}\p{N}]+"


def _shingled(texts: DataFrame, *keys: str) -> DataFrame:
    words = texts.select(*keys, words_of(F.lower("text"), PUNCTUATION).alias("words"))
    return words.select(*keys, F.size("words").alias("n_words"), shingle_hashes("words", SHINGLE_WORDS).alias("shingles"))


def item_sets(benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark items with the set of their shingles."""
    sets = _shingled(benchmark, "item_id").select(
        "item_id", "n_words", F.array_sort(F.array_distinct("shingles")).alias("shingles")
    )
    distinct = stored(sets.distinct(), "benchmark-items").where(F.col("n_words") >= SHINGLE_WORDS)
    return distinct.select("item_id", "shingles", F.xxhash64("item_id", "shingles").alias("item_key"))


def item_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """The smallest hashes of each item, as many as its size partition needs.
    A partition holds the sizes from one power of two to the next."""
    size = F.size("shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    length = F.floor(F.round(largest * (1 - min_containment), 6)).cast("int") + 1
    return items.select("item_key", F.explode(F.slice("shingles", F.lit(1), length)).alias("shingle"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least
    ``min_containment``: ``doc_id, item_id, item_shingles, found, containment``.

    Case and punctuation don't count. Null texts, and items or documents of
    fewer than five words, match nothing. Repeated benchmark rows count once.
    Only ``doc_id`` and ``text``, ``item_id`` and ``text`` are read.
    """
    items = item_sets(benchmark)
    sketches = stored(item_sketches(items, min_containment), "benchmark-sketches")
    if sketches.count() <= MAX_BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    hits = (
        _shingled(docs, "doc_id")
        .select("doc_id", exploded("shingles").alias("shingle"))
        .join(sketches, "shingle")
        .groupBy("doc_id")
        .agg(F.collect_set("item_key").alias("item_keys"))
    )
    candidates = stored(hits, "leak-candidates")
    found = F.size(F.array_intersect("shingles", "doc_shingles"))
    return (
        _shingled(docs.select("doc_id", "text").join(candidates, "doc_id"), "doc_id", "item_keys")
        .select("doc_id", F.col("shingles").alias("doc_shingles"), F.explode("item_keys").alias("item_key"))
        .join(items, "item_key")
        .select("doc_id", "item_id", F.size("shingles").alias("item_shingles"), found.alias("found"))
        .withColumn("containment", F.col("found") / F.col("item_shingles"))
        .where(F.col("containment") >= min_containment)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti")


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
