"""From raw documents to a training mix, in five stages.

Each stage reads the documents that the one before has written. Columns besides
``doc_id``, ``text``, ``lang`` and ``source`` pass through, whatever their names.
An empty table stays empty, and repeated rows share their fate until the mix,
which reads one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.llm import decontamination, line_dedup, mixing, quality_classifier, similarity_join
from gavel.llm.text import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. A null text is judged as an empty one."""
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that a document with a smaller id has, and documents
    of which nothing is left. Those without text stay."""
    return line_dedup.dedup_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Those
    without text are in no group."""
    return similarity_join.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Those without text hold none."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents, some more than once, into a balanced mix of sources. A
    null source is one of its own; sources without any word are left out."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", delete_repeated_lines),
    ("near_copies", drop_near_copies),
    ("leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
