"""Session helpers: the shared working folder and lineage cuts.

Iterative jobs cut their lineage with reliable checkpoints, written under
the folder the cluster names in ``spark.checkpoint.dir``. The library never
invents a local temporary folder: on a cluster that would live on one
machine only and vanish with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from the SparkContext or ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder every executor can reach (for example on HDFS or S3)"
        )
    sc.setCheckpointDir(configured)
    return configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder ``<checkpoint dir>/gavel``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "gavel", *parts])


def dataset_key(root: str) -> str:
    """A short stable key for a data folder, so that stores kept for
    different inputs under the working folder never mix."""
    import hashlib

    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared working folder, for one run."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint, so that it survives lost
    executors and later plans do not grow with every iteration."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back. Lost
    executors don't lose it, and the planner sees its true size."""
    spark = df.sparkSession
    path = fresh_work_path(spark, "stored", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
