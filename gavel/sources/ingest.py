"""Ingestion of the raw auction logs into typed warehouse tables.

Each table is read with its declared schema (a missing or mistyped column
fails the run), exact repeated rows are removed, and all eleven tables are
published together as one new warehouse version. Nothing is trimmed,
re-cased or otherwise normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.session import dataset_key, work_path
from gavel.sources import warehouse
from gavel.sources.schemas import TABLE_NAMES
from gavel.sources.tables import read_table


def ingest_auction_logs(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Publish every raw table under ``target``; returns rows read and written per table."""
    frames = {name: read_table(spark, root, name) for name in TABLE_NAMES}
    version = warehouse.publish_tables(spark, target, ((n, df.dropDuplicates()) for n, df in frames.items()))
    counts = []
    for name in TABLE_NAMES:
        n_read = frames[name].count()
        n_written = spark.read.parquet(f"{version}/{name}").count()
        counts.append((name, n_read, n_written))
    return spark.createDataFrame(counts, "table_name string, n_read bigint, n_written bigint")


def ingest_auction_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest into the warehouse under the session's shared working folder."""
    return ingest_auction_logs(spark, root, work_path(spark, "warehouse", dataset_key(root)))


# ------------------------------------------------------------- reference SQL

INGEST_AUCTION_LOGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_written"
    for name in TABLE_NAMES
)
