"""Idempotent per-batch storage for ``foreachBatch`` sinks.

Each micro-batch is written under its batch id, and a batch whose folder is
complete is never written again, so a batch retried after a failure or a
restart changes nothing. A crashed attempt leaves an incomplete folder
behind; the retry writes a fresh attempt folder, and readers take one
complete attempt per batch id. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gavel.sources import warehouse


class BatchLog:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _complete(self) -> dict[int, str]:
        done: dict[int, str] = {}
        for name in sorted(warehouse.list_children(self.spark, self.path)):
            if not name.startswith("batch="):
                continue
            batch = int(name[6:].split(".")[0])
            if batch not in done and warehouse.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                done[batch] = f"{self.path}/{name}"
        return done

    def has(self, batch_id: int) -> bool:
        return batch_id in self._complete()

    def write(self, batch_id: int, df: DataFrame) -> bool:
        """Store the batch unless it is already stored; True when written now."""
        if self.has(batch_id):
            return False
        folder = f"{self.path}/batch={batch_id}"
        if warehouse.exists(self.spark, folder):
            folder = f"{folder}.{uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(folder)
        return True

    def read(self) -> DataFrame:
        """All stored batches, one attempt each, with their batch id."""
        done = self._complete()
        if not done:
            return self.spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(0).cast("bigint"))
        paths = [p for _, p in sorted(done.items())]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("bigint"))
        )
