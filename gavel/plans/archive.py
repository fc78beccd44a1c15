"""Archiving: split long-finished auctions, with all that belongs to them, from
the working tables.

A run writes each table once, parted into archived and kept rows, and counts
only when all are written. So a run that broke off leaves nothing behind, and
its repetition neither loses nor doubles a row. The next run takes the kept
rows of the last one as its input.

Each run has a store of its own. Repeating a run over the same tables publishes
a new version there, which stands in for the one before. The archive as a whole
is the newest complete version of every run's store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_DAY, ts_lit
from gavel.operators.bidding import SETTLE_AUCTIONS_SQL, audit_bids, settle_auctions
from gavel.operators.fulfilment import FULFIL_ORDERS_SQL, fulfil_orders, order_progress
from gavel.session import cut_lineage, dataset_key, work_path
from gavel.settings import DEFAULT_AS_OF, sql_ts
from gavel.sources.tables import load_tables
from gavel.sources.warehouse import COMPLETE, new_version_path, touch

#: Per table the column that names its auction. Withdrawal requests name a bid.
ITEM_KEYS = {"listings": "item_id", "bids": "item_id", "wishlist": "item_id", "order_events": "order_id", "feedback_requests": "order_id"}


def long_finished(tables: Mapping[str, DataFrame], users: DataFrame, as_of=DEFAULT_AS_OF, keep_days: int = 90) -> DataFrame:
    """``item_id`` of auctions that ended ``keep_days`` or more before ``as_of``
    and have nothing open: unsold, or sold and finalized."""
    items = settle_auctions(tables["listings"], audit_bids(tables["bids"], tables["listings"], users, as_of), as_of)
    orders = fulfil_orders(order_progress(items, tables["order_events"], as_of))
    done = orders.filter("status = 'finalized'").select(F.col("order_id").alias("item_id"))
    limit = F.unix_micros(ts_lit(as_of)) - keep_days * MICROS_PER_DAY
    old = items.filter(F.unix_micros("ended_at") <= limit)
    unsold = old.filter("outcome = 'unsold'").select("item_id")
    return unsold.union(old.join(done, "item_id", "left_semi").select("item_id")).distinct()


def mark_archived(tables: Mapping[str, DataFrame], finished: DataFrame) -> dict[str, DataFrame]:
    """All rows of the tables with ``archived``: whether they belong to a
    ``finished`` auction. Rows of unknown auctions stay."""

    def marked(rows: DataFrame, key: str, values: DataFrame) -> DataFrame:
        known = values.select(F.col(values.columns[0]).alias("_key"), F.lit(True).alias("_found"))
        joined = rows.join(known, F.col(key) == F.col("_key"), "left")
        return joined.select(*rows.columns, F.coalesce("_found", F.lit(False)).alias("archived"))

    parted = {name: marked(tables[name], key, finished) for name, key in ITEM_KEYS.items()}
    bids = tables["bids"].join(tables["withdrawal_requests"].select("bid_id"), "bid_id", "left_semi")
    gone = bids.join(finished, "item_id", "left_semi").select("bid_id").distinct()
    parted["withdrawal_requests"] = marked(tables["withdrawal_requests"], "bid_id", gone)
    return parted


def archive_auctions(
    spark: SparkSession, tables: Mapping[str, DataFrame], users: DataFrame, store: str, as_of=DEFAULT_AS_OF, keep_days: int = 90
) -> DataFrame:
    """Write all rows of the six ``tables`` to a new version of ``store``, each
    under ``<table>/archived=true`` or ``false``. The given tables stay as they
    are. One row per table: ``n_before``, ``n_archived`` and ``n_kept``."""
    target = new_version_path(spark, store)
    counts = []
    for name, rows in mark_archived(tables, cut_lineage(long_finished(tables, users, as_of, keep_days))).items():
        rows.write.partitionBy("archived").parquet(f"{target}/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{target}/{name}")
        n_archived, n_kept = (written.filter(F.col("archived") == part).count() for part in (True, False))
        n_before = tables[name].count()
        if n_archived + n_kept != n_before:
            raise RuntimeError(f"{name}: {n_before} rows read, {n_archived + n_kept} written")
        counts.append((name, n_before, n_archived, n_kept))
    touch(spark, f"{target}/{COMPLETE}")
    return spark.createDataFrame(counts, "table_name string, n_before long, n_archived long, n_kept long")


def archive_auctions_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, keep_days: int = 90) -> DataFrame:
    t = load_tables(spark, root)
    tables = {name: t[name] for name in (*ITEM_KEYS, "withdrawal_requests")}
    return archive_auctions(spark, tables, t.users, work_path(spark, "archive", dataset_key(root)), as_of, keep_days)


# ------------------------------------------------------------- reference SQL

ARCHIVE_AUCTIONS_SQL = f"""
WITH done AS (
  SELECT item_id FROM ({SETTLE_AUCTIONS_SQL})
  WHERE ended_at <= {sql_ts(DEFAULT_AS_OF)} - INTERVAL 90 DAY
    AND (outcome = 'unsold' OR item_id IN (SELECT order_id FROM ({FULFIL_ORDERS_SQL}) WHERE status = 'finalized'))
), rows_ AS (
  {" UNION ALL ".join(f"SELECT '{name}' AS table_name, {key} IN (SELECT item_id FROM done) AS gone FROM {name}" for name, key in ITEM_KEYS.items())}
  UNION ALL SELECT 'withdrawal_requests', bid_id IN (SELECT bid_id FROM bids WHERE item_id IN (SELECT item_id FROM done))
  FROM withdrawal_requests
)
SELECT table_name, count(*) AS n_before, count(*) FILTER (gone) AS n_archived, count(*) - count(*) FILTER (gone) AS n_kept
FROM rows_ GROUP BY table_name
"""
