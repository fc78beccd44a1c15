"""Jobs on withdrawn bids: record which are granted, and publish the auctions
as they stand without them. The bid log itself never changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators.state import MarketState
from gavel.operators.withdrawals import changed_results, settle_without, withdrawal_statuses
from gavel.session import cut_lineage, dataset_key, work_path
from gavel.settings import DEFAULT_AS_OF
from gavel.sources.warehouse import append_new_rows, publish_tables


def accept_withdrawals(spark: SparkSession, root: str, store: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add granted requests to ``<store>/withdrawn_bids`` and the others, with
    their status, to ``<store>/rejected_withdrawals``. Returns every status."""
    s = MarketState(spark, root, as_of)
    statuses = cut_lineage(withdrawal_statuses(s.tables.withdrawal_requests, s.tables.bids, s.items, as_of))
    append_new_rows(spark, statuses.filter("status = 'ok'").drop("status"), f"{store}/withdrawn_bids", "bid_id")
    append_new_rows(spark, statuses.filter("status <> 'ok'"), f"{store}/rejected_withdrawals", "request_id")
    return statuses.select("request_id", "bid_id", "bidder_id", "status")


def settle_withdrawals(spark: SparkSession, root: str, store: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish under ``store`` the auctions as settled with all bids (``before``)
    and without the withdrawn ones (``items``). Returns those that differ."""
    s = MarketState(spark, root, as_of)
    t = s.tables
    items = cut_lineage(s.items.drop("title"))
    statuses = withdrawal_statuses(t.withdrawal_requests, t.bids, items, as_of)
    withdrawn = cut_lineage(statuses.filter("status = 'ok'").select("bid_id"))
    without = settle_without(withdrawn, t.bids, t.listings, t.users, items, as_of)
    version = publish_tables(spark, store, [("before", items), ("items", without)])
    return changed_results(spark.read.parquet(f"{version}/before"), spark.read.parquet(f"{version}/items"))


def accept_withdrawals_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return accept_withdrawals(spark, root, work_path(spark, "withdrawals", dataset_key(root)), as_of)


def settle_withdrawals_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settle_withdrawals(spark, root, work_path(spark, "settled-withdrawals", dataset_key(root)), as_of)
