"""Jobs that write: ingestion, rebuild, closing runs, incremental state, snapshots."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gavel.operators.bidding import audit_bids, settle_auctions
from gavel.plans import closing, incremental, rebuild
from gavel.sources import ingest, warehouse
from gavel.sources.tables import SchemaMismatch, load_tables, read_table
from gavel.sources.warehouse import read_appended
from tests.conftest import sf_dir


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_counts_and_rerun(spark, scratch_dir):
    root = sf_dir("odd")
    target = os.path.join(scratch_dir, "warehouse")
    first = {r.table_name: (r.n_read, r.n_written) for r in ingest.ingest_auction_logs(spark, root, target).collect()}
    t = load_tables(spark, root)
    for name, (n_read, n_written) in first.items():
        assert n_read == t[name].count()
        assert n_written == t[name].distinct().count()
    assert first["bids"][1] < first["bids"][0]
    second = {r.table_name: (r.n_read, r.n_written) for r in ingest.ingest_auction_logs(spark, root, target).collect()}
    assert first == second
    assert warehouse.versions(spark, target) == [1, 2]
    assert _same_rows(spark.read.parquet(f"{target}/v=2/bids"), t.bids.distinct())


def test_mistyped_column_fails(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    pq.write_table(pa.table({"category_id": pa.array([1], pa.int64()), "category_name": ["x"]}),
                   os.path.join(bad, "categories.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "categories")


def test_rebuild_counts(spark, scratch_dir):
    root = sf_dir("sf0.001")
    target = os.path.join(scratch_dir, "state")
    counts = {r.table_name: r.n_rows for r in rebuild.rebuild_marketplace_state(spark, root, target).collect()}
    from gavel.operators.state import MarketState
    from gavel.operators.reputation import ratings_view

    s = MarketState(spark, root)
    assert counts["bid_audit"] == s.audited.count()
    assert counts["items"] == s.items.count()
    assert counts["auction_orders"] == s.orders.count()
    assert counts["feedback"] == s.feedback.count()
    assert counts["bidder_ratings"] == ratings_view(s.feedback, s.tables.users, "bidder").count()
    assert warehouse.current_version(spark, target) == 1
    again = {r.table_name: r.n_rows for r in rebuild.rebuild_marketplace_state(spark, root, target).collect()}
    assert again == counts
    assert _same_rows(spark.read.parquet(f"{target}/v=1/items"), spark.read.parquet(f"{target}/v=2/items"))


def test_closing_windows(spark, scratch_dir):
    root = sf_dir("sf0.01")
    store = os.path.join(scratch_dir, "closing")
    t = load_tables(spark, root)
    items = settle_auctions(t.listings, audit_bids(t.bids, t.listings, t.users, "2026-07-15"), "2026-07-15")
    one = closing.close_expired_auctions(spark, root, None, "2026-07-01", "2026-07-15")
    expected = items.filter(
        (F.col("outcome") != "open") & (F.col("ended_at") > F.lit("2026-07-01").cast("timestamp"))
    ).select("item_id", "seller_id", "outcome", "leader_id", "final_price", "ended_at")
    assert _same_rows(one.drop("order_created"), expected)
    closing.close_expired_auctions(spark, root, store, "2026-07-01", "2026-07-08")
    closing.close_expired_auctions(spark, root, store, "2026-07-08", "2026-07-15")
    closing.close_expired_auctions(spark, root, store, "2026-07-08", "2026-07-15")
    stored = read_appended(spark, f"{store}/closed_auctions")
    assert _same_rows(stored, one)
    orders = read_appended(spark, f"{store}/orders")
    assert orders.count() == one.filter("order_created").count()
    assert closing.last_completed_run(spark, store).isoformat().startswith("2026-07-15")


def test_incremental_equals_full(spark, scratch_dir):
    root = sf_dir("odd")
    store = os.path.join(scratch_dir, "item_state")
    merged = incremental.incremental_item_state(spark, root, store, "2026-07-01", "2026-07-15")
    t = load_tables(spark, root)
    full = settle_auctions(t.listings, audit_bids(t.bids, t.listings, t.users, "2026-07-15"), "2026-07-15")
    assert merged.count() == full.count()
    assert _same_rows(merged, full)
