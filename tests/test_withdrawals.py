"""Hand-made auctions for withdrawn bids, archiving and the anonymous export."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from gavel.operators.bidding import audit_bids, settle_auctions
from gavel.operators.withdrawals import changed_results, settle_without, withdrawal_statuses
from gavel.plans.archive import ITEM_KEYS, archive_auctions
from gavel.plans.export import anonymous, permute_ids
from gavel.sources.schemas import RAW_SCHEMAS
from gavel.sources.warehouse import read_current, versions

OPEN = dt.datetime(2026, 1, 1)
AS_OF = "2026-06-01"


def at(hours):
    return OPEN + dt.timedelta(hours=hours)


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


@pytest.fixture(scope="module")
def auctions(spark):
    terms = [(1, 24, None), (2, 24, 50), (3, 24, None), (4, 24 * 400, None)]
    bids = [
        (1, 1, 8, 20, 1), (2, 1, 9, 40, 2), (3, 1, 8, 30, 3),  # without bid 2, bid 3 leads
        (4, 2, 8, 60, 1), (5, 2, 9, 70, 2),  # bid 4 buys at once
        (6, 3, 8, 20, 1), (6, 3, 8, 20, 1),  # the only bid, delivered twice
        (7, 4, 8, 20, 1), (8, 4, 9, 15, 2), (9, 77, 9, 15, 2),
    ]
    return {
        "users": table(spark, "users", [(u, f"user{u}", None, "x", OPEN, None) for u in (7, 8, 9)]),
        "listings": table(spark, "listings", [
            (i, 7, 1, "t", None, None, Decimal(10), buy and Decimal(buy), OPEN, at(end)) for i, end, buy in terms
        ]),
        "bids": table(spark, "bids", [(b, i, u, Decimal(a), at(h), at(h), None) for b, i, u, a, h in bids]),
    }


def test_withdrawn_bids_change_results(spark, auctions):
    bids, listings, users = (auctions[name] for name in ("bids", "listings", "users"))
    asked = [
        (1, 2, 9, 5), (2, 2, 9, 4), (3, 2, 8, 3),  # the earlier valid request counts, not someone else's
        (4, 4, 8, 1), (5, 6, 8, 23), (6, 3, 8, 24),  # the buy-now bid and an ended auction are out of reach
        (7, 7, 8, 0.5), (8, 8, 9, 9), (9, 9, 9, 9), (10, 555, 9, 9), (11, 8, 9, 24 * 300),
    ]
    requests = table(spark, "withdrawal_requests", [(r, b, u, None, at(h)) for r, b, u, h in asked])
    items = settle_auctions(listings, audit_bids(bids, listings, users, AS_OF), AS_OF)
    found = withdrawal_statuses(requests, bids, items, AS_OF)
    assert {r.request_id: r.status for r in found.collect()} == {
        1: "duplicate", 2: "ok", 3: "not_own_bid", 4: "auction_over", 5: "ok", 6: "auction_over",
        7: "unknown_bid", 8: "ok", 9: "ok", 10: "unknown_bid",
    }
    new = settle_without(found.filter("status = 'ok'").select("bid_id"), bids, listings, users, items, AS_OF)
    assert new.count() == 4
    assert sorted(tuple(r) for r in changed_results(items, new).collect()) == [
        (1, "sold_at_close", "sold_at_close", 9, 8, 40, 30),
        (3, "sold_at_close", "unsold", 8, None, 20, None),
    ]


def test_archive_parts_every_row_once(spark, auctions, scratch_dir):
    paid = [(1, 2, "payment_confirmed", at(30), at(30), None, None, None), (2, 2, "shipping_confirmed", at(31), at(31), "c", None, None)]
    tables = {
        "listings": auctions["listings"], "bids": auctions["bids"],
        "wishlist": table(spark, "wishlist", [(8, 2, OPEN), (8, 2, OPEN), (8, 1, OPEN)]),
        "order_events": table(spark, "order_events", paid),
        "feedback_requests": table(spark, "feedback_requests", []),
        "withdrawal_requests": table(spark, "withdrawal_requests", [(1, 5, 9, None, at(1)), (2, 9, 9, None, at(1))]),
    }
    counts = archive_auctions(spark, tables, auctions["users"], f"{scratch_dir}/first", AS_OF)
    # Auction 2 is finalized; 1 and 3 are sold but unpaid; 4 is open.
    assert {r.table_name: tuple(r)[1:] for r in counts.collect()} == {
        "listings": (4, 1, 3), "bids": (10, 2, 8), "wishlist": (3, 2, 1), "order_events": (2, 2, 0),
        "feedback_requests": (0, 0, 0), "withdrawal_requests": (2, 1, 1),
    }
    assert versions(spark, f"{scratch_dir}/first") == [1]
    whole = read_current(spark, f"{scratch_dir}/first", "bids").drop("archived")
    assert whole.exceptAll(tables["bids"]).count() == tables["bids"].exceptAll(whole).count() == 0
    kept = {
        name: spark.read.schema(tables[name].schema).parquet(f"{scratch_dir}/first/v=1/{name}/archived=false")
        if name not in ("order_events", "feedback_requests") else tables[name].limit(0)
        for name in (*ITEM_KEYS, "withdrawal_requests")
    }
    again = archive_auctions(spark, kept, auctions["users"], f"{scratch_dir}/second", AS_OF)
    assert {r.n_archived for r in again.collect()} == {0}


def test_pseudonyms(spark):
    ids = np.unique(np.concatenate([np.arange(-5000, 5000), [2**63 - 1, -(2**63), 2**53 + 1, 2**53]])).astype(np.int64)
    hidden = permute_ids(ids, "a")
    assert len(np.unique(hidden)) == len(ids) and not np.intersect1d(hidden, ids).size
    assert (hidden == permute_ids(ids, "a")).all() and (hidden != permute_ids(ids, "b")).all()
    rows = [(1, 2**53 + 1, 3, None, "spam", "made-up text", OPEN), (2, 3, None, 5, None, None, OPEN)]
    got = anonymous("report_requests", table(spark, "report_requests", rows), "a")
    assert got.columns == ["request_id", "reporter_id", "reported_user_id", "item_id", "reason", "submitted_at"]
    big, three = permute_ids(np.array([2**53 + 1, 3]), "a").tolist()
    assert [tuple(r)[:5] for r in got.orderBy("request_id").collect()] == [(1, big, three, None, "spam"), (2, three, None, 5, None)]
