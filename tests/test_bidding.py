"""Bid audit and auction settlement, checked against SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gavel.operators import bidding
from gavel.sources.schemas import RAW_SCHEMAS
from tests.conftest import sf_dir

def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc) if day > 0 else dt.datetime(
        2023, 12, 31, tzinfo=dt.timezone.utc
    )


@pytest.fixture()
def hand_made(spark):
    users = spark.createDataFrame(
        [(u, f"user{u}", None, "x", ts(1), None) for u in (1, 2, 3)], RAW_SCHEMAS["users"]
    )
    def listing(item, buy_now=Decimal("200"), closed=None):
        return (item, 1, 1, f"t{item}", None, None, Decimal("100"), buy_now, ts(1), closed or ts(10))
    listings = spark.createDataFrame(
        [listing(i) for i in (1, 2, 3, 4, 5)]
        + [listing(6, None, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)), listing(7, closed=ts(15))],
        RAW_SCHEMAS["listings"],
    )
    rows = [
        (1, 1, 2, "100", ts(2)), (2, 1, 3, "120", ts(3)), (3, 1, 2, "120", ts(4)), (4, 1, 2, "150", ts(5)),
        (5, 1, 3, "190", ts(10)), (6, 2, 2, "200", ts(2)), (7, 2, 3, "300", ts(3)), (8, 3, 3, "250", ts(2)),
        (9, 5, 2, "90", ts(2)), (10, 5, 1, "500", ts(3)), (11, 5, 2, None, ts(4)), (12, 5, 3, "150", ts(0)),
        (13, 5, 99, "180", ts(5)), (14, 6, 2, "500", ts(2)), (15, 6, 3, "500", ts(2)),
        (16, 6, 3, "900", ts(20)), (17, 7, 3, "101", ts(2)), (18, 999, 2, "150", ts(2)),
        (4, 1, 2, "150", ts(5)),  # a repeated delivery
    ]
    bids = spark.createDataFrame(
        [(b, i, u, None if a is None else Decimal(a), t, t, None) for b, i, u, a, t in rows], RAW_SCHEMAS["bids"]
    )
    return bids, listings, users


def test_hand_made_statuses(hand_made):
    bids, listings, users = hand_made
    audited = bidding.audit_bids(bids, listings, users, "2024-01-15")
    got = {r.bid_id: r.status for r in audited.collect()}
    assert got == {
        1: "not_above_start", 2: "lead", 3: "not_above_leader", 4: "lead", 5: "after_close",
        6: "buy_now", 7: "after_buy_now", 8: "buy_now", 9: "not_above_start", 10: "self_bid",
        11: "invalid_amount", 12: "before_open", 13: "unknown_bidder", 14: "lead",
        15: "not_above_leader", 17: "lead", 18: "unknown_item",
    }


def test_hand_made_outcomes(hand_made):
    bids, listings, users = hand_made
    audited = bidding.audit_bids(bids, listings, users, "2024-01-15")
    items = {r.item_id: r for r in bidding.settle_auctions(listings, audited, "2024-01-15").collect()}
    expect = {
        1: ("sold_at_close", 2, 150, 150, ts(10)),
        2: ("sold_buy_now", 2, 200, 200, ts(2)),
        3: ("sold_buy_now", 3, 250, 200, ts(2)),
        4: ("unsold", None, None, None, ts(10)),
        5: ("unsold", None, None, None, ts(10)),
        6: ("open", 2, 500, None, None),
        7: ("sold_at_close", 3, 101, 101, ts(15)),
    }
    for item, (outcome, leader, max_bid, price, ended) in expect.items():
        r = items[item]
        assert r.outcome == outcome, item
        assert r.leader_id == leader, item
        assert (r.max_bid is None and max_bid is None) or r.max_bid == Decimal(max_bid)
        assert (r.final_price is None and price is None) or r.final_price == Decimal(price)
        got_end = r.ended_at.replace(tzinfo=dt.timezone.utc) if r.ended_at else None
        assert got_end == ended, item
        assert r.availability == (1 if outcome == "open" else 0)


def test_bucket_size_does_not_change_statuses(spark):
    t = sf_dir("sf0.001")
    from gavel.sources import load_tables

    tables = load_tables(spark, t)
    coarse = bidding.audit_bids(tables.bids, tables.listings, tables.users, bucket_micros=86_400_000_000 * 30)
    fine = bidding.audit_bids(tables.bids, tables.listings, tables.users, bucket_micros=60_000_000)
    assert coarse.select("bid_id", "prior_max", "status").exceptAll(fine.select("bid_id", "prior_max", "status")).count() == 0
    assert coarse.count() == fine.count()


def test_bids_are_joined_once(spark):
    """Both passes of the running maximum read one shuffle of the joined bids."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audited = bidding.audit_bids_job(spark, sf_dir("sf0.001"))
        audited.collect()
        plan = audited._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # To listings, to users, and of the two passes.
    assert plan.count("SortMergeJoin") == 3 and "ReusedExchange" in plan
