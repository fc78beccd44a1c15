"""Hand-made auctions for late bids, offers to the next bidder and histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gavel.operators.disputes import late_bid_corrections, second_chance_offers, user_timeline

OPEN = dt.datetime(2026, 1, 1)
CLOSE = dt.datetime(2026, 1, 2)
BIDS = "bid_id long, item_id long, bidder_id long, amount decimal(18,2), bid_at timestamp, received_at timestamp"


def at(hours):
    return OPEN + dt.timedelta(hours=hours)


def test_only_late_bids_that_change_the_result(spark):
    terms = "item_id long, seller_id long, category_id int, starting_price decimal(18,2), buy_now_price decimal(18,2), listed_at timestamp, closed_at timestamp"
    listings = [(i, 1, 1, Decimal(10), Decimal(50) if i == 4 else None, OPEN, CLOSE) for i in range(1, 8)]
    bids = [
        (1, 1, 2, 20, 1, 1), (2, 1, 3, 30, 2, 30),  # the higher bid arrived late
        (3, 2, 2, 20, 1, 1), (4, 2, 3, 15, 2, 30),  # the late bid was too low
        (5, 3, 2, 20, 1, 1), (6, 3, 3, 30, 24, 30),  # placed when the auction closed
        (7, 4, 2, 60, 3, 3), (8, 4, 3, 55, 2, 30),  # an earlier buy-now arrived late
        (9, 5, 2, 20, 1, 24),  # received just at the close
        (10, 6, 2, 20, 1, 25), (10, 6, 2, 20, 1, 25),  # the only bid, late and delivered twice
        (11, 7, 2, 20, 1, 1), (12, 7, 2, 30, 2, 30),  # the same winner, at another price
    ]
    rows = [(i, item, who, Decimal(amount), at(placed), at(got)) for i, item, who, amount, placed, got in bids]
    found = late_bid_corrections(
        spark.createDataFrame(rows, BIDS), spark.createDataFrame(listings, terms), spark.createDataFrame([(1,), (2,), (3,)], "user_id long"),
        "2026-01-05",
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "sold_at_close", "sold_at_close", 2, 3, 20, 30),
        (4, "sold_buy_now", "sold_buy_now", 2, 3, 50, 50),
        (6, "unsold", "sold_at_close", None, 2, None, 20),
        (7, "sold_at_close", "sold_at_close", 2, 2, 20, 30),
    ]


def test_runner_up_is_the_earliest_of_the_highest_others(spark):
    orders = spark.createDataFrame(
        [(i, 9, 2, "confirmed" if i == 3 else "created", OPEN, None) for i in (1, 2, 3)],
        "order_id long, buyer_id long, seller_id long, status string, created_at timestamp, confirmed_at timestamp",
    )
    bids = [
        (1, 1, 9, 30, "lead"), (2, 1, 9, 29, "lead"), (4, 1, 5, 20, "not_above_leader"), (3, 1, 4, 20, "lead"),
        (5, 1, 6, 99, "after_close"), (6, 2, 9, 30, "lead"), (7, 3, 4, 20, "lead"),
    ]
    audited = spark.createDataFrame(
        [(i, item, who, Decimal(amount), OPEN, status) for i, item, who, amount, status in bids],
        "bid_id long, item_id long, bidder_id long, amount decimal(18,2), bid_at timestamp, status string",
    )
    got = second_chance_offers(orders, audited, "2026-01-08")
    assert [tuple(r) for r in got.collect()] == [(1, 2, 9, 4, 3, 20)]
    assert second_chance_offers(orders, audited, "2026-01-07").count() == 0


def test_history_is_numbered_over_days_and_ties(spark):
    events = [(1, at(30), "bid", 5, 8), (1, at(1), "won", 5, 1), (1, at(1), "bid", 5, 9), (1, at(1), "bid", 5, 2), (2, at(60), "bid", 5, 1)]
    frame = spark.createDataFrame(events, "user_id long, happened_at timestamp, event string, item_id long, ref_id long")
    got = sorted((r.user_id, r.seq, r.event, r.ref_id) for r in user_timeline(frame).collect())
    assert got == [(1, 1, "bid", 2), (1, 2, "bid", 9), (1, 3, "won", 1), (1, 4, "bid", 8), (2, 1, "bid", 1)]
