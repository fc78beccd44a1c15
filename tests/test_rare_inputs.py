"""Small hand-made inputs on which a shortcut would give a wrong result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from gavel.operators.catalog import auction_watchers
from gavel.operators.fulfilment import seller_response_times
from gavel.operators.graph import connected_components
from gavel.operators.sketches import heavy_hitter_bidders
from gavel.streaming.auctions import NONE, auction_events, output_rows

AT = dt.datetime(2026, 1, 2)


def test_repeated_deliveries_do_not_displace_a_heavy_bidder(spark):
    bids = [(i, 1, AT) for i in range(10)] + 2 * [(100 + i, 2, AT) for i in range(6)]
    found = heavy_hitter_bidders(spark.createDataFrame(bids, "bid_id long, bidder_id long, bid_at timestamp"), k=1)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 10)]


def test_live_auctions_keep_large_ids_exact(spark):
    big = 2**60 + 1
    listings = spark.createDataFrame(
        [(1, big, Decimal(1), None, AT, AT)],
        "item_id long, seller_id long, starting_price decimal(18,2), buy_now_price decimal(18,2), listed_at timestamp, closed_at timestamp",
    )
    bids = spark.createDataFrame([(big, 1, big + 1, Decimal(2), AT)], "bid_id long, item_id long, bidder_id long, amount decimal(18,2), bid_at timestamp")
    events = auction_events(listings, bids, spark.createDataFrame([(big + 1,)], "user_id long"))
    assert events.filter(F.greatest("seller_id", "bidder_id").isNull()).count() == 0
    rows = output_rows(item_id=1, new_leader_id=[big, NONE])
    assert rows["new_leader_id"].to_list() == [big, pd.NA] and rows["new_leader_id"].dtype == pd.Int64Dtype()


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "src long, dst long")
    assert {r.label for r in connected_components(edges).select("label").distinct().collect()} == {0}


def test_watchers_are_users_who_never_bid(spark):
    later = AT + dt.timedelta(days=300)
    wished = [(1, 1, AT), (1, 1, AT), (2, 1, AT), (3, 1, AT), (4, 1, later), (1, 2, AT)]
    found = auction_watchers(
        spark.createDataFrame(wished, "user_id long, item_id long, added_at timestamp"),
        spark.createDataFrame([(1,), (2,), (4,)], "user_id long"),
        spark.createDataFrame([(1, "open", later), (2, "unsold", AT)], "item_id long, outcome string, closed_at timestamp"),
        spark.createDataFrame([(1, 2, AT)], "item_id long, bidder_id long, bid_at timestamp"),
    )
    assert [tuple(r)[:3] for r in found.collect()] == [(1, 1, AT)]


def test_response_times_take_a_real_order_as_median(spark):
    orders = [(1, "finalized", AT, AT + dt.timedelta(hours=h)) for h in (1, 2, 30, 40)] + [(1, "confirmed", AT, None)]
    frame = spark.createDataFrame(orders, "seller_id long, status string, created_at timestamp, finalized_at timestamp")
    assert [tuple(r) for r in seller_response_times(frame).collect()] == [(1, dt.date(2026, 1, 1), 4, 18.25, 2.0, 40.0)]
