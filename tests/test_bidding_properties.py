"""The bid audit against a bid-by-bid replay of the bidding rule, on generated
auctions, with invariants that must hold whatever the input order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gavel.operators import bidding
from gavel.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
AS_OF = T0 + dt.timedelta(days=20)


def replay(bids, listings, users):
    """Apply bids one at a time in (bid_at, bid_id) order, as the rule reads."""
    status = {}
    by_item = {}
    for b in sorted(bids, key=lambda b: (b[4], b[0])):
        by_item.setdefault(b[1], []).append(b)
    for item, rows in by_item.items():
        terms = listings.get(item)
        highest = None
        for bid_id, _, bidder, amount, at in rows:
            if terms is None:
                s = "unknown_item"
            elif bidder not in users:
                s = "unknown_bidder"
            elif amount is None or amount <= 0:
                s = "invalid_amount"
            elif bidder == terms["seller"]:
                s = "self_bid"
            elif at < terms["listed"]:
                s = "before_open"
            elif at >= terms["closed"]:
                s = "after_close"
            else:
                bnp = terms["buy_now"]
                if highest is not None and bnp is not None and highest >= bnp:
                    s = "after_buy_now"
                elif amount <= terms["start"]:
                    s = "not_above_start"
                elif highest is not None and amount <= highest:
                    s = "not_above_leader"
                elif bnp is not None and amount >= bnp:
                    s = "buy_now"
                else:
                    s = "lead"
                highest = amount if highest is None else max(highest, amount)
            status[bid_id] = s
    return status


bid_rows = st.lists(
    st.tuples(
        st.integers(1, 4),                      # item (4 is never listed)
        st.integers(1, 5),                      # bidder (5 is unknown, 1 sells)
        st.one_of(st.none(), st.integers(-1, 30).map(lambda v: Decimal(v * 10))),
        st.integers(0, 19 * 24),                # hour of the bid
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bid_rows, bucket_hours=st.sampled_from([1, 7, 24 * 30]))
def test_audit_equals_replay(spark, rows, bucket_hours):
    users = {1, 2, 3, 4}
    listings = {
        1: dict(seller=1, start=Decimal(100), buy_now=Decimal(200), listed=T0 + dt.timedelta(days=1),
                closed=T0 + dt.timedelta(days=10)),
        2: dict(seller=1, start=Decimal(50), buy_now=None, listed=T0, closed=T0 + dt.timedelta(days=30)),
        3: dict(seller=2, start=Decimal(10), buy_now=Decimal(11), listed=T0, closed=T0 + dt.timedelta(days=5)),
    }
    bids = [(i + 1, item, bidder, amount, T0 + dt.timedelta(hours=h)) for i, (item, bidder, amount, h) in enumerate(rows)]
    bids_df = spark.createDataFrame([(*b, b[4], None) for b in bids] + [(*bids[0], bids[0][4], None)], RAW_SCHEMAS["bids"])
    listings_df = spark.createDataFrame(
        [(k, v["seller"], 1, f"t{k}", None, None, v["start"], v["buy_now"], v["listed"], v["closed"]) for k, v in listings.items()],
        RAW_SCHEMAS["listings"],
    )
    users_df = spark.createDataFrame([(u, f"u{u}", None, "x", T0, None) for u in users], RAW_SCHEMAS["users"])
    audited = bidding.audit_bids(bids_df.repartition(3), listings_df, users_df, AS_OF, bucket_micros=bucket_hours * 3_600_000_000)
    got = {r.bid_id: r.status for r in audited.collect()}
    assert got == replay(bids, listings, users)

    accepted = sorted(
        (r for r in audited.collect() if r.status in ("lead", "buy_now")), key=lambda r: (r.item_id, r.bid_at, r.bid_id)
    )
    for a, b in zip(accepted, accepted[1:]):
        if a.item_id == b.item_id:
            assert b.amount > a.amount
    items = bidding.settle_auctions(listings_df, audited, AS_OF).collect()
    assert len({r.item_id for r in items}) == len(items) == len(listings)
    assert sum(r.status == "buy_now" for r in accepted if r.item_id == 1) <= 1
