"""The live auction's state function against a replay of all bids in order."""

from __future__ import annotations

import random

import pandas as pd

from gavel.streaming.auctions import BID, EVENT_COLUMNS, NONE, track_auction

MS = 1000
SELLER = 1


class ItemState:
    """Stands in for Spark's state of one key."""

    def __init__(self):
        self.exists, self.get, self.watermark_ms, self.wake_ms = False, None, 0, None

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get, self.wake_ms = False, None, None

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark_ms
        self.wake_ms = at


def event(kind, **values):
    return {column: NONE for column in EVENT_COLUMNS} | {"item_id": 7, "kind": kind} | values


def run(batches, delay, state=None):
    """Feed (time, rows) batches; each time the watermark follows by ``delay``. Returns the
    output rows and the most bids held at once."""
    state, out, most = state or ItemState(), [], 0
    for now, rows in batches:
        frames = [pd.DataFrame(rows, columns=EVENT_COLUMNS)] if rows else []
        if rows or (state.exists and state.wake_ms <= state.watermark_ms):
            out += [row for frame in track_auction((7,), iter(frames), state) for row in frame.to_dict("records")]
        most = max(most, len(state.get[-1]) if state.exists else 0)
        state.watermark_ms = max(state.watermark_ms, now - delay)
    return out, most


def replay(bids, start, buy_now, listed_at, closed_at):
    """Leaders in order, and the result."""
    prior, leaders = 0, []
    for at, bid_id, bidder, amount in sorted(set(bids)):
        if bidder == SELLER or not listed_at <= at < closed_at or (buy_now != NONE and prior >= buy_now):
            continue
        if amount > max(start, prior):
            leaders.append((bid_id, bidder, amount))
        prior = max(prior, amount)
    if leaders and buy_now != NONE and leaders[-1][2] >= buy_now:
        return leaders, ("sold_buy_now", leaders[-1][1], buy_now)
    return leaders, ("sold_at_close", leaders[-1][1], leaders[-1][2]) if leaders else ("unsold", None, None)


def plain(value):
    return None if value is None or pd.isna(value) else value


def test_random_auctions_equal_a_replay():
    for seed in range(300):
        rng = random.Random(seed)
        listed_at, closed_at, delay = 100 * MS, 900 * MS, 200
        start, buy_now = 10, rng.choice([NONE, 60, 95])
        terms = {"seller_id": SELLER, "start_c": start, "buy_now_c": buy_now, "listed_at_us": listed_at, "closed_at_us": closed_at}
        bids = [(rng.randrange(50, 1000) * MS, i, rng.randrange(1, 6), rng.randrange(5, 100)) for i in range(rng.randrange(40))]
        bids += rng.sample(bids, len(bids) // 4)  # delivered twice
        arrivals = [(at // MS + rng.randrange(delay - 60), event("bid", **dict(zip(BID, (at, *rest))))) for at, *rest in bids]
        # The listing may come after its first bids.
        arrivals.append((100 + rng.randrange(150), event("listing", **terms)))
        batches = [(now, [row for at, row in arrivals if now - 50 < at <= now]) for now in range(50, 1600, 50)]
        out, _ = run(batches, delay)
        leaders, (outcome, winner, price) = replay(bids, start, buy_now, listed_at, closed_at)
        changes = [(r["bid_id"], r["new_leader_id"], r["amount_c"]) for r in out if r["kind"] == "leader_change"]
        results = [(r["outcome"], plain(r["new_leader_id"]), plain(r["final_price_c"])) for r in out if r["kind"] == "result"]
        assert changes == leaders, seed
        assert results == [(outcome, winner, price)], seed


def test_a_hot_auction_holds_only_rising_bids():
    rng = random.Random(1)
    terms = event("listing", seller_id=SELLER, start_c=1, buy_now_c=NONE, listed_at_us=0, closed_at_us=10**9)
    bids = [event("bid", bid_at_us=i * MS + 1, bid_id=i, bidder_id=2 + i % 9, amount_c=rng.randrange(10**6)) for i in range(20_000)]
    out, most = run([(1, [terms]), *((i, bids[i : i + 1000]) for i in range(0, 20_000, 1000))], delay=10**6)
    assert out == [] and most < 40


def test_bids_without_a_listing_are_dropped_behind_the_watermark():
    state = ItemState()
    bid = event("bid", bid_at_us=50 * MS, bid_id=1, bidder_id=2, amount_c=5)
    run([(60, [bid]), (70, [])], delay=20, state=state)
    assert state.exists
    run([(100, []), (110, [])], delay=20, state=state)
    assert not state.exists


def test_auctions_of_a_block_are_kept_apart():
    rng = random.Random(5)
    terms = {"seller_id": SELLER, "start_c": 10, "listed_at_us": 0, "closed_at_us": 500 * MS}
    buy_now = {item: rng.choice([NONE, 70]) for item in range(30)}
    arrivals = [(1, event("listing", **terms | {"item_id": item, "buy_now_c": price})) for item, price in buy_now.items()]
    bids = [(rng.randrange(30), (rng.randrange(5, 600) * MS, i, rng.randrange(1, 6), rng.randrange(100))) for i in range(600)]
    arrivals += [(bid[0] // MS, event("bid", **{"item_id": item} | dict(zip(BID, bid)))) for item, bid in bids]
    out, _ = run([(now, [row for at, row in arrivals if now - 50 < at <= now]) for now in range(50, 900, 50)], delay=60)
    for item, price in buy_now.items():
        leaders, result = replay([bid for i, bid in bids if i == item], 10, price, 0, 500 * MS)
        mine = [r for r in out if r["item_id"] == item]
        assert [(r["bid_id"], r["new_leader_id"], r["amount_c"]) for r in mine if r["kind"] == "leader_change"] == leaders
        assert [(r["outcome"], plain(r["new_leader_id"]), plain(r["final_price_c"])) for r in mine if r["kind"] == "result"] == [result]
