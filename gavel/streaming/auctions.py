"""Live auctions: leader changes as they happen, and each auction's result once it ends.

Listings and bids arrive as streams; bids are placed in time by bid_at and
may arrive out of order within the watermark delay. Once the watermark passes
a bid, no earlier one can still arrive, and the bid is final.

Items are kept in blocks, since a call per item and batch would cost more than
the work in it. A block's state holds each item's terms and leader, and the bids ahead of the
watermark that would lead if nothing else arrived. A bid that an earlier
eligible one equals or beats can never lead, whatever still comes, so it is
dropped at once. What is left rises from bid to bid, so even an auction that
draws a large share of all bids holds few. Bids that arrive before their
listing wait for it until the watermark passes them; a listing that came
later still would open after them.

An auction ends at its buy-now bid, or when the watermark passes closed_at;
its result is then emitted once and the item is only marked as done until its
closing time. Event-time timeouts wake a block when the watermark passes its
oldest held bid or next closing time, even if no new rows arrive for it.

Amounts travel as integer cents and times as epoch microseconds inside the
state function, so that nothing depends on decimal or time-zone handling
in pandas.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DEFAULT_DELAY = "4 days"
#: Blocks that the items are dealt over. More of them make each one smaller.
DEFAULT_BLOCKS = 256
NONE = -1

EVENT_COLUMNS = [
    "item_id", "kind", "event_time", "bid_id", "bidder_id", "amount_c", "bid_at_us",
    "seller_id", "start_c", "buy_now_c", "listed_at_us", "closed_at_us",
]

#: What a block keeps of each listing and each bid. The last three columns of an
#: item say whether its result is out, who leads, and with how much.
TERMS = ["seller_id", "start_c", "buy_now_c", "listed_at_us", "closed_at_us"]
BID = ["bid_at_us", "bid_id", "bidder_id", "amount_c"]
ITEM = ["item_id", *TERMS, "done", "leader_id", "leading_c"]
CLOSED_AT, DONE, LEADER = (ITEM.index(name) for name in ("closed_at_us", "done", "leader_id"))

STATE_SCHEMA = StructType([StructField(name, ArrayType(LongType())) for name in (*ITEM, "bid_item_id", *BID)])

OUTPUT_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("item_id", LongType()),
        StructField("bid_id", LongType()),
        StructField("new_leader_id", LongType()),
        StructField("previous_leader_id", LongType()),
        StructField("amount_c", LongType()),
        StructField("bid_at_us", LongType()),
        StructField("is_outbid", BooleanType()),
        StructField("outcome", StringType()),
        StructField("final_price_c", LongType()),
        StructField("ended_at_us", LongType()),
    ]
)


def auction_events(listings: DataFrame, bids: DataFrame, users: DataFrame) -> DataFrame:
    """One event stream of listings and bids (and optional heartbeat rows).

    ``listings`` and ``bids`` are streaming DataFrames with the raw columns;
    bids are checked against the static users table with a stream-static
    join, and those by unknown users or without a positive amount decide
    nothing and are left out. Rows of ``bids`` with a null item_id are
    heartbeats: they only move event time forward.
    """
    known = users.select(F.col("user_id").alias("bidder_id"), F.lit(True).alias("_known"))
    counts = F.col("item_id").isNull() | (F.col("_known") & (F.col("amount") > 0))
    b = bids.join(known, "bidder_id", "left").filter(counts).select(
        "item_id",
        F.when(F.col("item_id").isNull(), "tick").otherwise("bid").alias("kind"),
        F.col("bid_at").alias("event_time"),
        "bid_id",
        "bidder_id",
        cents("amount").alias("amount_c"),
        micros("bid_at").alias("bid_at_us"),
        *[F.lit(None).cast("long").alias(c) for c in ("seller_id", "start_c", "buy_now_c", "listed_at_us", "closed_at_us")],
    )
    lst = listings.filter("item_id is not null").select(
        "item_id",
        F.lit("listing").alias("kind"),
        F.col("listed_at").alias("event_time"),
        *[F.lit(None).cast("long").alias(c) for c in ("bid_id", "bidder_id", "amount_c", "bid_at_us")],
        "seller_id",
        cents("starting_price").alias("start_c"),
        cents("buy_now_price").alias("buy_now_c"),
        micros("listed_at").alias("listed_at_us"),
        micros("closed_at").alias("closed_at_us"),
    )
    events = b.select(*EVENT_COLUMNS).unionByName(lst.select(*EVENT_COLUMNS))
    # A long column with nulls reaches pandas as floats, which round large ids.
    numbers = [c for c, kind in events.dtypes if kind == "bigint"]
    return events.withColumns({c: F.coalesce(F.col(c), F.lit(NONE).cast("long")) for c in numbers})


def cents(c: str) -> F.Column:
    """A decimal amount as integer cents."""
    return (F.col(c) * 100).cast("long")


def micros(c: str) -> F.Column:
    """A timestamp as epoch microseconds."""
    return F.unix_micros(F.col(c))


def output_rows(**columns) -> pd.DataFrame:
    """Rows of the output schema, null where no column is given. ``NONE`` is null
    too, and longs stay whole numbers beside nulls."""
    numbers = [field.name for field in OUTPUT_SCHEMA if field.dataType == LongType()]
    rows = pd.DataFrame({name: NONE if name in numbers else None for name in OUTPUT_SCHEMA.names} | columns)
    values = {name: rows[name].to_numpy(np.int64) for name in numbers}
    return rows.assign(**{name: pd.arrays.IntegerArray(column, column == NONE) for name, column in values.items()})


def with_listings(items: np.ndarray, listings: np.ndarray) -> np.ndarray:
    """``items`` and new ``listings``, in order of item. One listed again takes the new terms."""
    together = np.concatenate([items, np.pad(listings, ((0, 0), (0, len(ITEM) - listings.shape[1])))])
    together[len(items) :, LEADER:] = NONE
    _, first = np.unique(together[:, 0], return_index=True)
    _, last = np.unique(together[::-1, 0], return_index=True)
    return np.hstack([together[::-1][last, :DONE], together[first, DONE:]])


def leading_bids(bids: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bids that take the lead if no others arrive, by item and time, with
    their item's row in ``items`` and the leader before them.

    ``bids`` has the item and the values named in ``BID``. Repeated deliveries
    equal the bid itself, so they fall away like any bid that doesn't rise.
    """
    row = np.searchsorted(items[:, 0], bids[:, 0])
    _, seller, start, _, listed_at, closed_at, done, _, _ = items[row].T
    _, at, _, bidder, amount = bids.T
    eligible = (done == 0) & (bidder != seller) & (at >= listed_at) & (at < closed_at) & (amount > start)
    row, bids = row[eligible], bids[eligible]
    order = np.lexsort((bids[:, 2], bids[:, 1], row))
    row, bids = row[order], bids[order]

    # One running maximum serves all items: each item's levels lie above those of the items before it.
    amounts, level = np.unique(np.concatenate([items[:, -1], bids[:, -1]]), return_inverse=True)
    opening = level[: len(items)] + np.arange(len(items)) * len(amounts)
    level = level[len(items) :] + row * len(amounts)
    best = np.maximum(opening[row], np.concatenate([[NONE], np.maximum.accumulate(level)])[:-1])
    buy_now = items[row, ITEM.index("buy_now_c")]
    leads = (level > best) & ((buy_now == NONE) | (amounts[best % len(amounts)] < buy_now))
    row, bids = row[leads], bids[leads]
    same_item = np.concatenate([[NONE], row])[:-1] == row
    return row, bids, np.where(same_item, np.roll(bids[:, 3], 1), items[row, LEADER])


def track_auction(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The state function per block of items for ``applyInPandasWithState``."""
    kept = [list(values) for values in state.get] if state.exists else [[] for _ in STATE_SCHEMA]
    listed, arrived = [], [np.array(kept[len(ITEM) :], np.int64).T]
    for rows in frames:
        listed.append(rows.loc[rows["kind"] == "listing", ["item_id", *TERMS]].to_numpy(np.int64))
        arrived.append(rows.loc[rows["kind"] == "bid", ["item_id", *BID]].to_numpy(np.int64))
    items = np.array(kept[: len(ITEM)], np.int64).T
    if listed:
        items = with_listings(items, np.concatenate(listed))
    bids = np.concatenate(arrived)
    watermark = state.getCurrentWatermarkMs() * 1000

    known = np.isin(bids[:, 0], items[:, 0])
    unlisted = bids[~known & (bids[:, 1] > watermark)]
    row, bids, previous = leading_bids(bids[known], items)
    final = bids[:, 1] <= watermark
    if final.any():
        yield leader_changes(bids[final], previous[final])
    items[row[final], LEADER:] = bids[final, 3:]  # of several, the last one stays
    last_bid_at = items[:, CLOSED_AT].copy()
    last_bid_at[row[final]] = bids[final, 1]

    item_id, _, _, buy_now, _, closed_at, done, leader, leading = items.T
    bought = (buy_now != NONE) & (leading >= buy_now)
    ended = (done == 0) & (bought | (closed_at <= watermark))
    if ended.any():
        results = output_rows(
            kind="result", item_id=item_id, new_leader_id=leader, amount_c=leading,
            outcome=np.select([bought, leader == NONE], ["sold_buy_now", "unsold"], "sold_at_close"),
            final_price_c=np.where(bought, buy_now, leading), ended_at_us=np.where(bought, last_bid_at, closed_at),
        )
        yield results[ended]
    done[ended] = 1

    # Past closing time nothing can change any more, and bids without a listing decide nothing.
    held = np.concatenate([unlisted, bids[~final & (done[row] == 0)]])
    items = items[closed_at > watermark]
    if len(held) or len(items):
        state.update((*items.T.tolist(), *held.T.tolist()))
        state.setTimeoutTimestamp(min([*held[:, 1].tolist(), *items[:, CLOSED_AT].tolist()]) // 1000 + 1)
    elif state.exists:
        state.remove()


def leader_changes(bids: np.ndarray, previous: np.ndarray) -> pd.DataFrame:
    """An output row for each bid that took the lead from the ``previous`` leader."""
    item, at, bid_id, bidder, amount = bids.T
    return output_rows(
        kind="leader_change", item_id=item, bid_id=bid_id, new_leader_id=bidder, previous_leader_id=previous,
        amount_c=amount, bid_at_us=at, is_outbid=(previous != NONE) & (previous != bidder),
    )


def stream_auction_updates(
    listings: DataFrame, bids: DataFrame, users: DataFrame, delay: str = DEFAULT_DELAY, blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """The stream of leader changes and final results, one row each, in append mode.
    ``blocks`` can't change while a checkpoint is in use."""
    events = auction_events(listings, bids, users).withWatermark("event_time", delay)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return events.withColumn("block", block).groupBy("block").applyInPandasWithState(
        track_auction, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def auction_results(updates: DataFrame) -> DataFrame:
    """Final results from the update rows (batch or stream)."""
    return updates.filter(F.col("kind") == "result").select(
        "item_id",
        F.col("new_leader_id").alias("leader_id"),
        (F.col("amount_c") / 100).cast("decimal(18,2)").alias("max_bid"),
        "outcome",
        (F.col("final_price_c") / 100).cast("decimal(18,2)").alias("final_price"),
        F.timestamp_micros("ended_at_us").alias("ended_at"),
    )


def outbid_notices(updates: DataFrame) -> DataFrame:
    """Notices to bidders who lost the lead to someone else."""
    return updates.filter((F.col("kind") == "leader_change") & F.col("is_outbid")).select(
        "bid_id",
        "item_id",
        "new_leader_id",
        "previous_leader_id",
        (F.col("amount_c") / 100).cast("decimal(18,2)").alias("amount"),
        F.timestamp_micros("bid_at_us").alias("bid_at"),
    )
