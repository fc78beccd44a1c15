"""Withdrawn bids: which requests to take a bid back are granted, and what the
auctions would look like if the withdrawn bids had never been placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.time import ts_lit
from gavel.operators.bidding import SETTLE_AUCTIONS_SQL, audit_bids, settle_auctions
from gavel.settings import DEFAULT_AS_OF, sql_ts

RESULT = ("outcome", "leader_id", "max_bid")


def withdrawal_statuses(requests: DataFrame, bids: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The requests submitted by ``as_of`` with their status, first match wins:
    unknown_bid, not_own_bid, auction_over, duplicate, ok.

    A bid is known from the time it was placed. Of several valid requests for
    one bid the earliest is granted. ``items`` are the auctions as settled at
    ``as_of``; a bid on an unknown item can be withdrawn at any time.
    """
    due = requests.filter(F.col("submitted_at") <= ts_lit(as_of))
    asked = bids.join(due.select("bid_id"), "bid_id", "left_semi")
    placed = asked.select("bid_id", "item_id", F.col("bidder_id").alias("_owner"), "bid_at").distinct()
    ended = items.filter(F.col("ended_at").isNotNull()).select("item_id", "ended_at")
    known = F.coalesce(F.col("bid_at") <= F.col("submitted_at"), F.lit(False))
    checked = (
        due.join(placed, "bid_id", "left")
        .join(ended, "item_id", "left")
        .withColumn(
            "_refusal",
            F.when(~known, "unknown_bid")
            .when(F.col("_owner") != F.col("bidder_id"), "not_own_bid")
            .when(F.col("ended_at") <= F.col("submitted_at"), "auction_over"),
        )
        .withColumn("_order", F.struct("submitted_at", "request_id"))
    )
    firsts = checked.filter(F.col("_refusal").isNull()).groupBy("bid_id").agg(F.min("_order").alias("_first"))
    status = F.coalesce("_refusal", F.when(F.col("_order") > F.col("_first"), "duplicate").otherwise("ok"))
    return checked.join(firsts, "bid_id", "left").select(*requests.columns, status.alias("status"))


def settle_without(
    withdrawn: DataFrame, bids: DataFrame, listings: DataFrame, users: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """``items`` as if the ``withdrawn`` bids (``bid_id``) had never been placed.
    Only auctions that lost a bid are settled again; the others keep their row."""
    touched = bids.join(withdrawn, "bid_id", "left_semi").select("item_id").distinct()
    left = bids.join(touched, "item_id", "left_semi").join(withdrawn, "bid_id", "left_anti").select(bids.columns)
    reopened = listings.join(touched, "item_id", "left_semi")
    again = settle_auctions(reopened, audit_bids(left, reopened, users, as_of), as_of)
    return items.join(touched, "item_id", "left_anti").unionByName(again)


def changed_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Auctions whose outcome, leader or highest bid differs between two settlements."""
    sides = [
        items.select("item_id", *(F.col(name).alias(f"{side}_{name}") for name in RESULT))
        for side, items in (("old", old), ("new", new))
    ]
    same = F.lit(True)
    for name in RESULT:
        same &= F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    columns = [f"{side}_{name}" for name in RESULT for side in ("old", "new")]
    return sides[0].join(sides[1], "item_id").filter(~same).select("item_id", *columns)


# ------------------------------------------------------------- reference SQL

ACCEPT_WITHDRAWALS_SQL = f"""
WITH placed AS (SELECT DISTINCT bid_id, item_id, bidder_id AS owner, bid_at FROM bids),
ended AS ({SETTLE_AUCTIONS_SQL}),
checked AS (
  SELECT r.request_id, r.bid_id, r.bidder_id, r.submitted_at,
         CASE WHEN p.bid_id IS NULL THEN 'unknown_bid' WHEN p.owner <> r.bidder_id THEN 'not_own_bid'
              WHEN e.ended_at <= r.submitted_at THEN 'auction_over' ELSE 'ok' END AS status
  FROM withdrawal_requests r
  LEFT JOIN placed p ON p.bid_id = r.bid_id AND p.bid_at <= r.submitted_at
  LEFT JOIN ended e ON e.item_id = p.item_id
  WHERE r.submitted_at <= {sql_ts(DEFAULT_AS_OF)}
)
SELECT request_id, bid_id, bidder_id,
       CASE WHEN status = 'ok' AND row_number() OVER (PARTITION BY bid_id, status ORDER BY submitted_at, request_id) > 1
            THEN 'duplicate' ELSE status END AS status
FROM checked
"""

SETTLE_WITHDRAWALS_SQL = f"""
WITH w AS (SELECT bid_id FROM ({ACCEPT_WITHDRAWALS_SQL}) WHERE status = 'ok'),
remaining AS (SELECT * FROM bids WHERE bid_id NOT IN (SELECT bid_id FROM w)),
o AS ({SETTLE_AUCTIONS_SQL}), n AS ({SETTLE_AUCTIONS_SQL.replace("FROM bids", "FROM remaining")})
SELECT item_id, o.outcome AS old_outcome, n.outcome AS new_outcome, o.leader_id AS old_leader_id,
       n.leader_id AS new_leader_id, o.max_bid AS old_max_bid, n.max_bid AS new_max_bid
FROM o JOIN n USING (item_id)
WHERE (o.outcome, o.leader_id, o.max_bid) IS DISTINCT FROM (n.outcome, n.leader_id, n.max_bid)
"""
