"""What staff need when an auction's result is questioned: results that late
bids change, offers to the next bidder, and each user's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_DAY, ts_lit
from gavel.operators.bidding import AUDIT_BIDS_SQL, SETTLE_AUCTIONS_SQL, audit_bids, settle_auctions
from gavel.operators.fulfilment import OVERDUE_ORDERS_SQL, ORDERS_CTE, overdue_orders
from gavel.operators.intake import REPORT_STATUS_SQL, accepted_reports
from gavel.operators.ordering import number_rows
from gavel.operators.reputation import FEEDBACK_CTE
from gavel.operators.state import MarketState
from gavel.session import cut_lineage, stored
from gavel.settings import DEFAULT_AS_OF, sql_ts
from gavel.sources.tables import load_tables

RESULT = ("outcome", "leader_id", "final_price")


def late_bid_corrections(bids: DataFrame, listings: DataFrame, users: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Auctions closed by ``as_of`` whose result at closing time lacked bids that
    were placed in time but reached the log only afterwards.

    The old result follows the same rules as if those bids did not exist. Only
    auctions with such a bid are settled, once with and once without them. They
    and their bids are stored first, so that no task sorts for all joins at once.
    """
    closed = listings.filter(F.col("closed_at") <= ts_lit(as_of))
    closing = closed.select("item_id", "closed_at")
    dated = bids.join(closing, "item_id").withColumn("_late", F.col("received_at") > F.col("closed_at"))
    suspects = dated.filter(F.col("_late") & (F.col("bid_at") < F.col("closed_at"))).select("item_id").distinct()
    closed = stored(closed.join(suspects, "item_id", "left_semi"), "late-bid-auctions")
    closing = closed.select("item_id", "closed_at")
    dated = stored(bids.join(closing, "item_id").withColumn("_late", F.col("received_at") > F.col("closed_at")), "late-bids")

    def result(known: DataFrame, prefix: str) -> DataFrame:
        items = settle_auctions(closed, audit_bids(known.select(bids.columns), closed, users, as_of), as_of)
        return items.select("item_id", *(F.col(name).alias(f"{prefix}_{name}") for name in RESULT))

    both = result(dated.filter(~F.col("_late")), "old").join(result(dated, "new"), "item_id")
    same = [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in RESULT]
    return both.filter(~(same[0] & same[1] & same[2])).select(
        "item_id", *(f"{side}_{name}" for name in RESULT for side in ("old", "new"))
    )


def second_chance_offers(orders: DataFrame, audited: DataFrame, as_of=DEFAULT_AS_OF, pay_days: int = 7) -> DataFrame:
    """For each order unpaid for ``pay_days``, the highest bid above the starting
    price by someone else, who may be offered the item. Of equal bids the earlier
    one counts; an order that nobody else bid on gives no row."""
    unpaid = overdue_orders(orders, as_of, pay_days).filter("reason = 'awaiting_payment'").select("order_id", "seller_id", "buyer_id")
    candidates = audited.filter(F.col("status").isin("lead", "not_above_leader")).join(
        unpaid, (F.col("item_id") == F.col("order_id")) & (F.col("bidder_id") != F.col("buyer_id"))
    )
    best = F.max(F.struct("amount", (-F.unix_micros("bid_at")).alias("_at"), (-F.col("bid_id")).alias("_id"), "bidder_id", "bid_id"))
    return candidates.groupBy("order_id", "seller_id", "buyer_id").agg(best.alias("_best")).select(
        "order_id", "seller_id", "buyer_id", F.col("_best.bidder_id").alias("runner_up_id"), "_best.bid_id", "_best.amount"
    )


def user_events(state: MarketState) -> DataFrame:
    """All that users did and that concerned them by the state's time:
    ``user_id, happened_at, event, item_id, ref_id``."""
    t = state.tables

    def events(df: DataFrame, *kinds: tuple[str, str, str, str, str | None]) -> DataFrame:
        """A row per kind, given as (event, user, time, reference, item)."""
        rows = [
            F.struct(
                F.col(user).alias("user_id"), F.col(at).alias("happened_at"), F.lit(event).alias("event"),
                (F.col(item_id) if item_id else F.lit(None).cast("long")).alias("item_id"), F.col(ref).alias("ref_id"),
            )
            for event, user, at, ref, item_id in kinds
        ]
        return df.select(F.explode(F.array(*rows)).alias("e")).select("e.*")

    order_steps = [("paid", "confirmed_at"), ("shipped", "finalized_at")]
    parts = [
        events(t.users, ("registered", "user_id", "created_at", "user_id", None)),
        events(t.listings, ("listed", "seller_id", "listed_at", "item_id", "item_id")),
        events(t.wishlist.distinct(), ("wishlisted", "user_id", "added_at", "item_id", "item_id")),
        events(t.bids.dropDuplicates(["bid_id"]), ("bid", "bidder_id", "bid_at", "bid_id", "item_id")),
        events(
            state.orders, ("bought", "buyer_id", "created_at", "order_id", "item_id"), ("sold", "seller_id", "created_at", "order_id", "item_id"),
            *((event, user, at, "order_id", "item_id") for event, at in order_steps for user in ("buyer_id", "seller_id")),
        ),
        events(
            state.feedback, ("rated", "author_id", "submitted_at", "request_id", "order_id"),
            ("was_rated", "target_id", "submitted_at", "request_id", "order_id"),
        ),
        events(
            accepted_reports(t.report_requests, t.users), ("reported", "reporter_id", "submitted_at", "request_id", "item_id"),
            ("was_reported", "reported_user_id", "submitted_at", "request_id", "item_id"),
        ),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.filter(F.col("happened_at") <= ts_lit(state.as_of)).join(t.users.select("user_id"), "user_id", "left_semi")


def user_timeline(events: DataFrame) -> DataFrame:
    """``events`` with ``seq``, which numbers each user's own from 1 by time, then
    event, then reference. They are stored first, as numbering reads them twice."""
    numbered = number_rows(cut_lineage(events), "user_id", ["happened_at", "event", "ref_id"], "seq", MICROS_PER_DAY)
    return numbered.select("user_id", "seq", "happened_at", "event", "item_id", "ref_id")


# ---------------------------------------------------------------- entry points


def late_bid_corrections_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return late_bid_corrections(t.bids, t.listings, t.users, as_of)


def second_chance_offers_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, pay_days: int = 7) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return second_chance_offers(s.orders, s.audited, as_of, pay_days)


def user_timeline_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return user_timeline(user_events(MarketState(spark, root, as_of)))


# ------------------------------------------------------------- reference SQL

AS_OF_SQL = sql_ts(DEFAULT_AS_OF)

LATE_BID_CORRECTIONS_SQL = f"""
WITH timely AS (SELECT b.* FROM bids b JOIN listings l USING (item_id) WHERE b.received_at <= l.closed_at),
n AS ({SETTLE_AUCTIONS_SQL}), o AS ({SETTLE_AUCTIONS_SQL.replace("FROM bids", "FROM timely")})
SELECT item_id, o.outcome AS old_outcome, n.outcome AS new_outcome, o.leader_id AS old_leader_id,
       n.leader_id AS new_leader_id, o.final_price AS old_final_price, n.final_price AS new_final_price
FROM n JOIN o USING (item_id)
WHERE n.closed_at <= {AS_OF_SQL}
  AND (o.outcome, o.leader_id, o.final_price) IS DISTINCT FROM (n.outcome, n.leader_id, n.final_price)
"""

SECOND_CHANCE_OFFERS_SQL = f"""
WITH u AS (SELECT * FROM ({OVERDUE_ORDERS_SQL}) WHERE reason = 'awaiting_payment'), a AS ({AUDIT_BIDS_SQL})
SELECT u.order_id, u.seller_id, u.buyer_id, a.bidder_id AS runner_up_id, a.bid_id, a.amount
FROM u JOIN a ON a.item_id = u.order_id AND a.bidder_id <> u.buyer_id AND a.status IN ('lead', 'not_above_leader')
QUALIFY row_number() OVER (PARTITION BY u.order_id ORDER BY a.amount DESC, a.bid_at, a.bid_id) = 1
"""

USER_TIMELINE_SQL = f"""
WITH {ORDERS_CTE}, {FEEDBACK_CTE}, rep AS (SELECT * FROM ({REPORT_STATUS_SQL}) WHERE status = 'ok'),
rated AS (SELECT fb.*, r.submitted_at FROM fb JOIN feedback_requests r USING (request_id)),
e AS (
  SELECT user_id, created_at AS happened_at, 'registered' AS event, NULL AS item_id, user_id AS ref_id FROM users
  UNION ALL SELECT seller_id, listed_at, 'listed', item_id, item_id FROM listings
  UNION ALL SELECT user_id, added_at, 'wishlisted', item_id, item_id FROM (SELECT DISTINCT * FROM wishlist)
  UNION ALL SELECT bidder_id, bid_at, 'bid', item_id, bid_id FROM (SELECT DISTINCT bidder_id, bid_at, item_id, bid_id FROM bids)
  UNION ALL SELECT buyer_id, created_at, 'bought', order_id, order_id FROM orders_
  UNION ALL SELECT seller_id, created_at, 'sold', order_id, order_id FROM orders_
  UNION ALL SELECT unnest([buyer_id, seller_id]), confirmed_at, 'paid', order_id, order_id FROM orders_
  UNION ALL SELECT unnest([buyer_id, seller_id]), finalized_at, 'shipped', order_id, order_id FROM orders_
  UNION ALL SELECT author_id, submitted_at, 'rated', order_id, request_id FROM rated
  UNION ALL SELECT target_id, submitted_at, 'was_rated', order_id, request_id FROM rated
  UNION ALL SELECT reporter_id, submitted_at, 'reported', item_id, request_id FROM rep
  UNION ALL SELECT reported_user_id, submitted_at, 'was_reported', item_id, request_id FROM rep
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY happened_at, event, ref_id) AS seq,
       happened_at, event, item_id, ref_id
FROM e WHERE happened_at <= {AS_OF_SQL} AND user_id IN (SELECT user_id FROM users)
"""
