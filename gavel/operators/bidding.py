"""Bidding: the status of every bid and the state of every auction.

The bidding rule: a bid takes the lead when it is higher than the current
highest bid; the auction ends at once when an offer reaches the buy-now
price, and otherwise at its closing time, sold to the leader if some bid
exceeded the starting price. Invalid and too-low bids are kept and audited.

``audit_bids`` gives each bid its status with a single running maximum: a
too-low bid never lifts the maximum above the price to beat, and once the
maximum reaches the buy-now price it stays there (buy-now prices lie above
starting prices), so the whole rule needs only the highest earlier eligible
amount. Everything else here is a partial aggregate over audited bids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_HOUR, seconds_between, ts_lit
from gavel.operators.ordering import BUCKET, max_before, spread_by_bucket, with_time_bucket
from gavel.settings import ACCEPTED_STATUSES, DEFAULT_AS_OF, SOLD_OUTCOMES, sql_ts
from gavel.sources.tables import load_tables

AUDIT_COLUMNS = ["bid_id", "item_id", "bidder_id", "amount", "bid_at", "prior_max", "status"]
ITEM_COLUMNS = [
    "item_id", "seller_id", "category_id", "starting_price", "buy_now_price", "listed_at",
    "closed_at", "leader_id", "max_bid", "outcome", "final_price", "ended_at", "availability",
]
TERMS = ["seller_id", "starting_price", "buy_now_price", "listed_at", "closed_at"]


def visible_bids(bids: DataFrame, as_of) -> DataFrame:
    """Bids placed by ``as_of``, with the columns the audit needs."""
    return bids.filter(F.col("bid_at") <= ts_lit(as_of)).select(
        "bid_id", "item_id", "bidder_id", "amount", "bid_at"
    )


def audit_bids(
    bids: DataFrame,
    listings: DataFrame,
    users: DataFrame,
    as_of=DEFAULT_AS_OF,
    bucket_micros: int = MICROS_PER_HOUR,
    keep_terms: bool = False,
) -> DataFrame:
    """Status of every distinct bid placed by ``as_of``.

    ``prior_max`` is the highest amount among eligible bids (those passing the
    first six checks) on the same item earlier in (bid_at, bid_id) order.
    Statuses, first match wins: unknown_item, unknown_bidder, invalid_amount,
    self_bid, before_open, after_close, after_buy_now, not_above_start,
    not_above_leader, buy_now, lead.

    Repeated deliveries of a bid are identical rows and count once. With
    ``keep_terms`` the listing terms stay on each row for later operators.
    """
    terms = listings.select("item_id", F.lit(True).alias("_known_item"), *TERMS)
    bidders = users.select(F.col("user_id").alias("bidder_id"), F.lit(True).alias("_known_bidder"))
    joined = (
        visible_bids(bids, as_of)
        .join(terms, "item_id", "left")
        .join(bidders, "bidder_id", "left")
    )
    eligible = (
        F.col("_known_item").isNotNull()
        & F.col("_known_bidder").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("amount") > 0)
        & (F.col("bidder_id") != F.col("seller_id"))
        & (F.col("bid_at") >= F.col("listed_at"))
        & (F.col("bid_at") < F.col("closed_at"))
    )
    bucketed = with_time_bucket(joined, "bid_at", bucket_micros).withColumn(
        "_eligible", F.coalesce(eligible, F.lit(False))
    )
    # The running maximum takes two passes over the joined bids. Spark joins and
    # shuffles them once if both passes need the same rows and columns. So the
    # condition that the passes' own join implies is stated here, and the value
    # reads every column: no hash is below the smallest integer.
    spread = spread_by_bucket(bucketed.filter(F.col(BUCKET).isNotNull()), "item_id")
    reads_all = F.hash(*bucketed.columns) >= F.lit(-(2**31))
    ranked = max_before(
        # Copies of one bid share item and time, so they meet in one partition.
        spread.dropDuplicates(["item_id", BUCKET, "bid_id"]),
        "item_id",
        ["bid_at", "bid_id"],
        F.when(F.col("_eligible") & reads_all, F.col("amount")),
        "prior_max",
        bucket_source=spread,
    )
    amount, prior = F.col("amount"), F.col("prior_max")
    status = (
        F.when(F.col("_known_item").isNull(), "unknown_item")
        .when(F.col("_known_bidder").isNull(), "unknown_bidder")
        .when(amount.isNull() | (amount <= 0), "invalid_amount")
        .when(F.col("bidder_id") == F.col("seller_id"), "self_bid")
        .when(F.col("bid_at") < F.col("listed_at"), "before_open")
        .when(F.col("bid_at") >= F.col("closed_at"), "after_close")
        .when(prior >= F.col("buy_now_price"), "after_buy_now")
        .when(amount <= F.col("starting_price"), "not_above_start")
        .when(amount <= prior, "not_above_leader")
        .when(amount >= F.col("buy_now_price"), "buy_now")
        .otherwise("lead")
    )
    out = ranked.withColumn("status", status)
    return out.select(*AUDIT_COLUMNS, *(TERMS if keep_terms else []))


def top_accepted_bids(audited: DataFrame) -> DataFrame:
    """Per item, the highest accepted (lead or buy_now) bid, which is also its last.

    Accepted amounts strictly increase in bid order, so a plain maximum finds
    the leader; it is a partial aggregate, computed before any shuffle.
    """
    return (
        audited.filter(F.col("status").isin(*ACCEPTED_STATUSES))
        .groupBy("item_id")
        .agg(F.max(F.struct("amount", "bidder_id", "bid_id", "bid_at", "status")).alias("_top"))
        .select(
            "item_id",
            F.col("_top.bidder_id").alias("leader_id"),
            F.col("_top.amount").alias("max_bid"),
            F.col("_top.bid_id").alias("bid_id"),
            F.col("_top.bid_at").alias("bid_at"),
            F.col("_top.status").alias("status"),
        )
    )


def settle_auctions(listings: DataFrame, audited: DataFrame, as_of=DEFAULT_AS_OF, carry=()) -> DataFrame:
    """State of every auction listed by ``as_of``.

    outcome: sold_buy_now when a buy_now bid exists, open while closed_at is
    after ``as_of``, sold_at_close when a lead bid exists, else unsold.
    ``carry`` names further listing columns (such as title) to keep at the end,
    so that readers of the item state need no second join to the listings.
    """
    as_of_ts = ts_lit(as_of)
    top = top_accepted_bids(audited).select(
        "item_id", "leader_id", "max_bid", F.col("status").alias("_top_status"), F.col("bid_at").alias("_top_at")
    )
    items = (
        listings.filter(F.col("listed_at") <= as_of_ts)
        .select(
            "item_id", "seller_id", "category_id", "starting_price", "buy_now_price", "listed_at", "closed_at",
            *carry,
        )
        .join(top, "item_id", "left")
    )
    outcome = (
        F.when(F.col("_top_status") == "buy_now", "sold_buy_now")
        .when(F.col("closed_at") > as_of_ts, "open")
        .when(F.col("leader_id").isNotNull(), "sold_at_close")
        .otherwise("unsold")
    )
    items = items.withColumn("outcome", outcome)
    o = F.col("outcome")
    return items.select(
        *ITEM_COLUMNS[:9],
        "outcome",
        F.when(o == "sold_buy_now", F.col("buy_now_price"))
        .when(o == "sold_at_close", F.col("max_bid"))
        .alias("final_price"),
        F.when(o == "sold_buy_now", F.col("_top_at"))
        .when(o != "open", F.col("closed_at"))
        .alias("ended_at"),
        F.when(o == "open", 1).otherwise(0).alias("availability"),
        *carry,
    )


def current_leaders(audited: DataFrame) -> DataFrame:
    """Highest accepted bid and its bidder, for every item that has one."""
    return top_accepted_bids(audited).select("item_id", "leader_id", "max_bid", "bid_id", "bid_at", "status")


def buy_now_sales(audited: DataFrame, listings: DataFrame) -> DataFrame:
    """Auctions ended by an offer reaching the buy-now price; the price charged is
    the buy-now price, even when the offer is higher."""
    return (
        audited.filter(F.col("status") == "buy_now")
        .join(listings.select("item_id", "buy_now_price"), "item_id", "inner")
        .select(
            "item_id",
            F.col("bidder_id").alias("buyer_id"),
            "bid_id",
            "amount",
            F.col("buy_now_price").alias("final_price"),
            F.col("bid_at").alias("ended_at"),
        )
    )


def leader_changes(audited: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Every change of lead: each accepted bid with the previous accepted bid's
    bidder and amount. Accepted amounts increase, so the previous accepted bid
    is the one with the highest amount before it."""
    accepted = audited.filter(F.col("status").isin(*ACCEPTED_STATUSES)).select(
        "bid_id", "item_id", "bidder_id", "amount", "bid_at"
    )
    bucketed = with_time_bucket(accepted, "bid_at", bucket_micros)
    spread = spread_by_bucket(bucketed, "item_id")
    prev = max_before(
        spread, "item_id", ["bid_at", "bid_id"], F.struct("amount", "bidder_id"), "_prev", bucket_source=bucketed
    )
    return prev.select(
        "bid_id",
        "item_id",
        F.col("bidder_id").alias("new_leader_id"),
        "amount",
        "bid_at",
        F.col("_prev.bidder_id").alias("previous_leader_id"),
        F.col("_prev.amount").alias("previous_amount"),
        (F.col("_prev.bidder_id").isNotNull() & (F.col("_prev.bidder_id") != F.col("bidder_id"))).alias("is_outbid"),
    )


def bid_increments(changes: DataFrame) -> DataFrame:
    """Per item with two or more accepted bids: how much each raised the price."""
    inc = F.col("amount") - F.col("previous_amount")
    agg = changes.groupBy("item_id").agg(
        F.count("*").alias("n_accepted"),
        F.min("amount").alias("first_amount"),
        F.max("amount").alias("last_amount"),
        F.min(inc).alias("min_increment"),
        F.max(inc).alias("max_increment"),
    )
    return agg.filter(F.col("n_accepted") >= 2).select(
        "item_id",
        "n_accepted",
        "first_amount",
        "last_amount",
        F.col("min_increment").cast("decimal(18,2)").alias("min_increment"),
        F.col("max_increment").cast("decimal(18,2)").alias("max_increment"),
        ((F.col("last_amount") - F.col("first_amount")).cast("double") / (F.col("n_accepted") - 1)).alias(
            "avg_increment"
        ),
    )


def bid_sniping(items: DataFrame, audited: DataFrame, window_seconds: int = 60) -> DataFrame:
    """For auctions won at closing time: how close to the end the winning bid came."""
    sold = items.filter(F.col("outcome") == "sold_at_close").select("item_id", "leader_id", "closed_at")
    winners = top_accepted_bids(audited).select("item_id", F.col("bid_at").alias("winning_bid_at"))
    w_micros = window_seconds * 1_000_000
    last_minute = (
        audited.filter(F.col("status") == "lead")
        .select("item_id", "bid_at")
        .join(sold.select("item_id", "closed_at"), "item_id", "inner")
        .filter(
            (F.unix_micros("bid_at") >= F.unix_micros("closed_at") - w_micros)
            & (F.col("bid_at") < F.col("closed_at"))
        )
        .groupBy("item_id")
        .agg(F.count("*").alias("n_lead_last_window"))
    )
    secs = seconds_between("winning_bid_at", "closed_at")
    return (
        sold.join(winners, "item_id", "inner")
        .join(last_minute, "item_id", "left")
        .select(
            "item_id",
            "leader_id",
            "winning_bid_at",
            secs.alias("seconds_before_close"),
            F.coalesce(F.col("n_lead_last_window"), F.lit(0)).cast("bigint").alias("n_lead_last_window"),
            (secs <= float(window_seconds)).alias("sniped"),
        )
    )


def late_arriving_bids(
    bids: DataFrame, audited: DataFrame, listings: DataFrame, as_of=DEFAULT_AS_OF, lag_seconds: int = 3600
) -> DataFrame:
    """Bids that reached the log more than ``lag_seconds`` after they were placed."""
    late = (
        bids.filter(F.col("bid_at") <= ts_lit(as_of))
        .filter(F.unix_micros("received_at") - F.unix_micros("bid_at") > lag_seconds * 1_000_000)
        .select("bid_id", "item_id", "bidder_id", "bid_at", "received_at")
        .dropDuplicates(["bid_id"])
    )
    return (
        late.join(audited.select("bid_id", "status"), "bid_id", "left")
        .join(listings.select("item_id", "closed_at"), "item_id", "left")
        .select(
            "bid_id",
            "item_id",
            "bidder_id",
            "bid_at",
            "received_at",
            seconds_between("bid_at", "received_at").alias("lag_seconds"),
            "status",
            F.when(F.col("closed_at").isNotNull(), F.col("received_at") >= F.col("closed_at")).alias(
                "arrived_after_close"
            ),
        )
    )


# ---------------------------------------------------------------- entry points


def _audit(spark: SparkSession, root: str, as_of, **kw):
    t = load_tables(spark, root)
    return t, audit_bids(t.bids, t.listings, t.users, as_of, **kw)


def audit_bids_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status of every bid placed by ``as_of``."""
    return _audit(spark, root, as_of)[1]


def settle_auctions_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Auction state of every listing as of a time: the flagship result."""
    t, audited = _audit(spark, root, as_of)
    return settle_auctions(t.listings, audited, as_of)


def current_leaders_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return current_leaders(_audit(spark, root, as_of)[1])


def buy_now_sales_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, audited = _audit(spark, root, as_of)
    return buy_now_sales(audited, t.listings)


def leader_changes_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return leader_changes(_audit(spark, root, as_of)[1])


def bid_increments_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bid_increments(leader_changes(_audit(spark, root, as_of)[1]))


def bid_sniping_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, window_seconds: int = 60) -> DataFrame:
    t, audited = _audit(spark, root, as_of)
    return bid_sniping(settle_auctions(t.listings, audited, as_of), audited, window_seconds)


def late_arriving_bids_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, lag_seconds: int = 3600) -> DataFrame:
    t, audited = _audit(spark, root, as_of)
    return late_arriving_bids(t.bids, audited, t.listings, as_of, lag_seconds)


# ------------------------------------------------------------- reference SQL
# The same results stated directly in SQL (DuckDB dialect), over the raw
# tables registered as views under their own names. Tests compare the
# operators with these.

AS_OF_SQL = sql_ts(DEFAULT_AS_OF)

AUDIT_BIDS_SQL = f"""
WITH b AS (
  SELECT DISTINCT bid_id, item_id, bidder_id, amount, bid_at FROM bids WHERE bid_at <= {AS_OF_SQL}
), j AS (
  SELECT b.*, l.item_id IS NOT NULL AS known_item, u.user_id IS NOT NULL AS known_bidder,
         l.seller_id, l.starting_price, l.buy_now_price, l.listed_at, l.closed_at
  FROM b LEFT JOIN listings l ON l.item_id = b.item_id LEFT JOIN users u ON u.user_id = b.bidder_id
), p AS (
  SELECT *, max(CASE WHEN known_item AND known_bidder AND amount > 0 AND bidder_id <> seller_id
                      AND bid_at >= listed_at AND bid_at < closed_at THEN amount END)
            OVER (PARTITION BY item_id ORDER BY bid_at, bid_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM j
)
SELECT bid_id, item_id, bidder_id, amount, bid_at, prior_max,
  CASE WHEN NOT known_item THEN 'unknown_item'
       WHEN NOT known_bidder THEN 'unknown_bidder'
       WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
       WHEN bidder_id = seller_id THEN 'self_bid'
       WHEN bid_at < listed_at THEN 'before_open'
       WHEN bid_at >= closed_at THEN 'after_close'
       WHEN prior_max >= buy_now_price THEN 'after_buy_now'
       WHEN amount <= starting_price THEN 'not_above_start'
       WHEN amount <= prior_max THEN 'not_above_leader'
       WHEN amount >= buy_now_price THEN 'buy_now'
       ELSE 'lead' END AS status
FROM p
"""

CURRENT_LEADERS_SQL = f"""
WITH audit AS ({AUDIT_BIDS_SQL}), acc AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY bid_at DESC, bid_id DESC) AS rn
  FROM audit WHERE status IN ('lead', 'buy_now')
)
SELECT item_id, bidder_id AS leader_id, amount AS max_bid, bid_id, bid_at, status FROM acc WHERE rn = 1
"""

SETTLE_AUCTIONS_SQL = f"""
WITH leaders AS ({CURRENT_LEADERS_SQL}), x AS (
  SELECT l.item_id, l.seller_id, l.category_id, l.starting_price, l.buy_now_price, l.listed_at,
         l.closed_at, c.leader_id, c.max_bid, c.bid_at AS top_at,
         CASE WHEN c.status = 'buy_now' THEN 'sold_buy_now'
              WHEN l.closed_at > {AS_OF_SQL} THEN 'open'
              WHEN c.leader_id IS NOT NULL THEN 'sold_at_close'
              ELSE 'unsold' END AS outcome
  FROM listings l LEFT JOIN leaders c ON c.item_id = l.item_id
  WHERE l.listed_at <= {AS_OF_SQL}
)
SELECT item_id, seller_id, category_id, starting_price, buy_now_price, listed_at, closed_at,
       leader_id, max_bid, outcome,
       CASE outcome WHEN 'sold_buy_now' THEN buy_now_price WHEN 'sold_at_close' THEN max_bid END AS final_price,
       CASE WHEN outcome = 'sold_buy_now' THEN top_at WHEN outcome <> 'open' THEN closed_at END AS ended_at,
       CASE WHEN outcome = 'open' THEN 1 ELSE 0 END AS availability
FROM x
"""

BUY_NOW_SALES_SQL = f"""
WITH audit AS ({AUDIT_BIDS_SQL})
SELECT a.item_id, a.bidder_id AS buyer_id, a.bid_id, a.amount, l.buy_now_price AS final_price,
       a.bid_at AS ended_at
FROM audit a JOIN listings l ON l.item_id = a.item_id WHERE a.status = 'buy_now'
"""

LEADER_CHANGES_SQL = f"""
WITH audit AS ({AUDIT_BIDS_SQL}), acc AS (
  SELECT bid_id, item_id, bidder_id AS new_leader_id, amount, bid_at,
         lag(bidder_id) OVER w AS previous_leader_id, lag(amount) OVER w AS previous_amount
  FROM audit WHERE status IN ('lead', 'buy_now')
  WINDOW w AS (PARTITION BY item_id ORDER BY bid_at, bid_id)
)
SELECT *, coalesce(previous_leader_id IS NOT NULL AND previous_leader_id <> new_leader_id, false) AS is_outbid
FROM acc
"""

BID_INCREMENTS_SQL = f"""
WITH ch AS ({LEADER_CHANGES_SQL})
SELECT item_id, count(*) AS n_accepted, min(amount) AS first_amount, max(amount) AS last_amount,
       min(amount - previous_amount) AS min_increment, max(amount - previous_amount) AS max_increment,
       CAST(max(amount) - min(amount) AS DOUBLE) / (count(*) - 1) AS avg_increment
FROM ch GROUP BY item_id HAVING count(*) >= 2
"""

BID_SNIPING_SQL = f"""
WITH audit AS ({AUDIT_BIDS_SQL}), items AS ({SETTLE_AUCTIONS_SQL}), leaders AS ({CURRENT_LEADERS_SQL})
SELECT i.item_id, i.leader_id, c.bid_at AS winning_bid_at,
       (epoch_us(i.closed_at) - epoch_us(c.bid_at)) / 1e6 AS seconds_before_close,
       (SELECT count(*) FROM audit a WHERE a.item_id = i.item_id AND a.status = 'lead'
          AND a.bid_at >= i.closed_at - INTERVAL 60 SECOND AND a.bid_at < i.closed_at) AS n_lead_last_window,
       (epoch_us(i.closed_at) - epoch_us(c.bid_at)) / 1e6 <= 60 AS sniped
FROM items i JOIN leaders c ON c.item_id = i.item_id WHERE i.outcome = 'sold_at_close'
"""

LATE_ARRIVING_BIDS_SQL = f"""
WITH audit AS ({AUDIT_BIDS_SQL}), late AS (
  SELECT DISTINCT bid_id, item_id, bidder_id, bid_at, received_at FROM bids
  WHERE bid_at <= {AS_OF_SQL} AND epoch_us(received_at) - epoch_us(bid_at) > 3600000000
)
SELECT b.bid_id, b.item_id, b.bidder_id, b.bid_at, b.received_at,
       (epoch_us(b.received_at) - epoch_us(b.bid_at)) / 1e6 AS lag_seconds, a.status,
       CASE WHEN l.item_id IS NOT NULL THEN b.received_at >= l.closed_at END AS arrived_after_close
FROM late b LEFT JOIN audit a ON a.bid_id = b.bid_id LEFT JOIN listings l ON l.item_id = b.item_id
"""
