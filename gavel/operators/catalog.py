"""Catalog and wishlist reads over the item state.

The item state is the output of ``settle_auctions``; these operators filter,
count and rank it. Joins are left to the planner and adaptive execution, which
broadcast a side only when its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.time import ts_lit
from gavel.operators.bidding import AS_OF_SQL, AUDIT_BIDS_SQL, ITEM_COLUMNS, SETTLE_AUCTIONS_SQL
from gavel.operators.state import MarketState
from gavel.settings import DEFAULT_AS_OF, ELIGIBLE_STATUSES, SOLD_OUTCOMES


def available_items(items: DataFrame) -> DataFrame:
    """Items still open for bidding."""
    return items.filter(F.col("availability") == 1).select(*ITEM_COLUMNS)


def items_count_by_category(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Available items per category; categories without any show 0."""
    counts = available_items(items).groupBy("category_id").agg(F.count("*").alias("n"))
    return (
        categories.select("category_id", "category_name")
        .join(counts, "category_id", "left")
        .select("category_id", "category_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_available"))
    )


def items_by_category(items: DataFrame, categories: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Available items of each looked-up category name (exact match).

    ``names`` is a DataFrame with a ``category_name`` column; by default every
    category name is looked up. ``items`` must carry the listing title.
    """
    cats = categories.select("category_id", "category_name")
    if names is not None:
        cats = cats.join(names.select("category_name").distinct(), "category_name", "left_semi")
    return (
        available_items_with_title(items)
        .join(cats, "category_id", "inner")
        .select(
            "category_name", "item_id", "title", "seller_id", "starting_price", "buy_now_price", "max_bid",
            "closed_at",
        )
    )


def available_items_with_title(items: DataFrame) -> DataFrame:
    return items.filter(F.col("availability") == 1)


def wishlist_pairs(wishlist: DataFrame) -> DataFrame:
    """Distinct (user, item) pairs with first add time and number of distinct add times."""
    return wishlist.groupBy("user_id", "item_id").agg(
        F.min("added_at").alias("first_added_at"),
        F.countDistinct("added_at").alias("times_added"),
    )


def user_wishlist(wishlist: DataFrame, users: DataFrame, listings: DataFrame, items: DataFrame) -> DataFrame:
    """Each user's wishlist, once per item, with the auction's current state.

    ``users`` may be any DataFrame of ``user_id`` keys: the lookup answers for
    all of them in one join (a single user is the one-row case).
    """
    return (
        wishlist_pairs(wishlist)
        .join(users.select("user_id"), "user_id", "left_semi")
        .join(listings.select("item_id", "title"), "item_id", "inner")
        .join(items.select("item_id", "outcome", "availability"), "item_id", "left")
        .select("user_id", "item_id", "title", "first_added_at", "times_added", "outcome", "availability")
    )


def auction_watchers(
    wishlist: DataFrame, users: DataFrame, items: DataFrame, bids: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per open auction, the users who wished for it and never bid on it.

    Any bid by ``as_of`` rules a user out, whatever became of it.
    """
    by_now = ts_lit(as_of)
    bidders = bids.filter(F.col("bid_at") <= by_now).select("item_id", F.col("bidder_id").alias("user_id"))
    wished = wishlist_pairs(wishlist.filter(F.col("added_at") <= by_now)).join(users.select("user_id"), "user_id", "left_semi")
    return (
        wished.join(items.filter(F.col("outcome") == "open").select("item_id", "closed_at"), "item_id")
        .join(bidders, ["item_id", "user_id"], "left_anti")
        .select("item_id", "user_id", "first_added_at", "closed_at")
    )


def closing_soon_alerts(
    wishlist: DataFrame, users: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF, horizon_hours: float = 24
) -> DataFrame:
    """Wishlisted open auctions closing within the horizon, and whether the user leads."""
    as_of_ts = ts_lit(as_of)
    pairs = (
        wishlist.filter(F.col("added_at") <= as_of_ts)
        .select("user_id", "item_id")
        .distinct()
        .join(users.select("user_id"), "user_id", "left_semi")
    )
    limit_micros = F.unix_micros(as_of_ts) + int(horizon_hours * 3_600_000_000)
    soon = items.filter((F.col("outcome") == "open") & (F.unix_micros("closed_at") <= limit_micros)).select(
        "item_id", "title", "closed_at", "max_bid", "leader_id"
    )
    return pairs.join(soon, "item_id", "inner").select(
        "user_id",
        "item_id",
        "title",
        "closed_at",
        "max_bid",
        F.coalesce(F.col("leader_id") == F.col("user_id"), F.lit(False)).alias("is_leader"),
    )


def top_k_per_category(counts: DataFrame, order, k: int) -> DataFrame:
    """Rank rows within each category_id and keep ranks 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a large category moves only k rows per partition.
    """
    w = Window.partitionBy("category_id").orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_wishlisted_items(wishlist: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the k items on the most users' wishlists."""
    counts = (
        wishlist.select("item_id", "user_id")
        .groupBy("item_id")
        .agg(F.countDistinct("user_id").alias("n_users"))
        .join(listings.select("item_id", "category_id"), "item_id", "inner")
    )
    ranked = top_k_per_category(counts, [F.desc("n_users"), F.asc("item_id")], k)
    return ranked.select("category_id", F.col("rank").cast("int"), "item_id", "n_users")


def eligible_bids(audited: DataFrame) -> DataFrame:
    return audited.filter(F.col("status").isin(*ELIGIBLE_STATUSES))


def top_bid_items_per_category(audited: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the k auctions with the most distinct bidders placing eligible bids."""
    counts = (
        eligible_bids(audited)
        .groupBy("item_id")
        .agg(F.countDistinct("bidder_id").alias("n_bidders"), F.count("*").alias("n_bids"))
        .join(listings.select("item_id", "category_id"), "item_id", "inner")
    )
    ranked = top_k_per_category(counts, [F.desc("n_bidders"), F.desc("n_bids"), F.asc("item_id")], k)
    return ranked.select("category_id", F.col("rank").cast("int"), "item_id", "n_bidders", "n_bids")


def wishlist_conversion(
    wishlist: DataFrame, listings: DataFrame, audited: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Whether each wishlisted item was later bid on, and won, by the same user."""
    pairs = (
        wishlist.groupBy("user_id", "item_id")
        .agg(F.min("added_at").alias("first_added_at"))
        .filter(F.col("first_added_at") <= ts_lit(as_of))
        .join(listings.select("item_id"), "item_id", "left_semi")
    )
    last_bid = (
        eligible_bids(audited)
        .groupBy(F.col("bidder_id").alias("user_id"), "item_id")
        .agg(F.max("bid_at").alias("_last_bid_at"))
    )
    winners = items.filter(F.col("outcome").isin(*SOLD_OUTCOMES)).select(
        "item_id", F.col("leader_id").alias("_winner")
    )
    return (
        pairs.join(last_bid, ["user_id", "item_id"], "left")
        .join(winners, "item_id", "left")
        .select(
            "user_id",
            "item_id",
            "first_added_at",
            F.coalesce(F.col("_last_bid_at") >= F.col("first_added_at"), F.lit(False)).alias("bid_after_add"),
            F.coalesce(F.col("_winner") == F.col("user_id"), F.lit(False)).alias("won"),
        )
    )


# ---------------------------------------------------------------- entry points


def available_items_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return available_items(MarketState(spark, root, as_of).items)


def items_count_by_category_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return items_count_by_category(s.items, s.tables.categories)


def items_by_category_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return items_by_category(s.items, s.tables.categories)


def user_wishlist_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    t = s.tables
    return user_wishlist(t.wishlist, t.users, t.listings, s.items)


def auction_watchers_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return auction_watchers(s.tables.wishlist, s.tables.users, s.items, s.tables.bids, as_of)


def closing_soon_alerts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon_hours: float = 24):
    s = MarketState(spark, root, as_of)
    return closing_soon_alerts(s.tables.wishlist, s.tables.users, s.items, as_of, horizon_hours)


def top_wishlisted_items_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = MarketState(spark, root).tables
    return top_wishlisted_items(t.wishlist, t.listings, k)


def top_bid_items_per_category_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10):
    s = MarketState(spark, root, as_of)
    return top_bid_items_per_category(s.audited, s.tables.listings, k)


def wishlist_conversion_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return wishlist_conversion(s.tables.wishlist, s.tables.listings, s.audited, s.items, as_of)


# ------------------------------------------------------------- reference SQL

ITEMS_CTE = f"items AS ({SETTLE_AUCTIONS_SQL})"
AUDIT_CTE = f"audit AS ({AUDIT_BIDS_SQL})"
ELIGIBLE_SQL = "('" + "', '".join(ELIGIBLE_STATUSES) + "')"

AVAILABLE_ITEMS_SQL = f"WITH {ITEMS_CTE} SELECT * FROM items WHERE availability = 1"

ITEMS_COUNT_BY_CATEGORY_SQL = f"""
WITH {ITEMS_CTE}
SELECT c.category_id, c.category_name,
       (SELECT count(*) FROM items i WHERE i.availability = 1 AND i.category_id = c.category_id) AS n_available
FROM categories c
"""

ITEMS_BY_CATEGORY_SQL = f"""
WITH {ITEMS_CTE}
SELECT c.category_name, i.item_id, l.title, i.seller_id, i.starting_price, i.buy_now_price, i.max_bid, i.closed_at
FROM items i JOIN listings l ON l.item_id = i.item_id JOIN categories c ON c.category_id = i.category_id
WHERE i.availability = 1
"""

USER_WISHLIST_SQL = f"""
WITH {ITEMS_CTE}, p AS (
  SELECT user_id, item_id, min(added_at) AS first_added_at, count(DISTINCT added_at) AS times_added
  FROM wishlist GROUP BY user_id, item_id
)
SELECT p.user_id, p.item_id, l.title, p.first_added_at, p.times_added, i.outcome, i.availability
FROM p JOIN listings l ON l.item_id = p.item_id LEFT JOIN items i ON i.item_id = p.item_id
WHERE p.user_id IN (SELECT user_id FROM users)
"""

CLOSING_SOON_ALERTS_SQL = f"""
WITH {ITEMS_CTE}, p AS (
  SELECT DISTINCT user_id, item_id FROM wishlist
  WHERE added_at <= {AS_OF_SQL} AND user_id IN (SELECT user_id FROM users)
)
SELECT p.user_id, p.item_id, l.title, i.closed_at, i.max_bid, coalesce(i.leader_id = p.user_id, false) AS is_leader
FROM p JOIN items i ON i.item_id = p.item_id JOIN listings l ON l.item_id = p.item_id
WHERE i.outcome = 'open' AND i.closed_at <= {AS_OF_SQL} + INTERVAL 24 HOUR
"""

TOP_WISHLISTED_ITEMS_SQL = """
WITH c AS (
  SELECT l.category_id, w.item_id, count(DISTINCT w.user_id) AS n_users
  FROM wishlist w JOIN listings l ON l.item_id = w.item_id GROUP BY l.category_id, w.item_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY n_users DESC, item_id) AS INT) AS rank FROM c
)
SELECT category_id, rank, item_id, n_users FROM r WHERE rank <= 10
"""

TOP_BID_ITEMS_PER_CATEGORY_SQL = f"""
WITH {AUDIT_CTE}, c AS (
  SELECT l.category_id, a.item_id, count(DISTINCT a.bidder_id) AS n_bidders, count(*) AS n_bids
  FROM audit a JOIN listings l ON l.item_id = a.item_id
  WHERE a.status IN {ELIGIBLE_SQL} GROUP BY l.category_id, a.item_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY n_bidders DESC, n_bids DESC, item_id) AS INT)
         AS rank FROM c
)
SELECT category_id, rank, item_id, n_bidders, n_bids FROM r WHERE rank <= 10
"""

WISHLIST_CONVERSION_SQL = f"""
WITH {AUDIT_CTE}, {ITEMS_CTE}, p AS (
  SELECT user_id, item_id, min(added_at) AS first_added_at FROM wishlist GROUP BY user_id, item_id
)
SELECT p.user_id, p.item_id, p.first_added_at,
       EXISTS (SELECT 1 FROM audit a WHERE a.bidder_id = p.user_id AND a.item_id = p.item_id
               AND a.status IN {ELIGIBLE_SQL} AND a.bid_at >= p.first_added_at) AS bid_after_add,
       coalesce((SELECT i.outcome IN ('sold_buy_now', 'sold_at_close') AND i.leader_id = p.user_id
                 FROM items i WHERE i.item_id = p.item_id), false) AS won
FROM p WHERE p.first_added_at <= {AS_OF_SQL} AND p.item_id IN (SELECT item_id FROM listings)
"""
