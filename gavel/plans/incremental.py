"""Keep a stored item-state table current by merging in only what changed.

An item's state at t2 differs from its stored state at t1 only if it got
bids in (t1, t2], was listed in (t1, t2], or closed in (t1, t2]. For those
items the new bids are audited against the stored state: the highest
eligible amount that matters for a later bid is the stored highest accepted
bid (a refused bid never raises the price to beat above it, and after a
buy-now every later eligible bid is refused), so no bid before t1 is read
again. Unchanged rows are carried over as they are; the merged table is
published as a new version of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_HOUR, ts_lit
from gavel.operators.bidding import ITEM_COLUMNS, SETTLE_AUCTIONS_SQL, TERMS, audit_bids, settle_auctions
from gavel.operators.ordering import max_before, spread_by_bucket, with_time_bucket
from gavel.session import dataset_key, work_path
from gavel.settings import ACCEPTED_STATUSES, DEFAULT_AS_OF, sql_ts, to_utc
from gavel.sources import warehouse
from gavel.sources.tables import load_tables

DEFAULT_T1 = "2026-07-01 00:00:00"
DEFAULT_T2 = "2026-07-15 00:00:00"


def audit_new_bids(
    bids: DataFrame, listings: DataFrame, users: DataFrame, stored: DataFrame, t1, t2,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Statuses of the distinct bids placed in (t1, t2], seeded with each item's
    stored highest accepted bid."""
    new = bids.filter((F.col("bid_at") > ts_lit(t1)) & (F.col("bid_at") <= ts_lit(t2))).select(
        "bid_id", "item_id", "bidder_id", "amount", "bid_at"
    )
    terms = listings.select("item_id", F.lit(True).alias("_known_item"), *TERMS)
    seed = stored.select("item_id", F.col("max_bid").alias("_seed"))
    bidders = users.select(F.col("user_id").alias("bidder_id"), F.lit(True).alias("_known_bidder"))
    j = new.join(terms, "item_id", "left").join(seed, "item_id", "left").join(bidders, "bidder_id", "left")
    eligible = F.coalesce(
        F.col("_known_item").isNotNull() & F.col("_known_bidder").isNotNull() & (F.col("amount") > 0)
        & (F.col("bidder_id") != F.col("seller_id")) & (F.col("bid_at") >= F.col("listed_at"))
        & (F.col("bid_at") < F.col("closed_at")),
        F.lit(False),
    )
    spread = spread_by_bucket(with_time_bucket(j, "bid_at", bucket_micros), "item_id").dropDuplicates(
        ["item_id", "_bucket", "bid_id"]
    )
    ranked = max_before(spread, "item_id", ["bid_at", "bid_id"], F.when(eligible, F.col("amount")), "_new_max")
    prior = F.greatest("_seed", "_new_max")
    amount = F.col("amount")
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
    return ranked.select("bid_id", "item_id", "bidder_id", "amount", "bid_at", prior.alias("prior_max"), status.alias("status"))


def merge_item_state(
    stored: DataFrame, listings: DataFrame, bids: DataFrame, users: DataFrame, t1, t2
) -> DataFrame:
    """The item-state table at t2, from the stored table at t1 and the changes since."""
    t1_ts, t2_ts = ts_lit(t1), ts_lit(t2)
    audited = audit_new_bids(bids, listings, users, stored, t1, t2)
    new_top = (
        audited.filter(F.col("status").isin(*ACCEPTED_STATUSES))
        .groupBy("item_id")
        .agg(F.max(F.struct("amount", "bidder_id", "bid_at", "status")).alias("_top"))
    )
    touched = (
        audited.select("item_id")
        .unionByName(listings.filter((F.col("listed_at") > t1_ts) & (F.col("listed_at") <= t2_ts)).select("item_id"))
        .unionByName(
            listings.filter((F.col("closed_at") > t1_ts) & (F.col("closed_at") <= t2_ts)).select("item_id")
        )
        .distinct()
    )
    base = (
        listings.filter(F.col("listed_at") <= t2_ts)
        .join(touched, "item_id", "left_semi")
        .select("item_id", "seller_id", "category_id", "starting_price", "buy_now_price", "listed_at", "closed_at")
    )
    prev = stored.select(
        "item_id",
        F.col("leader_id").alias("_old_leader"),
        F.col("max_bid").alias("_old_max"),
        F.col("outcome").alias("_old_outcome"),
        F.col("ended_at").alias("_old_ended"),
    )
    j = base.join(prev, "item_id", "left").join(new_top, "item_id", "left")
    has_new = F.col("_top").isNotNull()
    leader = F.when(has_new, F.col("_top.bidder_id")).otherwise(F.col("_old_leader"))
    max_bid = F.when(has_new, F.col("_top.amount")).otherwise(F.col("_old_max"))
    bought_before = F.coalesce(F.col("_old_outcome") == "sold_buy_now", F.lit(False))
    bought_now = F.coalesce(F.col("_top.status") == "buy_now", F.lit(False))
    outcome = (
        F.when(bought_before | bought_now, "sold_buy_now")
        .when(F.col("closed_at") > t2_ts, "open")
        .when(leader.isNotNull(), "sold_at_close")
        .otherwise("unsold")
    )
    changed = j.select(
        "item_id", "seller_id", "category_id", "starting_price", "buy_now_price", "listed_at", "closed_at",
        leader.alias("leader_id"), max_bid.alias("max_bid"), outcome.alias("outcome"),
        F.when(bought_before, F.col("_old_ended")).when(bought_now, F.col("_top.bid_at")).alias("_buy_now_at"),
    )
    o = F.col("outcome")
    changed = changed.select(
        *ITEM_COLUMNS[:10],
        F.when(o == "sold_buy_now", F.col("buy_now_price")).when(o == "sold_at_close", F.col("max_bid"))
        .alias("final_price"),
        F.when(o == "sold_buy_now", F.col("_buy_now_at")).when(o != "open", F.col("closed_at")).alias("ended_at"),
        F.when(o == "open", 1).otherwise(0).alias("availability"),
    )
    unchanged = stored.select(*ITEM_COLUMNS).join(touched, "item_id", "left_anti")
    return unchanged.unionByName(changed)


def incremental_item_state(
    spark: SparkSession, root: str, store: str, t1=DEFAULT_T1, t2=DEFAULT_T2
) -> DataFrame:
    """Bring the stored item state from t1 to t2 and publish it; returns the new table.

    The store holds one version per evaluation time under ``<store>/as_of=<t>``.
    When no state for t1 is stored yet, it is computed once from the logs.
    """
    t = load_tables(spark, root)
    base_t1 = f"{store}/as_of={_tag(t1)}"
    if warehouse.current_version(spark, base_t1) is None:
        audited = audit_bids(t.bids, t.listings, t.users, t1)
        warehouse.publish_table(spark, base_t1, settle_auctions(t.listings, audited, t1))
    stored = warehouse.read_current(spark, base_t1)
    merged = merge_item_state(stored, t.listings, t.bids, t.users, t1, t2)
    target = warehouse.publish_table(spark, f"{store}/as_of={_tag(t2)}", merged)
    return spark.read.parquet(f"{target}/data")


def _tag(value) -> str:
    return to_utc(value).strftime("%Y%m%dT%H%M%S")


def incremental_item_state_job(spark: SparkSession, root: str, t1=DEFAULT_T1, t2=DEFAULT_T2) -> DataFrame:
    return incremental_item_state(spark, root, work_path(spark, "item_state", dataset_key(root)), t1, t2)


# ------------------------------------------------------------- reference SQL
# The merged table must equal the full settlement at t2.

INCREMENTAL_ITEM_STATE_SQL = SETTLE_AUCTIONS_SQL.replace(sql_ts(DEFAULT_AS_OF), sql_ts(DEFAULT_T2))
