"""The recurring closing run: record auctions that ended in a time window and
hand the sold ones to fulfilment.

Only listings still running at the start of the window can end inside it,
so the run audits the bids of those items alone: a bid's status depends on
its own item's bids only, which makes the restriction exact. Results are
appended only for items not recorded yet, so re-running a window adds
nothing but what a run that broke off has left out, and consecutive windows together give the same rows as one run
over their union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import ts_lit
from gavel.operators.bidding import SETTLE_AUCTIONS_SQL, audit_bids, settle_auctions
from gavel.operators.fulfilment import create_orders
from gavel.session import dataset_key, work_path
from gavel.settings import SOLD_OUTCOMES, sql_ts
from gavel.sources.tables import load_tables
from gavel.sources.warehouse import append_new_rows, read_appended

DEFAULT_SINCE = "2026-07-14 00:00:00"
DEFAULT_UNTIL = "2026-07-15 00:00:00"


def ended_in_window(listings: DataFrame, bids: DataFrame, users: DataFrame, since, as_of) -> DataFrame:
    """Auctions whose end time falls in (since, as_of], with their result."""
    running = listings.filter((F.col("closed_at") > ts_lit(since)) & (F.col("listed_at") <= ts_lit(as_of)))
    their_bids = bids.join(running.select("item_id"), "item_id", "left_semi")
    items = settle_auctions(running, audit_bids(their_bids, running, users, as_of), as_of)
    ended = items.filter(
        (F.col("outcome") != "open") & (F.col("ended_at") > ts_lit(since)) & (F.col("ended_at") <= ts_lit(as_of))
    )
    return ended


def close_expired_auctions(
    spark: SparkSession, root: str, store: str | None, since=DEFAULT_SINCE, as_of=DEFAULT_UNTIL
) -> DataFrame:
    """Results of the auctions that ended in (since, as_of].

    With ``store`` given, appends them to ``<store>/closed_auctions``, the
    orders of the sold ones to ``<store>/orders`` and the window to
    ``<store>/runs`` (the last completed as_of for the next run), each only
    where not recorded before.
    """
    t = load_tables(spark, root)
    ended = ended_in_window(t.listings, t.bids, t.users, since, as_of)
    result = ended.select(
        "item_id", "seller_id", "outcome", "leader_id", "final_price", "ended_at",
        F.col("outcome").isin(*SOLD_OUTCOMES).alias("order_created"),
    )
    if store is not None:
        append_new_rows(spark, result, f"{store}/closed_auctions", "item_id")
        append_new_rows(spark, create_orders(ended), f"{store}/orders", "order_id")
        run = spark.range(1).select(
            ts_lit(as_of).alias("as_of"), ts_lit(since).alias("since")
        )
        append_new_rows(spark, run, f"{store}/runs", "as_of")
    return result


def last_completed_run(spark: SparkSession, store: str):
    """The as_of of the latest recorded closing run, or None."""
    runs = read_appended(spark, f"{store}/runs")
    return None if runs is None else runs.agg(F.max("as_of")).first()[0]


def close_expired_auctions_job(spark: SparkSession, root: str, since=DEFAULT_SINCE, as_of=DEFAULT_UNTIL):
    return close_expired_auctions(spark, root, work_path(spark, "closing", dataset_key(root)), since, as_of)


# ------------------------------------------------------------- reference SQL

CLOSE_EXPIRED_AUCTIONS_SQL = f"""
WITH items AS ({SETTLE_AUCTIONS_SQL})
SELECT item_id, seller_id, outcome, leader_id, final_price, ended_at,
       outcome IN ('sold_buy_now', 'sold_at_close') AS order_created
FROM items
WHERE outcome <> 'open' AND ended_at > {sql_ts(DEFAULT_SINCE)} AND ended_at <= {sql_ts(DEFAULT_UNTIL)}
"""
