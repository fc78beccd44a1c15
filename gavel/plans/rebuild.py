"""Rebuild every derived marketplace table from the raw logs, as of one time.

The tables are written in dependency order, and each later one is computed
from the written copy of the one before (the bid audit from the logs, item
states from the audit, orders from the items, and so on). That keeps every
stage's plan short, lets a lost executor cost only the current stage, and
shares each intermediate instead of recomputing it. All tables go into one
new state version, marked complete only after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators.bidding import audit_bids, settle_auctions
from gavel.operators.fulfilment import fulfil_orders, order_progress, shipments
from gavel.operators.intake import accepted_reports
from gavel.operators.reputation import FEEDBACK_AUDIT_COLUMNS, accept_feedback, ratings_view
from gavel.session import dataset_key, work_path
from gavel.settings import DEFAULT_AS_OF
from gavel.sources import warehouse
from gavel.sources.tables import load_tables

DERIVED_TABLES = (
    "bid_audit", "items", "auction_orders", "shipping_details", "feedback", "reports", "bidder_ratings",
    "seller_ratings",
)


def rebuild_marketplace_state(spark: SparkSession, root: str, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write all derived tables for ``as_of`` as one new version under ``target``.

    Returns one row per table with its number of rows.
    """
    t = load_tables(spark, root)
    version = warehouse.new_version_path(spark, target)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
        return spark.read.parquet(f"{version}/{name}")

    audited = write("bid_audit", audit_bids(t.bids, t.listings, t.users, as_of))
    items = write("items", settle_auctions(t.listings, audited, as_of))
    progress = order_progress(items, t.order_events, as_of)
    orders = write("auction_orders", fulfil_orders(progress))
    write("shipping_details", shipments(progress))
    audit = accept_feedback(t.feedback_requests, orders, as_of)
    feedback = write("feedback", audit.filter("status = 'ok'").select(*FEEDBACK_AUDIT_COLUMNS[:-1], "submitted_at"))
    write("reports", accepted_reports(t.report_requests, t.users))
    write("bidder_ratings", ratings_view(feedback, t.users, "bidder"))
    write("seller_ratings", ratings_view(feedback, t.users, "seller"))
    warehouse.touch(spark, f"{version}/{warehouse.COMPLETE}")
    counts = [(name, spark.read.parquet(f"{version}/{name}").count()) for name in DERIVED_TABLES]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def rebuild_marketplace_state_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rebuild_marketplace_state(spark, root, work_path(spark, "state", dataset_key(root)), as_of)


# ------------------------------------------------------------- reference SQL


def _count_sql() -> str:
    from gavel.operators.bidding import AUDIT_BIDS_SQL, SETTLE_AUCTIONS_SQL
    from gavel.operators.fulfilment import FULFIL_ORDERS_SQL, SHIPMENTS_SQL
    from gavel.operators.intake import ACCEPT_REPORTS_SQL
    from gavel.operators.reputation import ACCEPT_FEEDBACK_SQL, BIDDER_RATINGS_SQL, SELLER_RATINGS_SQL

    parts = {
        "bid_audit": AUDIT_BIDS_SQL,
        "items": SETTLE_AUCTIONS_SQL,
        "auction_orders": FULFIL_ORDERS_SQL,
        "shipping_details": SHIPMENTS_SQL,
        "feedback": f"SELECT * FROM ({ACCEPT_FEEDBACK_SQL}) WHERE status = 'ok'",
        "reports": f"SELECT * FROM ({ACCEPT_REPORTS_SQL}) WHERE status = 'ok'",
        "bidder_ratings": BIDDER_RATINGS_SQL,
        "seller_ratings": SELLER_RATINGS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS n_rows" for name, sql in parts.items()
    )


REBUILD_MARKETPLACE_STATE_SQL = _count_sql()
