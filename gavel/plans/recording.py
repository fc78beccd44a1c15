"""Jobs that record their results: accounts, listings, feedback, reports, orders.

The raw tables are never changed. Each job keeps what it adds in tables of its
own under ``store``, and two rules make it safe to run again after a crash or
over the same input:

* Rows are appended only where the table doesn't hold their key yet, and what a
  run adds to a table counts as a whole or not at all. So a rerun writes what is
  missing and nothing else, wherever the run before it broke off.
* Sign-ups and listings take a name or an id that later requests may want too.
  Such a decision is logged before anything is built on it, and the log decides
  for good: a repeated request gets its first answer, and a later one finds the
  name taken.

Tables that show the state at one time are published as a new version instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import accounts, bidding, fulfilment, intake, reputation
from gavel.operators.accounts import DEFAULT_ID_OFFSET
from gavel.operators.state import MarketState
from gavel.session import cut_lineage, dataset_key, work_path
from gavel.settings import DEFAULT_AS_OF
from gavel.sources.tables import load_tables
from gavel.sources.warehouse import append_new_rows, append_rows, publish_table, publish_tables, read_appended

OK, REJECTED = "status = 'ok'", "status <> 'ok'"


def decide_once(
    spark: SparkSession, requests: DataFrame, log: str, decide: Callable[[DataFrame, DataFrame | None], DataFrame]
) -> DataFrame:
    """The logged decisions on ``requests``, after deciding those not in the log.

    ``decide`` gets the open requests and the decisions so far (None at first),
    and returns a row with ``request_id`` and ``status`` per request.
    """
    decided = read_appended(spark, log)
    if decided is not None:
        known = decided.select(F.col("request_id").alias("_id")).distinct()
        fresh = requests.join(known, F.col("request_id").eqNullSafe(F.col("_id")), "left_anti")
    else:
        fresh = requests
    # The log is read and appended to in one step, so the new rows are fixed first.
    rows = cut_lineage(decide(fresh, decided))
    if decided is None or not rows.isEmpty():
        append_rows(spark, log, rows)
    asked = requests.select(F.col("request_id").alias("_id")).distinct()
    return read_appended(spark, log).join(asked, F.col("request_id").eqNullSafe(F.col("_id")), "left_semi")


def register_users(spark: SparkSession, root: str, store: str, id_offset: int = DEFAULT_ID_OFFSET) -> DataFrame:
    """Create accounts for the valid sign-up requests.

    Adds the accounts to ``<store>/users`` and their registration records to
    ``<store>/registrations``. Passwords are stored as digests only. Returns
    the outcome of every request.
    """
    t = load_tables(spark, root)

    def decide(requests: DataFrame, decided: DataFrame | None) -> DataFrame:
        names = t.users.select("username")
        if decided is not None:
            names = names.union(decided.where(OK).select("username"))
        return accounts.signup_statuses(requests, names, id_offset)

    statuses = decide_once(spark, t.signup_requests, f"{store}/signup_decisions", decide)
    created = accounts.new_accounts(statuses)
    append_new_rows(spark, created, f"{store}/users", "user_id")
    append_new_rows(spark, accounts.registration_info(created), f"{store}/registrations", "user_id")
    return statuses.select("request_id", "username", "status", "user_id", "message")


def record_registrations(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Record in ``<store>/registrations`` when each account registered. A
    record stays when its account is gone. Returns the records of the accounts
    there are."""
    records = accounts.registration_info(load_tables(spark, root).users)
    append_new_rows(spark, records, f"{store}/registrations", "user_id")
    return records


def accept_listings(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Add valid listing requests to ``<store>/listings`` and the others, with
    their status, to ``<store>/rejected_listings``. Returns every status."""
    t = load_tables(spark, root)

    def decide(requests: DataFrame, decided: DataFrame | None) -> DataFrame:
        listed = t.listings.select("item_id")
        if decided is not None:
            listed = listed.union(decided.where(OK).select("item_id"))
        return intake.listing_statuses(requests, listed.distinct(), t.users, t.categories)

    statuses = decide_once(spark, t.listing_requests, f"{store}/listing_decisions", decide)
    append_new_rows(spark, intake.new_listings(statuses), f"{store}/listings", "item_id")
    append_new_rows(spark, statuses.where(REJECTED), f"{store}/rejected_listings", "request_id")
    return statuses.select("request_id", "item_id", "seller_id", "status")


def accept_feedback(spark: SparkSession, root: str, store: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add valid ratings to ``<store>/feedback``, one per order and author, and
    the others with their status to ``<store>/rejected_feedback``."""
    audit = cut_lineage(MarketState(spark, root, as_of).feedback_audit)
    append_new_rows(spark, audit.where(OK), f"{store}/feedback", ["order_id", "author_id"])
    append_new_rows(spark, audit.where(REJECTED), f"{store}/rejected_feedback", "request_id")
    return audit.select(reputation.FEEDBACK_AUDIT_COLUMNS)


def accept_reports(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Add valid user reports to ``<store>/reports`` and the others, with their
    status, to ``<store>/rejected_reports``."""
    t = load_tables(spark, root)
    statuses = cut_lineage(intake.report_statuses(t.report_requests, t.users))
    append_new_rows(spark, statuses.where(OK).drop("status"), f"{store}/reports", "request_id")
    append_new_rows(spark, statuses.where(REJECTED), f"{store}/rejected_reports", "request_id")
    return statuses.select("request_id", "reporter_id", "reported_user_id", "status")


def _as_of_path(store: str, name: str, as_of) -> str:
    return f"{store}/{name}/{str(as_of).replace(' ', 'T').replace(':', '')}"


def settle_auctions(spark: SparkSession, root: str, store: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the audit of all bids at ``as_of`` (``bid_audit``) and, built on
    it, the state of every auction (``items``). Returns the latter."""
    t = load_tables(spark, root)
    audit = publish_table(
        spark, _as_of_path(store, "bid_audit", as_of), bidding.audit_bids(t.bids, t.listings, t.users, as_of)
    )
    items = bidding.settle_auctions(t.listings, spark.read.parquet(f"{audit}/data"), as_of)
    version = publish_table(spark, _as_of_path(store, "items", as_of), items)
    return spark.read.parquet(f"{version}/data")


def fulfil_orders(spark: SparkSession, root: str, store: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the orders at ``as_of`` (``orders``) and the shipping details of
    the confirmed ones (``shipments``), and return the former."""
    progress = cut_lineage(MarketState(spark, root, as_of).progress)
    tables = [("orders", fulfilment.fulfil_orders(progress)), ("shipments", fulfilment.shipments(progress))]
    version = publish_tables(spark, _as_of_path(store, "fulfilment", as_of), tables)
    return spark.read.parquet(f"{version}/orders")


# ---------------------------------------------------------------- entry points
# Each keeps its tables in the working folder, apart for every data folder.


def _store(spark: SparkSession, root: str) -> str:
    return work_path(spark, "records", dataset_key(root))


def register_users_job(spark: SparkSession, root: str) -> DataFrame:
    return register_users(spark, root, _store(spark, root))


def registration_info_job(spark: SparkSession, root: str) -> DataFrame:
    return record_registrations(spark, root, _store(spark, root))


def accept_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return accept_listings(spark, root, _store(spark, root))


def accept_feedback_job(spark: SparkSession, root: str) -> DataFrame:
    return accept_feedback(spark, root, _store(spark, root))


def accept_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return accept_reports(spark, root, _store(spark, root))


def settle_auctions_job(spark: SparkSession, root: str) -> DataFrame:
    return settle_auctions(spark, root, _store(spark, root))


def fulfil_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return fulfil_orders(spark, root, _store(spark, root))
