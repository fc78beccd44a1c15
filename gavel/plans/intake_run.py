"""The intake run: take in all requests up to a time, table by table.

Every request is checked against the users and listings as given, so its
status doesn't depend on what the run adds, nor on how far an earlier run
came. Accepted rows are appended where their table lacks them, rejected ones
are kept with their reason, and a run that broke off is completed by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import ts_lit
from gavel.operators import accounts, intake
from gavel.operators.accounts import SIGNUP_STATUS_SQL
from gavel.operators.intake import ACCEPT_LISTINGS_SQL, ACCEPT_REPORTS_SQL
from gavel.operators.reputation import ACCEPT_FEEDBACK_SQL
from gavel.operators.state import MarketState
from gavel.session import cut_lineage, dataset_key, work_path
from gavel.settings import DEFAULT_AS_OF, sql_ts
from gavel.sources.tables import load_tables
from gavel.sources.warehouse import append_new_rows, read_appended

OK, REJECTED = "status = 'ok'", "status <> 'ok'"


def apply_request_batches(spark: SparkSession, root: str, store: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add what the requests submitted by ``as_of`` ask for to the tables under
    ``store``, which hold additions only, and the rejected requests to
    ``<store>/rejected_<table>``.

    One row per table: ``n_before``, its rows without these requests,
    ``n_added``, ``n_rejected`` and ``n_after``. Passwords are stored as
    digests, and rejected sign-ups without any.
    """
    t = load_tables(spark, root)

    def due(name: str) -> DataFrame:
        return t[name].filter(F.col("submitted_at") <= ts_lit(as_of))

    signups = cut_lineage(accounts.signup_statuses(due("signup_requests"), t.users))
    listings = cut_lineage(intake.listing_statuses(due("listing_requests"), t.listings.select("item_id"), t.users, t.categories))
    reports = cut_lineage(intake.report_statuses(due("report_requests"), t.users))
    feedback = cut_lineage(MarketState(spark, root, as_of).feedback_audit)
    created = accounts.new_accounts(signups)
    n_users = t.users.count()
    # Per table: rows given, rows to add, their key, and all requests with their status.
    plan = {
        "users": (n_users, created, "user_id", signups),
        "listings": (t.listings.count(), intake.new_listings(listings), "item_id", listings),
        "reports": (0, reports.filter(OK).drop("status"), "request_id", reports),
        "feedback": (0, feedback.filter(OK).drop("status"), ["order_id", "author_id"], feedback),
        "registration_info": (n_users, accounts.registration_info(created), "user_id", None),
    }
    outcome = []
    for name, (given, rows, key, requests) in plan.items():
        n_rejected = 0
        if requests is not None:
            rejected = requests.filter(REJECTED)
            append_new_rows(spark, rejected, f"{store}/rejected_{name}", "request_id")
            n_rejected = rejected.count()
        append_new_rows(spark, rows, f"{store}/{name}", key)
        n_added = rows.count()
        n_after = given + read_appended(spark, f"{store}/{name}").count()
        outcome.append((name, n_after - n_added, n_added, n_rejected, n_after))
    return spark.createDataFrame(outcome, "table_name string, n_before long, n_added long, n_rejected long, n_after long")


def apply_request_batches_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return apply_request_batches(spark, root, work_path(spark, "intake", dataset_key(root)), as_of)


# ------------------------------------------------------------- reference SQL


def _due(sql: str, table: str) -> str:
    return sql.replace(f"FROM {table} r", f"FROM (SELECT * FROM {table} WHERE submitted_at <= {sql_ts(DEFAULT_AS_OF)}) r")


APPLY_REQUEST_BATCHES_SQL = f"""
WITH s AS (
  SELECT 'users' AS table_name, status, 1 AS n FROM ({_due(SIGNUP_STATUS_SQL, "signup_requests")})
  UNION ALL SELECT 'listings', status, 1 FROM ({_due(ACCEPT_LISTINGS_SQL, "listing_requests")})
  UNION ALL SELECT 'reports', status, 1 FROM ({_due(ACCEPT_REPORTS_SQL, "report_requests")})
  UNION ALL SELECT 'feedback', status, 1 FROM ({ACCEPT_FEEDBACK_SQL})
  UNION ALL SELECT 'registration_info', status, 1 FROM ({_due(SIGNUP_STATUS_SQL, "signup_requests")}) WHERE status = 'ok'
), g AS (
  SELECT unnest(['users', 'registration_info', 'listings', 'reports', 'feedback']) AS table_name,
         unnest([u, u, l, 0, 0]) AS n_before
  FROM (SELECT (SELECT count(*) FROM users) AS u, (SELECT count(*) FROM listings) AS l)
)
SELECT g.table_name, any_value(n_before) AS n_before, count(*) FILTER (status = 'ok') AS n_added,
       count(*) FILTER (status <> 'ok') AS n_rejected, any_value(n_before) + count(*) FILTER (status = 'ok') AS n_after
FROM g LEFT JOIN s USING (table_name) GROUP BY g.table_name
"""
