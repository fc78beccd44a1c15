"""Validated intake of listing requests and user reports.

Each request gets a status: the first failed check, or ``ok``. The ok rows
are what gets added to the catalog or the reports table; the others form a
reject table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.text import is_blank
from gavel.functions.time import ts_lit
from gavel.settings import DEFAULT_AS_OF
from gavel.sources.schemas import RAW_SCHEMAS
from gavel.sources.tables import load_tables

LISTING_COLUMNS = [f.name for f in RAW_SCHEMAS["listings"].fields]


def listing_statuses(
    requests: DataFrame, listings: DataFrame, users: DataFrame, categories: DataFrame
) -> DataFrame:
    """Status of every listing request, with all its columns.

    Statuses, first match wins: missing_field, unknown_seller,
    unknown_category, invalid_price, invalid_dates, duplicate (item id
    already listed, or an earlier passing request for the same item id), ok.
    """
    sellers = users.select(F.col("user_id").alias("seller_id"), F.lit(True).alias("_seller"))
    cats = categories.select("category_id", F.lit(True).alias("_category"))
    listed = listings.select("item_id", F.lit(True).alias("_listed"))
    j = (
        requests.join(sellers, "seller_id", "left")
        .join(cats, "category_id", "left")
        .join(listed, "item_id", "left")
    )
    sp, bn = F.col("starting_price"), F.col("buy_now_price")
    pre = (
        F.when(
            F.col("seller_id").isNull() | sp.isNull() | F.col("listed_at").isNull() | F.col("closed_at").isNull()
            | is_blank("title"),
            "missing_field",
        )
        .when(F.col("_seller").isNull(), "unknown_seller")
        .when(F.col("_category").isNull(), "unknown_category")
        .when((sp <= 0) | (bn.isNotNull() & (bn <= sp)), "invalid_price")
        .when(F.col("closed_at") <= F.col("listed_at"), "invalid_dates")
    )
    j = j.withColumn("_pre", pre)
    first = Window.partitionBy("item_id", "_pre").orderBy("submitted_at", "request_id")
    status = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_listed").isNotNull() | (F.row_number().over(first) > 1), "duplicate").otherwise("ok"),
    )
    return j.withColumn("status", status).drop("_seller", "_category", "_listed", "_pre")


def accept_listings(
    requests: DataFrame, listings: DataFrame, users: DataFrame, categories: DataFrame
) -> DataFrame:
    return listing_statuses(requests, listings, users, categories).select(
        "request_id", "item_id", "seller_id", "status"
    )


def new_listings(statuses: DataFrame) -> DataFrame:
    """Catalog rows for the accepted listing requests, titles kept as sent."""
    return statuses.filter(F.col("status") == "ok").select(
        *[F.col(c) if c != "item_condition" else F.lit(None).cast("string").alias(c) for c in LISTING_COLUMNS]
    )


def report_statuses(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Status of every report: missing_field, unknown_reporter, unknown_target or ok."""
    reporters = users.select(F.col("user_id").alias("reporter_id"), F.lit(True).alias("_reporter"))
    targets = users.select(F.col("user_id").alias("reported_user_id"), F.lit(True).alias("_target"))
    j = requests.join(reporters, "reporter_id", "left").join(targets, "reported_user_id", "left")
    status = (
        F.when(F.col("reported_user_id").isNull() | is_blank("description"), "missing_field")
        .when(F.col("_reporter").isNull(), "unknown_reporter")
        .when(F.col("_target").isNull(), "unknown_target")
        .otherwise("ok")
    )
    return j.withColumn("status", status).drop("_reporter", "_target")


def accept_reports(requests: DataFrame, users: DataFrame) -> DataFrame:
    return report_statuses(requests, users).select("request_id", "reporter_id", "reported_user_id", "status")


def accepted_reports(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The reports table: accepted reports with all their columns."""
    return report_statuses(requests, users).filter(F.col("status") == "ok").drop("status")


def reported_users(reports: DataFrame, min_reporters: int = 3) -> DataFrame:
    """Per reported user: reports, distinct reporters, span, main reason, flag."""
    totals = reports.groupBy("reported_user_id").agg(
        F.count("*").alias("n_reports"),
        F.countDistinct("reporter_id").alias("n_reporters"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    )
    reasons = (
        reports.filter(F.col("reason").isNotNull())
        .groupBy("reported_user_id", "reason")
        .agg(F.count("*").alias("_n"))
        .groupBy("reported_user_id")
        .agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("reason"))).alias("_top"))
    )
    return totals.join(reasons, "reported_user_id", "left").select(
        "reported_user_id",
        "n_reports",
        "n_reporters",
        "first_at",
        "last_at",
        F.col("_top.reason").alias("top_reason"),
        (F.col("n_reporters") >= min_reporters).alias("flagged"),
    )


def reports_received(reports: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user: accepted reports naming them by ``as_of`` and distinct reporters."""
    return (
        reports.filter(F.col("submitted_at") <= ts_lit(as_of))
        .groupBy(F.col("reported_user_id").alias("user_id"))
        .agg(F.count("*").alias("n_reports_received"), F.countDistinct("reporter_id").alias("n_reporters"))
    )


# ---------------------------------------------------------------- entry points


def accept_listings_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return accept_listings(t.listing_requests, t.listings, t.users, t.categories)


def accept_reports_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return accept_reports(t.report_requests, t.users)


def reported_users_job(spark: SparkSession, root: str, min_reporters: int = 3) -> DataFrame:
    t = load_tables(spark, root)
    return reported_users(accepted_reports(t.report_requests, t.users), min_reporters)


# ------------------------------------------------------------- reference SQL

ACCEPT_LISTINGS_SQL = r"""
WITH j AS (
  SELECT r.*,
    CASE WHEN r.seller_id IS NULL OR r.starting_price IS NULL OR r.listed_at IS NULL OR r.closed_at IS NULL
              OR r.title IS NULL OR regexp_matches(r.title, '^\s*$') THEN 'missing_field'
         WHEN r.seller_id NOT IN (SELECT user_id FROM users) THEN 'unknown_seller'
         WHEN r.category_id NOT IN (SELECT category_id FROM categories) THEN 'unknown_category'
         WHEN r.starting_price <= 0 OR (r.buy_now_price IS NOT NULL AND r.buy_now_price <= r.starting_price)
           THEN 'invalid_price'
         WHEN r.closed_at <= r.listed_at THEN 'invalid_dates' END AS pre,
    r.item_id IN (SELECT item_id FROM listings) AS listed
  FROM listing_requests r
), n AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, pre ORDER BY submitted_at, request_id) AS rn FROM j
)
SELECT request_id, item_id, seller_id,
       coalesce(pre, CASE WHEN listed OR rn > 1 THEN 'duplicate' ELSE 'ok' END) AS status
FROM n
"""

REPORT_STATUS_SQL = r"""
SELECT r.*,
  CASE WHEN r.reported_user_id IS NULL OR r.description IS NULL OR regexp_matches(r.description, '^\s*$')
         THEN 'missing_field'
       WHEN r.reporter_id NOT IN (SELECT user_id FROM users) THEN 'unknown_reporter'
       WHEN r.reported_user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_target'
       ELSE 'ok' END AS status
FROM report_requests r
"""

ACCEPT_REPORTS_SQL = f"SELECT request_id, reporter_id, reported_user_id, status FROM ({REPORT_STATUS_SQL})"

REPORTED_USERS_SQL = f"""
WITH r AS (SELECT * FROM ({REPORT_STATUS_SQL}) WHERE status = 'ok'),
rc AS (
  SELECT reported_user_id, reason, row_number() OVER (PARTITION BY reported_user_id ORDER BY count(*) DESC, reason)
         AS rn
  FROM r WHERE reason IS NOT NULL GROUP BY reported_user_id, reason
)
SELECT r.reported_user_id, count(*) AS n_reports, count(DISTINCT r.reporter_id) AS n_reporters,
       min(r.submitted_at) AS first_at, max(r.submitted_at) AS last_at,
       (SELECT reason FROM rc WHERE rc.reported_user_id = r.reported_user_id AND rn = 1) AS top_reason,
       count(DISTINCT r.reporter_id) >= 3 AS flagged
FROM r GROUP BY r.reported_user_id
"""
