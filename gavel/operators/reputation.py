"""Reputation: validated feedback on completed orders and the ratings built on it.

Feedback is accepted only on finalized orders, from the buyer about the
seller or from the seller about the buyer, with a rating from 1 to 5, once
per order and author (the earliest request wins). Rated users are looked up
in bulk: every operator answers for all users at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_DAY, days_between, ts_lit
from gavel.operators.bidding import AS_OF_SQL
from gavel.operators.fulfilment import FULFIL_ORDERS_SQL
from gavel.operators.state import MarketState
from gavel.settings import DEFAULT_AS_OF

FEEDBACK_AUDIT_COLUMNS = ["request_id", "order_id", "author_id", "target_id", "target_role", "rating", "status"]


def accept_feedback(requests: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status of every feedback request submitted by ``as_of``.

    Statuses, first match wins: unknown_order, order_not_completed,
    not_a_party, invalid_rating, duplicate (all but the earliest passing
    request per order and author), ok.
    """
    reqs = requests.filter(F.col("submitted_at") <= ts_lit(as_of)).select(
        "request_id", "order_id", "author_id", "rating", "submitted_at"
    )
    o = orders.select("order_id", "buyer_id", "seller_id", "finalized_at", F.lit(True).alias("_is_order"))
    j = reqs.join(o, "order_id", "left")
    is_buyer = F.col("author_id") == F.col("buyer_id")
    is_seller = F.col("author_id") == F.col("seller_id")
    pre = (
        F.when(F.col("_is_order").isNull(), "unknown_order")
        .when(F.col("finalized_at").isNull() | (F.col("finalized_at") > F.col("submitted_at")), "order_not_completed")
        .when(~(is_buyer | is_seller), "not_a_party")
        .when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), "invalid_rating")
    )
    j = j.withColumn("_pre", pre)
    first = Window.partitionBy("order_id", "author_id", "_pre").orderBy("submitted_at", "request_id")
    j = j.withColumn("_n", F.row_number().over(first))
    status = F.coalesce(F.col("_pre"), F.when(F.col("_n") > 1, "duplicate").otherwise("ok"))
    known_party = F.col("_is_order").isNotNull() & (is_buyer | is_seller)
    return j.select(
        "request_id",
        "order_id",
        "author_id",
        F.when(known_party, F.when(is_buyer, F.col("seller_id")).otherwise(F.col("buyer_id"))).alias("target_id"),
        F.when(known_party, F.when(is_buyer, "seller").otherwise("bidder")).alias("target_role"),
        "rating",
        status.alias("status"),
        "submitted_at",
    )


def rating_totals(feedback: DataFrame, role: str) -> DataFrame:
    """Per rated user in a role: number of accepted ratings and their mean."""
    return (
        feedback.filter(F.col("target_role") == role)
        .groupBy(F.col("target_id").alias("user_id"))
        .agg(F.count("*").alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    )


def ratings_view(feedback: DataFrame, users: DataFrame, role: str) -> DataFrame:
    """Users with at least one accepted rating in the role, with name, count and mean."""
    return rating_totals(feedback, role).join(users.select("user_id", "username"), "user_id", "inner").select(
        "user_id", "username", "n_ratings", "avg_rating"
    )


def rating_lookup(feedback: DataFrame, users: DataFrame, role: str) -> DataFrame:
    """Every user with their rating in the role; unrated users get 0 and null.

    ``users`` may be any DataFrame of ``user_id`` keys to look up.
    """
    return (
        users.select("user_id")
        .join(rating_totals(feedback, role), "user_id", "left")
        .select(
            "user_id",
            F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
            "avg_rating",
        )
    )


def rating_histograms(feedback: DataFrame) -> DataFrame:
    """Counts of ones to fives per rated user and role, with total and mean."""
    counts = [F.count(F.when(F.col("rating") == v, 1)).alias(f"n{v}") for v in range(1, 6)]
    return feedback.groupBy("target_id", "target_role").agg(
        *counts, F.count("*").alias("n_total"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    ).select("target_id", "target_role", "n1", "n2", "n3", "n4", "n5", "n_total", "avg_rating")


def mutual_feedback(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders rated by both parties, with both ratings and times."""
    by_order = feedback.groupBy("order_id").agg(
        F.max(F.when(F.col("target_role") == "seller", F.struct("rating", "submitted_at"))).alias("_b"),
        F.max(F.when(F.col("target_role") == "bidder", F.struct("rating", "submitted_at"))).alias("_s"),
    )
    both = by_order.filter(F.col("_b").isNotNull() & F.col("_s").isNotNull())
    return both.join(orders.select("order_id", "buyer_id", "seller_id"), "order_id", "inner").select(
        "order_id",
        "buyer_id",
        "seller_id",
        F.col("_b.rating").alias("buyer_rating"),
        F.col("_s.rating").alias("seller_rating"),
        F.least("_b.submitted_at", "_s.submitted_at").alias("first_at"),
        F.greatest("_b.submitted_at", "_s.submitted_at").alias("second_at"),
    )


def feedback_reminders(feedback: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF, wait_days: int = 3) -> DataFrame:
    """Parties of orders finalized at least ``wait_days`` ago who have not rated."""
    as_of_ts = ts_lit(as_of)
    done = orders.filter(
        (F.col("status") == "finalized")
        & (F.unix_micros("finalized_at") <= F.unix_micros(as_of_ts) - wait_days * MICROS_PER_DAY)
    )
    parties = done.select(
        "order_id",
        "finalized_at",
        F.explode(
            F.array(
                F.struct(F.col("buyer_id").alias("user_id"), F.lit("buyer").alias("role")),
                F.struct(F.col("seller_id").alias("user_id"), F.lit("seller").alias("role")),
            )
        ).alias("_p"),
    ).select("order_id", "_p.user_id", "_p.role", "finalized_at")
    rated = feedback.select("order_id", F.col("author_id").alias("user_id"))
    return parties.join(rated, ["order_id", "user_id"], "left_anti").select(
        "order_id", "user_id", "role", "finalized_at", days_between("finalized_at", as_of_ts).alias("days_since")
    )


# ---------------------------------------------------------------- entry points


def accept_feedback_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feedback requests with their status; the ok rows are the feedback table."""
    return MarketState(spark, root, as_of).feedback_audit.select(*FEEDBACK_AUDIT_COLUMNS)


def bidder_ratings_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return ratings_view(s.feedback, s.tables.users, "bidder")


def seller_ratings_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return ratings_view(s.feedback, s.tables.users, "seller")


def seller_rating_lookup_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return rating_lookup(s.feedback, s.tables.users, "seller")


def bidder_rating_lookup_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return rating_lookup(s.feedback, s.tables.users, "bidder")


def rating_histograms_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rating_histograms(MarketState(spark, root, as_of).feedback)


def mutual_feedback_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return mutual_feedback(s.feedback, s.orders)


def feedback_reminders_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, wait_days: int = 3) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return feedback_reminders(s.feedback, s.orders, as_of, wait_days)


# ------------------------------------------------------------- reference SQL

ACCEPT_FEEDBACK_SQL = f"""
WITH o AS ({FULFIL_ORDERS_SQL}), j AS (
  SELECT r.request_id, r.order_id, r.author_id, r.rating, r.submitted_at, o.order_id IS NOT NULL AS is_order,
         o.buyer_id, o.seller_id,
         CASE WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN o.finalized_at IS NULL OR o.finalized_at > r.submitted_at THEN 'order_not_completed'
              WHEN r.author_id <> o.buyer_id AND r.author_id <> o.seller_id THEN 'not_a_party'
              WHEN r.rating IS NULL OR r.rating < 1 OR r.rating > 5 THEN 'invalid_rating' END AS pre
  FROM feedback_requests r LEFT JOIN o ON o.order_id = r.order_id
  WHERE r.submitted_at <= {AS_OF_SQL}
), n AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, author_id, pre ORDER BY submitted_at, request_id) AS rn FROM j
)
SELECT request_id, order_id, author_id,
       CASE WHEN author_id = buyer_id THEN seller_id WHEN author_id = seller_id THEN buyer_id END AS target_id,
       CASE WHEN author_id = buyer_id THEN 'seller' WHEN author_id = seller_id THEN 'bidder' END AS target_role,
       rating,
       coalesce(pre, CASE WHEN rn > 1 THEN 'duplicate' ELSE 'ok' END) AS status
FROM n
"""

FEEDBACK_CTE = f"fb AS (SELECT * FROM ({ACCEPT_FEEDBACK_SQL}) WHERE status = 'ok')"


def _ratings_sql(role: str) -> str:
    return f"""
WITH {FEEDBACK_CTE}
SELECT u.user_id, u.username, count(*) AS n_ratings, avg(CAST(fb.rating AS DOUBLE)) AS avg_rating
FROM fb JOIN users u ON u.user_id = fb.target_id WHERE fb.target_role = '{role}'
GROUP BY u.user_id, u.username
"""


def _lookup_sql(role: str) -> str:
    return f"""
WITH {FEEDBACK_CTE}, t AS (
  SELECT target_id, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS a FROM fb WHERE target_role = '{role}'
  GROUP BY target_id
)
SELECT u.user_id, coalesce(t.n, 0) AS n_ratings, t.a AS avg_rating FROM users u LEFT JOIN t ON t.target_id = u.user_id
"""


BIDDER_RATINGS_SQL = _ratings_sql("bidder")
SELLER_RATINGS_SQL = _ratings_sql("seller")
BIDDER_RATING_LOOKUP_SQL = _lookup_sql("bidder")
SELLER_RATING_LOOKUP_SQL = _lookup_sql("seller")

RATING_HISTOGRAMS_SQL = f"""
WITH {FEEDBACK_CTE}
SELECT target_id, target_role,
       count(*) FILTER (WHERE rating = 1) AS n1, count(*) FILTER (WHERE rating = 2) AS n2,
       count(*) FILTER (WHERE rating = 3) AS n3, count(*) FILTER (WHERE rating = 4) AS n4,
       count(*) FILTER (WHERE rating = 5) AS n5, count(*) AS n_total, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM fb GROUP BY target_id, target_role
"""

MUTUAL_FEEDBACK_SQL = f"""
WITH {FEEDBACK_CTE}, o AS ({FULFIL_ORDERS_SQL}),
raw AS (SELECT r.request_id, r.submitted_at FROM feedback_requests r),
f AS (SELECT fb.*, raw.submitted_at FROM fb JOIN raw ON raw.request_id = fb.request_id)
SELECT o.order_id, o.buyer_id, o.seller_id, b.rating AS buyer_rating, s.rating AS seller_rating,
       least(b.submitted_at, s.submitted_at) AS first_at, greatest(b.submitted_at, s.submitted_at) AS second_at
FROM o JOIN f b ON b.order_id = o.order_id AND b.target_role = 'seller'
       JOIN f s ON s.order_id = o.order_id AND s.target_role = 'bidder'
"""

FEEDBACK_REMINDERS_SQL = f"""
WITH {FEEDBACK_CTE}, o AS ({FULFIL_ORDERS_SQL}), p AS (
  SELECT order_id, buyer_id AS user_id, 'buyer' AS role, finalized_at FROM o
  WHERE status = 'finalized' AND finalized_at <= {AS_OF_SQL} - INTERVAL 3 DAY
  UNION ALL
  SELECT order_id, seller_id, 'seller', finalized_at FROM o
  WHERE status = 'finalized' AND finalized_at <= {AS_OF_SQL} - INTERVAL 3 DAY
)
SELECT p.order_id, p.user_id, p.role, p.finalized_at,
       CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(p.finalized_at)) / 86400e6) AS INT) AS days_since
FROM p WHERE NOT EXISTS (SELECT 1 FROM fb WHERE fb.order_id = p.order_id AND fb.author_id = p.user_id)
"""
