"""Declared schemas of the eleven raw auction tables.

Ids are bigint unless noted, money is decimal(18,2) and times are UTC
timestamps with microsecond precision.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


SHIP_TO = _schema(
    ("recipient", StringType(), True),
    ("street", StringType(), True),
    ("city", StringType(), True),
    ("postal_code", StringType(), True),
    ("country", StringType(), True),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "users": _schema(
        ("user_id", LongType(), False),
        ("username", StringType(), False),
        ("email", StringType(), True),
        ("password_hash", StringType(), False),
        ("created_at", TimestampType(), False),
        ("country", StringType(), True),
    ),
    "categories": _schema(
        ("category_id", IntegerType(), False),
        ("category_name", StringType(), False),
    ),
    "listings": _schema(
        ("item_id", LongType(), False),
        ("seller_id", LongType(), False),
        ("category_id", IntegerType(), False),
        ("title", StringType(), False),
        ("description", StringType(), True),
        ("item_condition", StringType(), True),
        ("starting_price", MONEY, False),
        ("buy_now_price", MONEY, True),
        ("listed_at", TimestampType(), False),
        ("closed_at", TimestampType(), False),
    ),
    "bids": _schema(
        ("bid_id", LongType(), False),
        ("item_id", LongType(), False),
        ("bidder_id", LongType(), False),
        ("amount", MONEY, True),
        ("bid_at", TimestampType(), False),
        ("received_at", TimestampType(), False),
        ("channel", StringType(), True),
    ),
    "wishlist": _schema(
        ("user_id", LongType(), False),
        ("item_id", LongType(), False),
        ("added_at", TimestampType(), False),
    ),
    "order_events": _schema(
        ("event_id", LongType(), False),
        ("order_id", LongType(), False),
        ("kind", StringType(), False),
        ("event_at", TimestampType(), False),
        ("received_at", TimestampType(), False),
        ("carrier", StringType(), True),
        ("tracking_no", StringType(), True),
        ("ship_to", SHIP_TO, True),
    ),
    "feedback_requests": _schema(
        ("request_id", LongType(), False),
        ("order_id", LongType(), False),
        ("author_id", LongType(), False),
        ("rating", IntegerType(), True),
        ("comment", StringType(), True),
        ("submitted_at", TimestampType(), False),
    ),
    "report_requests": _schema(
        ("request_id", LongType(), False),
        ("reporter_id", LongType(), False),
        ("reported_user_id", LongType(), True),
        ("item_id", LongType(), True),
        ("reason", StringType(), True),
        ("description", StringType(), True),
        ("submitted_at", TimestampType(), False),
    ),
    "signup_requests": _schema(
        ("request_id", LongType(), False),
        ("username", StringType(), True),
        ("password", StringType(), True),
        ("email", StringType(), True),
        ("submitted_at", TimestampType(), False),
    ),
    "login_attempts": _schema(
        ("attempt_id", LongType(), False),
        ("username", StringType(), True),
        ("password", StringType(), True),
        ("attempted_at", TimestampType(), False),
    ),
    "listing_requests": _schema(
        ("request_id", LongType(), False),
        ("item_id", LongType(), False),
        ("seller_id", LongType(), True),
        ("category_id", IntegerType(), False),
        ("title", StringType(), True),
        ("description", StringType(), True),
        ("starting_price", MONEY, True),
        ("buy_now_price", MONEY, True),
        ("listed_at", TimestampType(), False),
        ("closed_at", TimestampType(), False),
        ("submitted_at", TimestampType(), False),
    ),
    "withdrawal_requests": _schema(
        ("request_id", LongType(), False),
        ("bid_id", LongType(), False),
        ("bidder_id", LongType(), False),
        ("reason", StringType(), True),
        ("submitted_at", TimestampType(), False),
    ),
}

#: The tables that ingestion and snapshots cover. Withdrawal requests are kept by
#: the job that decides on them.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in RAW_SCHEMAS if name != "withdrawal_requests")
