"""Fulfilment: orders of sold auctions followed through payment and shipping.

An order is created for every sold auction (order_id = item_id) when the
auction ends. The earliest payment confirmation at or after creation
confirms it; the earliest shipping confirmation at or after that finalizes
it. Confirmations are read as an append-only log, so repeats, late arrivals
and out-of-order events are resolved by event time, not by arrival.

All per-order work happens after one shuffle of the confirmation log on
order_id: the join with the orders, a window over each order's events and
the aggregate share that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_DAY, days_between, hours_between, ts_lit, utc_month
from gavel.operators.bidding import AS_OF_SQL, SETTLE_AUCTIONS_SQL
from gavel.operators.state import MarketState
from gavel.settings import DEFAULT_AS_OF, SOLD_OUTCOMES

PAYMENT = "payment_confirmed"
SHIPPING = "shipping_confirmed"
ORDER_COLUMNS = [
    "order_id", "item_id", "buyer_id", "seller_id", "final_price", "created_at", "confirmed_at", "finalized_at",
    "status",
]


def create_orders(items: DataFrame) -> DataFrame:
    """One order per sold auction, created when the auction ended."""
    return items.filter(F.col("outcome").isin(*SOLD_OUTCOMES)).select(
        F.col("item_id").alias("order_id"),
        "item_id",
        F.col("leader_id").alias("buyer_id"),
        "seller_id",
        "final_price",
        F.col("ended_at").alias("created_at"),
    )


def order_progress(items: DataFrame, order_events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders of the sold items with the confirmations that count for them."""
    return track_orders(create_orders(items), order_events, as_of)


def track_orders(orders: DataFrame, order_events: DataFrame, as_of=None) -> DataFrame:
    """Orders with the confirmations that count for them, as of a time.

    Adds confirmed_at and finalized_at, and the counted events as structs:
    ``payment_event`` (event_at, event_id) and ``shipping_event`` (event_at,
    event_id, carrier, tracking_no, ship_to). Ties in event_at go to the
    smaller event_id. With ``as_of`` None every event counts.
    """
    events = order_events if as_of is None else order_events.filter(F.col("event_at") <= ts_lit(as_of))
    events = events.select("event_id", "order_id", "kind", "event_at", "carrier", "tracking_no", "ship_to")
    valid = events.join(orders.select("order_id", "created_at"), "order_id", "inner").filter(
        F.col("event_at") >= F.col("created_at")
    )
    per_order = Window.partitionBy("order_id")
    is_pay = F.col("kind") == PAYMENT
    with_conf = valid.withColumn("_confirmed_at", F.min(F.when(is_pay, F.col("event_at"))).over(per_order))
    counted = with_conf.groupBy("order_id").agg(
        F.min(F.when(is_pay, F.struct("event_at", "event_id"))).alias("payment_event"),
        F.min(
            F.when(
                (F.col("kind") == SHIPPING) & (F.col("event_at") >= F.col("_confirmed_at")),
                F.struct("event_at", "event_id", "carrier", "tracking_no", "ship_to"),
            )
        ).alias("shipping_event"),
    )
    joined = orders.join(counted, "order_id", "left")
    return joined.select(
        *orders.columns,
        F.col("payment_event.event_at").alias("confirmed_at"),
        F.col("shipping_event.event_at").alias("finalized_at"),
        "payment_event",
        "shipping_event",
    ).withColumn(
        "status",
        F.when(F.col("finalized_at").isNotNull(), "finalized")
        .when(F.col("confirmed_at").isNotNull(), "confirmed")
        .otherwise("created"),
    )


def fulfil_orders(progress: DataFrame) -> DataFrame:
    """Orders with their confirmation, finalization and status."""
    return progress.select(*ORDER_COLUMNS)


def shipments(progress: DataFrame) -> DataFrame:
    """Shipping details of every confirmed order; null shipping fields while not shipped."""
    return progress.filter(F.col("confirmed_at").isNotNull()).select(
        "order_id",
        "confirmed_at",
        F.col("finalized_at").alias("shipped_at"),
        F.col("shipping_event.event_id").alias("shipping_event_id"),
        F.col("shipping_event.carrier").alias("carrier"),
        F.col("shipping_event.tracking_no").alias("tracking_no"),
        F.col("shipping_event.ship_to").alias("ship_to"),
    )


def user_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order once for its buyer and once for its seller, for known users.

    ``users`` may be any DataFrame of ``user_id`` keys to look up; filter on
    ``role`` for a user's orders as buyer (the usual lookup) or as seller.
    """
    sides = F.explode(
        F.array(
            F.struct(F.col("buyer_id").alias("user_id"), F.lit("buyer").alias("role")),
            F.struct(F.col("seller_id").alias("user_id"), F.lit("seller").alias("role")),
        )
    )
    return (
        orders.select(sides.alias("_side"), "order_id", "item_id", "final_price", "created_at", "status")
        .select("_side.user_id", "_side.role", "order_id", "item_id", "final_price", "created_at", "status")
        .join(users.select("user_id"), "user_id", "left_semi")
    )


def fulfilment_durations(orders: DataFrame) -> DataFrame:
    """Hours from creation to payment, payment to shipping, and in total."""
    return orders.select(
        "order_id",
        "status",
        hours_between("created_at", "confirmed_at").alias("hours_to_payment"),
        hours_between("confirmed_at", "finalized_at").alias("hours_to_shipping"),
        hours_between("created_at", "finalized_at").alias("hours_total"),
    )


def seller_response_times(orders: DataFrame) -> DataFrame:
    """Per seller and month of sale, the hours from sale to confirmed shipping.
    The median is one of these times: at least half the orders took no longer."""
    shipped = orders.filter(F.col("status") == "finalized").select(
        "seller_id", utc_month("created_at").alias("month"), hours_between("created_at", "finalized_at").alias("hours")
    )
    return shipped.groupBy("seller_id", "month").agg(
        F.count("*").alias("n_shipped"),
        F.avg("hours").alias("avg_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"),
        F.max("hours").alias("max_hours"),
    )


def overdue_orders(orders: DataFrame, as_of=DEFAULT_AS_OF, pay_days: int = 7, ship_days: int = 10) -> DataFrame:
    """Orders waiting longer than allowed for payment or for shipping."""
    as_of_ts = ts_lit(as_of)
    now = F.unix_micros(as_of_ts)
    awaiting_pay = (F.col("status") == "created") & (F.unix_micros("created_at") <= now - pay_days * MICROS_PER_DAY)
    awaiting_ship = (F.col("status") == "confirmed") & (
        F.unix_micros("confirmed_at") <= now - ship_days * MICROS_PER_DAY
    )
    out = orders.filter(awaiting_pay | awaiting_ship).select(
        "order_id",
        "buyer_id",
        "seller_id",
        F.when(F.col("status") == "created", "awaiting_payment").otherwise("awaiting_shipping").alias("reason"),
        F.when(F.col("status") == "created", F.col("created_at")).otherwise(F.col("confirmed_at")).alias("since"),
    )
    return out.withColumn("days_waiting", days_between("since", as_of_ts))


def confirmation_anomalies(progress: DataFrame, order_events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Confirmations that count toward no order's progress, with the reason."""
    orders = progress.select(
        "order_id",
        "created_at",
        "confirmed_at",
        F.col("payment_event.event_id").alias("_pay_id"),
        F.col("shipping_event.event_id").alias("_ship_id"),
        F.lit(True).alias("_is_order"),
    )
    events = order_events.filter(F.col("event_at") <= ts_lit(as_of)).select("event_id", "order_id", "kind", "event_at")
    j = events.join(orders, "order_id", "left")
    is_ship = F.col("kind") == SHIPPING
    counted = F.when(is_ship, F.col("_ship_id")).otherwise(F.col("_pay_id"))
    reason = (
        F.when(F.col("_is_order").isNull(), "unknown_order")
        .when(F.col("event_at") < F.col("created_at"), "before_order")
        .when(
            is_ship & (F.col("confirmed_at").isNull() | (F.col("confirmed_at") > F.col("event_at"))),
            "shipping_without_payment",
        )
        .when(counted.isNull() | (counted != F.col("event_id")), "repeated")
    )
    return j.select("event_id", "order_id", "kind", "event_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def fulfilment_funnel_monthly(orders: DataFrame) -> DataFrame:
    """Orders per month of creation: created, confirmed, finalized and their value."""
    fin = F.col("status") == "finalized"
    return (
        orders.groupBy(utc_month("created_at").alias("month"))
        .agg(
            F.count("*").alias("n_orders"),
            F.count("confirmed_at").alias("n_confirmed"),
            F.count("finalized_at").alias("n_finalized"),
            F.sum("final_price").alias("gmv"),
            F.sum(F.when(fin, F.col("final_price"))).alias("gmv_finalized"),
        )
        .select(
            "month",
            "n_orders",
            "n_confirmed",
            "n_finalized",
            F.col("gmv").cast("decimal(28,2)").alias("gmv"),
            F.coalesce(F.col("gmv_finalized"), F.lit(0)).cast("decimal(28,2)").alias("gmv_finalized"),
        )
    )


# ---------------------------------------------------------------- entry points


def fulfil_orders_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders of sold auctions with their progress, as of a time."""
    return MarketState(spark, root, as_of).orders


def shipments_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return shipments(MarketState(spark, root, as_of).progress)


def user_orders_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return user_orders(s.orders, s.tables.users)


def fulfilment_durations_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fulfilment_durations(MarketState(spark, root, as_of).orders)


def seller_response_times_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return seller_response_times(MarketState(spark, root, as_of).orders)


def overdue_orders_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, pay_days: int = 7, ship_days: int = 10):
    return overdue_orders(MarketState(spark, root, as_of).orders, as_of, pay_days, ship_days)


def confirmation_anomalies_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return confirmation_anomalies(s.progress, s.tables.order_events, as_of)


def fulfilment_funnel_monthly_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fulfilment_funnel_monthly(MarketState(spark, root, as_of).orders)


# ------------------------------------------------------------- reference SQL

FULFIL_ORDERS_SQL = f"""
WITH items AS ({SETTLE_AUCTIONS_SQL}), o AS (
  SELECT item_id AS order_id, item_id, leader_id AS buyer_id, seller_id, final_price, ended_at AS created_at
  FROM items WHERE outcome IN ('sold_buy_now', 'sold_at_close')
), ev AS (SELECT * FROM order_events WHERE event_at <= {AS_OF_SQL}),
c AS (
  SELECT o.*, (SELECT min(e.event_at) FROM ev e WHERE e.order_id = o.order_id AND e.kind = 'payment_confirmed'
                 AND e.event_at >= o.created_at) AS confirmed_at
  FROM o
), f AS (
  SELECT c.*, (SELECT min(e.event_at) FROM ev e WHERE e.order_id = c.order_id AND e.kind = 'shipping_confirmed'
                 AND e.event_at >= c.confirmed_at) AS finalized_at
  FROM c
)
SELECT *, CASE WHEN finalized_at IS NOT NULL THEN 'finalized' WHEN confirmed_at IS NOT NULL THEN 'confirmed'
               ELSE 'created' END AS status
FROM f
"""

ORDERS_CTE = f"orders_ AS ({FULFIL_ORDERS_SQL})"

SHIPMENTS_SQL = f"""
WITH {ORDERS_CTE}, s AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.order_id ORDER BY e.event_at, e.event_id) AS rn
  FROM order_events e JOIN orders_ o ON o.order_id = e.order_id
  WHERE e.kind = 'shipping_confirmed' AND e.event_at = o.finalized_at
)
SELECT o.order_id, o.confirmed_at, o.finalized_at AS shipped_at, s.event_id AS shipping_event_id, s.carrier,
       s.tracking_no, s.ship_to
FROM orders_ o LEFT JOIN s ON s.order_id = o.order_id AND s.rn = 1
WHERE o.confirmed_at IS NOT NULL
"""

USER_ORDERS_SQL = f"""
WITH {ORDERS_CTE}, sides AS (
  SELECT buyer_id AS user_id, 'buyer' AS role, * FROM orders_
  UNION ALL SELECT seller_id AS user_id, 'seller' AS role, * FROM orders_
)
SELECT user_id, role, order_id, item_id, final_price, created_at, status FROM sides
WHERE user_id IN (SELECT user_id FROM users)
"""

FULFILMENT_DURATIONS_SQL = f"""
WITH {ORDERS_CTE}
SELECT order_id, status,
       (epoch_us(confirmed_at) - epoch_us(created_at)) / 3.6e9 AS hours_to_payment,
       (epoch_us(finalized_at) - epoch_us(confirmed_at)) / 3.6e9 AS hours_to_shipping,
       (epoch_us(finalized_at) - epoch_us(created_at)) / 3.6e9 AS hours_total
FROM orders_
"""

OVERDUE_ORDERS_SQL = f"""
WITH {ORDERS_CTE}, x AS (
  SELECT order_id, buyer_id, seller_id,
         CASE WHEN status = 'created' THEN 'awaiting_payment' ELSE 'awaiting_shipping' END AS reason,
         CASE WHEN status = 'created' THEN created_at ELSE confirmed_at END AS since
  FROM orders_
  WHERE (status = 'created' AND created_at <= {AS_OF_SQL} - INTERVAL 7 DAY)
     OR (status = 'confirmed' AND confirmed_at <= {AS_OF_SQL} - INTERVAL 10 DAY)
)
SELECT *, CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(since)) / 86400e6) AS INT) AS days_waiting FROM x
"""

CONFIRMATION_ANOMALIES_SQL = f"""
WITH {ORDERS_CTE}, ev AS (SELECT * FROM order_events WHERE event_at <= {AS_OF_SQL}),
cand AS (
  SELECT e.event_id, e.order_id, e.kind, e.event_at FROM ev e JOIN orders_ o ON o.order_id = e.order_id
  WHERE e.event_at >= o.created_at
    AND (e.kind = 'payment_confirmed' OR (o.confirmed_at IS NOT NULL AND e.event_at >= o.confirmed_at))
), counted AS (
  SELECT event_id FROM (
    SELECT event_id, row_number() OVER (PARTITION BY order_id, kind ORDER BY event_at, event_id) AS rn FROM cand
  ) WHERE rn = 1
), r AS (
  SELECT e.event_id, e.order_id, e.kind, e.event_at,
         CASE WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN e.event_at < o.created_at THEN 'before_order'
              WHEN e.kind = 'shipping_confirmed' AND (o.confirmed_at IS NULL OR o.confirmed_at > e.event_at)
                THEN 'shipping_without_payment'
              WHEN e.event_id NOT IN (SELECT event_id FROM counted) THEN 'repeated' END AS reason
  FROM ev e LEFT JOIN orders_ o ON o.order_id = e.order_id
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

FULFILMENT_FUNNEL_MONTHLY_SQL = f"""
WITH {ORDERS_CTE}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n_orders,
       count(confirmed_at) AS n_confirmed, count(finalized_at) AS n_finalized,
       CAST(sum(final_price) AS DECIMAL(28,2)) AS gmv,
       CAST(coalesce(sum(CASE WHEN status = 'finalized' THEN final_price END), 0) AS DECIMAL(28,2)) AS gmv_finalized
FROM orders_ GROUP BY 1
"""
