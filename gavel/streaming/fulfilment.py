"""Live fulfilment: keep each order's confirmation, finalization and status
current as payment and shipping confirmations stream in.

Orders and confirmations arrive as streams and meet in an aggregate per order,
which keeps when the order was created and its confirmations: one that arrives
late but is dated earlier can still change which ones count. So a batch reads
nothing but its own rows and the states of the orders they name.

The orders that a batch names are stored under its id. An order's current state is
that of the latest batch that named it, and a retried batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gavel.operators.fulfilment import PAYMENT, SHIPPING
from gavel.sources.schemas import SHIP_TO
from gavel.streaming.batchlog import BatchLog

NONE = -1
CREATED = "order_created"
#: What a shipping confirmation carries besides its time; kept as JSON.
DETAILS = StructType().add("carrier", "string").add("tracking_no", "string").add("ship_to", SHIP_TO)

STORED = (
    StructType().add("order_id", "long").add("confirmed_at", "timestamp").add("finalized_at", "timestamp")
    .add("status", "string").add("shipping_event_id", "long")
)
STORED = StructType(STORED.fields + DETAILS.fields)


def fulfilment_events(orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """One stream of new orders (``order_id, created_at``) and confirmations."""
    created = orders.select(
        "order_id", F.lit(CREATED).alias("kind"), F.unix_micros("created_at").alias("at"),
        F.lit(NONE).cast("long").alias("event_id"), F.lit(None).cast("string").alias("details"),
    )
    details = F.when(F.col("kind") == SHIPPING, F.to_json(F.struct(*DETAILS.fieldNames())))
    confirmed = order_events.filter(F.col("kind").isin(PAYMENT, SHIPPING)).select(
        "order_id", "kind", F.unix_micros("event_at").alias("at"), "event_id", details.alias("details")
    )
    return created.unionByName(confirmed)


def counted_confirmations(events: DataFrame) -> DataFrame:
    """Per order that has arrived, the time of its creation and of the payment that
    counts, and the shipping confirmation that counts."""
    kind = F.col("kind")
    orders = events.filter("order_id is not null").groupBy("order_id").agg(
        F.max(F.when(kind == CREATED, F.col("at"))).alias("created"),
        F.collect_set(F.when(kind == PAYMENT, F.col("at"))).alias("payments"),
        F.collect_set(F.when(kind == SHIPPING, F.struct("at", "event_id", "details"))).alias("shipments"),
    )
    paid = F.array_min(F.filter("payments", lambda at: at >= F.col("created")))
    shipped = F.array_min(F.filter("shipments", lambda shipment: shipment["at"] >= F.col("paid")))
    return orders.filter("created is not null").withColumn("paid", paid).withColumn("shipped", shipped)


def stream_fulfilment(
    order_events: DataFrame, orders: DataFrame, store: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the fulfilment stream over the streams of confirmations and orders."""
    updates = counted_confirmations(fulfilment_events(orders, order_events))
    details = F.from_json("shipped.details", DETAILS)
    confirmed, finalized = F.timestamp_micros("paid"), F.timestamp_micros("shipped.at")
    states = updates.select(
        "order_id", confirmed.alias("confirmed_at"), finalized.alias("finalized_at"),
        F.when(finalized.isNotNull(), "finalized").when(confirmed.isNotNull(), "confirmed").otherwise("created").alias("status"),
        F.col("shipped.event_id").alias("shipping_event_id"), *(details[name].alias(name) for name in DETAILS.fieldNames()),
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        order_states(batch.sparkSession, store).write(batch_id, batch)

    writer = states.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def order_states(spark: SparkSession, store: str) -> BatchLog:
    return BatchLog(spark, f"{store}/order_states", STORED)


def current_order_states(spark: SparkSession, store: str) -> DataFrame:
    """Every order's current confirmation, finalization and status, with its shipping details."""
    columns = STORED.fieldNames()
    latest = F.max_by(F.struct(*columns), "batch_id").alias("latest")
    return order_states(spark, store).read().groupBy("order_id").agg(latest).select("latest.*")
