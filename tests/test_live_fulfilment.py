"""Which confirmations count for an order, however late they arrive."""

from __future__ import annotations

from gavel.streaming.fulfilment import CREATED, counted_confirmations
from gavel.operators.fulfilment import PAYMENT, SHIPPING


def test_the_earliest_confirmations_after_the_order_count(spark):
    rows = [
        (1, PAYMENT, 5, 10, None), (1, CREATED, 10, -1, None), (1, PAYMENT, 40, 11, None), (1, SHIPPING, 30, 12, "{}"),
        (1, SHIPPING, 50, 13, "{}"), (1, PAYMENT, 20, 14, None), (2, PAYMENT, 20, 15, None), (3, CREATED, 10, -1, None),
    ]
    events = spark.createDataFrame(rows, "order_id long, kind string, at long, event_id long, details string")
    got = counted_confirmations(events).select("order_id", "paid", "shipped.at", "shipped.event_id").collect()
    assert sorted(map(tuple, got)) == [(1, 20, 30, 12), (3, None, None, None)]
