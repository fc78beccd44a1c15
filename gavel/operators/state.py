"""The derived marketplace state as of one time, built lazily from the raw tables.

Jobs ask for what they need (audited bids, item states, orders, accepted
feedback and so on) and each piece is planned once per state object, so a
job reading several of them shares one plan for their common inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gavel.settings import DEFAULT_AS_OF
from gavel.sources.tables import load_tables


class MarketState:
    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.tables = load_tables(spark, root)

    @cached_property
    def audited(self) -> DataFrame:
        from gavel.operators.bidding import audit_bids

        t = self.tables
        return audit_bids(t.bids, t.listings, t.users, self.as_of)

    @cached_property
    def items(self) -> DataFrame:
        """settle_auctions rows, with the listing title carried along."""
        from gavel.operators.bidding import settle_auctions

        return settle_auctions(self.tables.listings, self.audited, self.as_of, carry=("title",))

    @cached_property
    def progress(self) -> DataFrame:
        from gavel.operators.fulfilment import order_progress

        return order_progress(self.items, self.tables.order_events, self.as_of)

    @cached_property
    def orders(self) -> DataFrame:
        from gavel.operators.fulfilment import fulfil_orders

        return fulfil_orders(self.progress)

    @cached_property
    def feedback_audit(self) -> DataFrame:
        from gavel.operators.reputation import accept_feedback

        return accept_feedback(self.tables.feedback_requests, self.orders, self.as_of)

    @cached_property
    def feedback(self) -> DataFrame:
        """Accepted feedback: the ok rows of the feedback audit."""
        return self.feedback_audit.filter("status = 'ok'")
