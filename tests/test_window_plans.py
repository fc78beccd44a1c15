"""Windowed counts keep no more rows than they need."""

from __future__ import annotations

import datetime as dt

from gavel.operators import analytics


def test_trending_items_count_bidders_without_a_row_per_window(spark):
    """Made-up bids: one bidder comes back within the span, another doesn't."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 7, 0), (1, 7, 1), (1, 7, 60), (1, 8, 130)]
    audited = spark.createDataFrame(
        [(item, bidder, at + dt.timedelta(minutes=m), "lead") for item, bidder, m in rows],
        "item_id long, bidder_id long, bid_at timestamp, status string",
    )
    top = analytics.trending_items(audited, k=1, span_hours=2)
    assert "distinct" not in top._jdf.queryExecution().analyzed().toString()
    got = [(r.window_end, r.n_bidders, r.n_bids) for r in top.orderBy("window_end").collect()]
    ends = [top.sparkSession.sql(f"select timestamp'2026-01-01 0{h}:00:00'").first()[0] for h in range(1, 5)]
    assert got == list(zip(ends, [1, 1, 2, 1], [2, 3, 2, 1]))
