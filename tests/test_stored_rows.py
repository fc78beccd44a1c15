"""Reports that read the same bids several times work them out once."""

from __future__ import annotations

from gavel.operators import analytics, disputes
from tests.conftest import sf_dir


def sources(df) -> set[str]:
    return {name for name in ("bids", "listings", "late-bids", "session-bids") for file in df.inputFiles() if f"/{name}.parquet" in file or f"/{name}/" in file}


def test_late_bid_corrections_settle_stored_bids(spark):
    assert sources(disputes.late_bid_corrections_job(spark, sf_dir())) == {"late-bids"}


def test_sessions_read_stored_bids(spark):
    assert sources(analytics.bidding_sessions_job(spark, sf_dir())) == {"session-bids"}
