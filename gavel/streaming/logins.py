"""Live brute-force alerts: bursts of failed logins against one username."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.crypto import password_digest


def stream_login_alerts(
    attempts: DataFrame, users: DataFrame, gap_seconds: int = 600, min_failed: int = 5, delay: str = "0 seconds"
) -> DataFrame:
    """One alert per burst of at least ``min_failed`` failed logins for a typed
    username, each within ``gap_seconds`` of the previous one.

    Attempts are checked against the stored digests with a stream-static
    join. A burst is a session window (failures exactly ``gap_seconds``
    apart belong together); it is emitted once the watermark passes
    its last failure plus the gap, exactly once.
    """
    watched = attempts.withWatermark("attempted_at", delay)
    stored = users.select("username", "password_hash")
    checked = watched.join(stored, "username", "left").withColumn(
        "_valid", F.coalesce(F.col("password_hash") == password_digest("username", "password"), F.lit(False))
    )
    failed = checked.filter(~F.col("_valid") & F.col("username").isNotNull())
    session = F.session_window("attempted_at", f"{gap_seconds} seconds")
    bursts = failed.groupBy("username", session.alias("s")).agg(
        F.min("attempted_at").alias("burst_start"),
        F.max("attempted_at").alias("burst_end"),
        F.count("*").alias("n_failed"),
    )
    return bursts.filter(F.col("n_failed") >= min_failed).select("username", "burst_start", "burst_end", "n_failed")
