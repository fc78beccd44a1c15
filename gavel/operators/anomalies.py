"""Bidder anomaly scores for manual review.

Each bidder with enough bids is described by a few behaviour measures; each
measure is turned into a robust z-score against all bidders (median and
median absolute deviation, estimated with ``percentile_approx``), and the
score adds up the deviations in the suspicious direction:

* ``refused_share``: share of bids refused for any reason;
* ``invalid_share``: share of invalid bids (unknown item, bad amount, own
  item, outside the bidding window);
* ``last_minute_share``: share of bids in the last minute before closing;
* ``inflated_share``: share of bids above ten times the starting price;
* ``gap_regularity``: low variation of the time between consecutive bids,
  typical of scripts (the coefficient of variation, reversed).

The previous bid of each bidder comes from the bucketed running maximum, so
a very active bidder spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_DAY
from gavel.operators.ordering import max_before, spread_by_bucket, with_time_bucket
from gavel.operators.state import MarketState
from gavel.session import cut_lineage
from gavel.settings import ACCEPTED_STATUSES, DEFAULT_AS_OF

INVALID = ("unknown_item", "unknown_bidder", "invalid_amount", "self_bid", "before_open", "after_close")
MEASURES = ["refused_share", "invalid_share", "last_minute_share", "inflated_share", "gap_regularity"]


def bidder_behaviour(audited_terms: DataFrame, prior_bids: int = 5) -> DataFrame:
    """Behaviour measures of every bidder, shrunk toward the average bidder as
    if each had placed ``prior_bids`` average bids more: a few bids prove little."""
    bids = audited_terms.select(
        "bid_id", "bidder_id", "bid_at", "amount", "status", "starting_price", "closed_at"
    )
    spread = spread_by_bucket(with_time_bucket(bids, "bid_at", MICROS_PER_DAY), "bidder_id")
    prev = max_before(spread, "bidder_id", ["bid_at", "bid_id"], F.col("bid_at"), "_prev_at")
    gap = (F.unix_micros("bid_at") - F.unix_micros("_prev_at")) / F.lit(1e6)
    to_close = F.unix_micros("closed_at") - F.unix_micros("bid_at")
    per = prev.groupBy("bidder_id").agg(
        F.count("*").alias("n_bids"),
        F.avg((~F.col("status").isin(*ACCEPTED_STATUSES)).cast("double")).alias("refused_share"),
        F.avg(F.col("status").isin(*INVALID).cast("double")).alias("invalid_share"),
        F.avg(F.coalesce((to_close > 0) & (to_close <= 60_000_000), F.lit(False)).cast("double")).alias(
            "last_minute_share"
        ),
        F.avg(F.coalesce(F.col("amount") > F.col("starting_price") * 10, F.lit(False)).cast("double")).alias(
            "inflated_share"
        ),
        F.avg(gap).alias("_gap_mean"),
        F.stddev_samp(gap).alias("_gap_sd"),
    )
    cv = F.when(F.col("_gap_mean") > 0, F.col("_gap_sd") / F.col("_gap_mean"))
    measured = cut_lineage(per.withColumn("gap_regularity", -cv).select("bidder_id", "n_bids", *MEASURES))
    means = measured.agg(*[F.avg(m).alias(m) for m in MEASURES]).first()

    def shrunk(measure: str) -> F.Column:
        mean = F.lit(float(means[measure] or 0.0))
        own = F.coalesce(F.col(measure), mean)
        return ((F.col("n_bids") * own + prior_bids * mean) / (F.col("n_bids") + prior_bids)).alias(measure)

    return measured.select("bidder_id", "n_bids", *map(shrunk, MEASURES))


def bid_anomaly_scores(audited_terms: DataFrame, prior_bids: int = 5) -> DataFrame:
    """Bidders by how far their behaviour lies from the typical bidder, most
    unusual first (a distributed sort; no single task sees all bidders)."""
    feats = bidder_behaviour(audited_terms, prior_bids)
    medians = feats.agg(*[F.percentile_approx(m, 0.5, 10_000).alias(m) for m in MEASURES]).first()
    with_dev = feats.select("*", *[F.abs(F.col(m) - F.lit(medians[m] or 0.0)).alias(f"_d_{m}") for m in MEASURES])
    mads = with_dev.agg(*[F.percentile_approx(f"_d_{m}", 0.5, 10_000).alias(m) for m in MEASURES]).first()
    z = []
    for m in MEASURES:
        scale = max(1.4826 * (mads[m] or 0.0), 1e-3)
        z.append(F.greatest(F.lit(0.0), (F.col(m) - F.lit(medians[m] or 0.0)) / F.lit(scale)))
    score = sum(z[1:], z[0])
    return feats.withColumn("anomaly_score", score).orderBy(F.desc("anomaly_score"), F.asc("bidder_id"))


def bid_anomaly_scores_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from gavel.operators.bidding import audit_bids

    t = MarketState(spark, root, as_of).tables
    return bid_anomaly_scores(audit_bids(t.bids, t.listings, t.users, as_of, keep_terms=True))
