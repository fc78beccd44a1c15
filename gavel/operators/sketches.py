"""Approximate counts and quantiles: cheap to refresh over the whole bid log.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``),
which stay small for small groups and merge across partitions and days, so
a trailing window is a union of daily sketches rather than a rescan.
Quantiles use Spark's Greenwald-Khanna ``percentile_approx``. Heavy
hitters are found with per-partition Misra-Gries summaries, merged, and the
surviving candidates are then counted exactly; only the candidate list, whose
size is bounded by the summary size, is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gavel.functions.time import ts_lit, utc_date
from gavel.operators.state import MarketState
from gavel.session import cut_lineage
from gavel.settings import DEFAULT_AS_OF, SOLD_OUTCOMES
from gavel.sources.tables import load_tables

# log2 of the number of HLL buckets: relative standard error is about 1.04 / sqrt(2^lg_k).
ITEM_LG_K = 14
DAILY_LG_K = 16


def approx_distinct_bidders_per_item(bids: DataFrame, as_of=DEFAULT_AS_OF, lg_k: int = ITEM_LG_K) -> DataFrame:
    """Per item: exact number of distinct bids and an HLL estimate of distinct bidders."""
    visible = bids.filter(F.col("bid_at") <= ts_lit(as_of)).select("item_id", "bid_id", "bidder_id")
    # Repeated deliveries go first: a distinct count beside a sketch would
    # make Spark build a sketch per bid.
    return visible.distinct().groupBy("item_id").agg(
        F.count("*").alias("n_bids"),
        F.hll_sketch_estimate(F.hll_sketch_agg("bidder_id", lg_k)).alias("n_bidders_est"),
    )


def approx_daily_active_bidders(bids: DataFrame, as_of=DEFAULT_AS_OF, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Estimated distinct bidders per UTC day and over the seven days ending that day.

    One sketch per day; each day's sketch is merged into the seven windows it
    belongs to, so the log is scanned once.
    """
    daily = (
        bids.filter(F.col("bid_at") <= ts_lit(as_of))
        .groupBy(utc_date("bid_at").alias("day"))
        .agg(F.hll_sketch_agg("bidder_id", lg_k).alias("_sketch"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), 6))).alias("window_day"), "_sketch"
    )
    weekly = spread.groupBy("window_day").agg(F.hll_union_agg("_sketch").alias("_week"))
    return daily.join(weekly, daily.day == weekly.window_day, "inner").select(
        "day",
        F.hll_sketch_estimate("_sketch").alias("n_bidders_est"),
        F.hll_sketch_estimate("_week").alias("n_bidders_7d_est"),
    )


def approx_price_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of sold prices per category.

    ``accuracy`` bounds the rank error of each estimate by n / accuracy.
    """
    sold = items.filter(F.col("outcome").isin(*SOLD_OUTCOMES))
    q = F.percentile_approx(F.col("final_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return sold.groupBy("category_id").agg(F.count("*").alias("n_sold"), q.alias("_q")).select(
        "category_id",
        "n_sold",
        F.col("_q")[0].alias("p50_est"),
        F.col("_q")[1].alias("p90_est"),
        F.col("_q")[2].alias("p99_est"),
    )


_SUMMARY = StructType([StructField("bidder_id", LongType()), StructField("n", LongType())])


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        lowered = 0
        for batch in batches:
            c = batch["bidder_id"].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 2 * capacity:
                counts, cut = _shrink(counts, capacity)
                lowered += cut
        if counts is not None and len(counts):
            counts, cut = _shrink(counts, capacity)
            lowered += cut
            yield pd.DataFrame({"bidder_id": counts.index.astype("int64"), "n": counts.values.astype("int64")})
        # The total amount every counter may have been lowered by, keyed by null.
        yield pd.DataFrame({"bidder_id": pd.array([None], dtype="Int64"), "n": [int(lowered)]})

    return summarise


def _shrink(counts: pd.Series, capacity: int) -> tuple[pd.Series, int]:
    """Keep the ``capacity`` largest counters, lowered by the next largest count
    (the Misra-Gries reduction: every count stays a lower bound, short of the
    true count by at most the total lowering)."""
    if len(counts) <= capacity:
        return counts, 0
    ordered = counts.sort_values(ascending=False)
    cut = int(ordered.iloc[capacity])
    kept = ordered.iloc[:capacity] - cut
    return kept[kept > 0], cut


def heavy_hitter_bidders(
    bids: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20, capacity: int = 2_000
) -> DataFrame:
    """Top-k bidders by number of distinct bids placed by ``as_of``.

    Per-partition Misra-Gries summaries give every bidder a lower bound of
    its submitted rows, short by at most the summed lowering ``err``. The k
    largest are counted exactly, without repeated deliveries, and only bidders
    whose upper bound (lower bound + err) reaches the least of these counts can
    be in the top k; those candidates are counted exactly too. When
    ``err`` itself reaches that bound, a bidder missing from every summary
    could still qualify, and all bidders are counted exactly instead, so the
    result never depends on the summary size.
    """
    visible = bids.filter(F.col("bid_at") <= ts_lit(as_of)).select("bid_id", "bidder_id")
    local = visible.select("bidder_id").mapInPandas(_misra_gries(capacity), _SUMMARY)
    merged = local.groupBy("bidder_id").agg(F.sum("n").alias("n"))
    merged = cut_lineage(merged)
    err = merged.filter(F.col("bidder_id").isNull()).agg(F.sum("n")).first()[0] or 0
    bounds = merged.filter(F.col("bidder_id").isNotNull())
    leading = visible.join(bounds.orderBy(F.desc("n")).limit(k), "bidder_id", "left_semi")
    leaders, least = leading.groupBy("bidder_id").agg(F.countDistinct("bid_id").alias("n")).agg(F.count("*"), F.min("n")).first()
    kth = least if leaders == k else 0
    if err >= kth:
        counted = visible
    else:
        candidates = bounds.filter(F.col("n") + F.lit(err) >= F.lit(kth)).select("bidder_id")
        counted = visible.join(candidates, "bidder_id", "left_semi")
    exact = counted.groupBy("bidder_id").agg(F.countDistinct("bid_id").alias("n_bids_est"))
    ranked = exact.orderBy(F.desc("n_bids_est"), F.asc("bidder_id")).limit(k)
    return ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_bids_est"), F.asc("bidder_id"))).cast("int")
    ).select("rank", "bidder_id", "n_bids_est")


# ---------------------------------------------------------------- entry points


def approx_distinct_bidders_per_item_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_distinct_bidders_per_item(load_tables(spark, root).bids, as_of)


def approx_daily_active_bidders_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_daily_active_bidders(load_tables(spark, root).bids, as_of)


def approx_price_quantiles_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_price_quantiles(MarketState(spark, root, as_of).items)


def heavy_hitter_bidders_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return heavy_hitter_bidders(load_tables(spark, root).bids, as_of, k)
