"""Expected sales per category and day, to plan support and shipping.

Two sources of coming sales are added up. An auction that is open already has a
known end; how likely it sells, then or earlier at its buy-now price, follows
from what became of auctions that were open at earlier times. Auctions not yet
listed are expected to sell at the category's recent pace, as far as auctions
are usually over within the days that remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_DAY, ts_lit
from gavel.operators.bidding import settle_auctions
from gavel.operators.state import MarketState
from gavel.session import cut_lineage
from gavel.settings import ACCEPTED_STATUSES, DEFAULT_AS_OF

#: What tells open auctions apart: whether someone leads, and whether they can be bought at once.
STATE = ["has_leader", "has_buy_now"]


def _days_since(column: str, start) -> F.Column:
    return (F.unix_micros(column) - start) / MICROS_PER_DAY


def _open_at(items: DataFrame, start) -> DataFrame:
    """The auctions open at ``start`` (microseconds) with their state at that time."""
    is_open = (F.unix_micros("listed_at") <= start) & (F.unix_micros(F.coalesce("ended_at", "closed_at")) > start)
    return items.filter(is_open).select(
        "*",
        F.coalesce(F.unix_micros("first_lead_at") <= start, F.lit(False)).alias("has_leader"),
        F.col("buy_now_price").isNotNull().alias("has_buy_now"),
    )


def sale_chances(items: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14, periods: int = 4) -> DataFrame:
    """Per state of an open auction: ``daily``, the chance that it is bought at once
    on a day, and ``at_close``, the chance that it sells if it reaches its end.
    Learned from the last ``periods`` spans of ``days``."""
    starts = F.array(*(F.unix_micros(ts_lit(as_of)) - F.lit(k * days * MICROS_PER_DAY) for k in range(1, periods + 1)))
    past = _open_at(items.withColumn("_start", F.explode(starts)), F.col("_start"))
    lasted = _days_since("ended_at", F.col("_start"))
    within = F.coalesce(lasted < days, F.lit(False))
    bought, closed = F.col("outcome") == "sold_buy_now", F.col("outcome").isin("sold_at_close", "unsold")
    return past.groupBy(*STATE).agg(
        (F.count_if(within & bought) / F.sum(F.when(within, lasted).otherwise(days))).alias("daily"),
        ((F.count_if(within & (F.col("outcome") == "sold_at_close")) + 1) / (F.count_if(within & closed) + 2)).alias("at_close"),
    )


def sales_forecast(items: DataFrame, categories: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14, recent_days: int = 56) -> DataFrame:
    """``category_id, day, predicted_sold`` for every category and each of the
    ``days`` from ``as_of`` on, a midnight. ``items`` are the settled auctions with
    ``first_lead_at``, the time of their first accepted bid."""
    start = F.unix_micros(ts_lit(as_of))
    left = F.floor(_days_since("closed_at", start))
    still = F.pow(1 - F.col("daily"), F.col("ahead"))
    chance = still * F.when(F.col("ahead") < left, F.col("daily")).otherwise(F.col("at_close"))
    listed = (
        _open_at(items, start)
        .join(F.broadcast(sale_chances(items, as_of, days)), STATE, "left")  # four rows at most
        .fillna({"daily": 0.0, "at_close": 0.5})
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.least(left, F.lit(days - 1)).cast("int"))))
        .groupBy("category_id", "ahead")
        .agg(F.sum(chance).alias("expected"))
    )
    # A sale on day n comes from a listing of the days before if it took n days or less.
    took = F.floor(F.unix_micros("ended_at") / MICROS_PER_DAY) - F.floor(F.unix_micros("listed_at") / MICROS_PER_DAY)
    sold = items.filter(F.col("outcome").startswith("sold") & (_days_since("ended_at", start) >= -recent_days))
    unlisted = (
        sold.withColumn("took", took.cast("int"))
        .filter(F.col("took") < days)
        .groupBy("category_id", "took")
        .agg((F.count("*") / recent_days).alias("expected"))
        .select("category_id", F.explode(F.sequence("took", F.lit(days - 1))).alias("ahead"), "expected")
    )
    expected = listed.unionByName(unlisted).groupBy("category_id", "ahead").agg(F.sum("expected").alias("expected"))
    calendar = categories.select("category_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    first_day = F.floor(start / MICROS_PER_DAY).cast("int")
    return calendar.join(expected, ["category_id", "ahead"], "left").select(
        "category_id", F.date_from_unix_date(first_day + F.col("ahead")).alias("day"), F.coalesce("expected", F.lit(0.0)).alias("predicted_sold")
    )


def sales_forecast_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    leads = s.audited.filter(F.col("status").isin(*ACCEPTED_STATUSES)).groupBy("item_id").agg(F.min("bid_at").alias("first_lead_at"))
    items = settle_auctions(s.tables.listings, s.audited, as_of).join(leads, "item_id", "left")
    return sales_forecast(cut_lineage(items), s.tables.categories, as_of)
