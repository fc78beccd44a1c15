"""Marketplace reports over audited bids, item states, orders and feedback.

Time buckets (hours, days, months) are UTC. Counts are exact; every report
is a grouped aggregate that Spark computes partially before the shuffle.
Per-bidder sessions reuse the bucketed running maximum of ``ordering`` so
that a very active bidder does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    days_between,
    ts_lit,
    utc_date,
    utc_hour,
    utc_month,
)
from gavel.operators.bidding import AS_OF_SQL, AUDIT_BIDS_SQL, SETTLE_AUCTIONS_SQL
from gavel.operators.catalog import eligible_bids
from gavel.operators.fulfilment import FULFIL_ORDERS_SQL
from gavel.operators.intake import REPORT_STATUS_SQL, accepted_reports, reports_received
from gavel.operators.ordering import session_starts
from gavel.operators.reputation import FEEDBACK_CTE, rating_totals
from gavel.operators.state import MarketState
from gavel.session import stored
from gavel.settings import ACCEPTED_STATUSES, DEFAULT_AS_OF, SOLD_OUTCOMES, to_utc

def _accepted() -> F.Column:
    return F.col("status").isin(*ACCEPTED_STATUSES)


def _sold() -> F.Column:
    return F.col("outcome").isin(*SOLD_OUTCOMES)


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


def hourly_bid_volume(audited: DataFrame) -> DataFrame:
    """Per UTC hour: distinct bids, bidders, items, accepted bids and their amount."""
    return audited.groupBy(utc_hour("bid_at").alias("hour_start")).agg(
        F.count("*").alias("n_bids"),
        F.countDistinct("bidder_id").alias("n_bidders"),
        F.countDistinct("item_id").alias("n_items"),
        F.count(F.when(_accepted(), 1)).alias("n_accepted"),
        _money_sum(F.when(_accepted(), F.col("amount"))).alias("amount_accepted"),
    )


def daily_marketplace_kpis(listings: DataFrame, audited: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF):
    """Per UTC day: new listings, bids, accepted bids, active bidders, ended and
    sold auctions and sales value, for days where any of them is non-zero."""
    new = (
        listings.filter(F.col("listed_at") <= ts_lit(as_of))
        .groupBy(utc_date("listed_at").alias("day"))
        .agg(F.count("*").alias("n_new_listings"))
    )
    bids = audited.groupBy(utc_date("bid_at").alias("day")).agg(
        F.count("*").alias("n_bids"),
        F.count(F.when(_accepted(), 1)).alias("n_accepted_bids"),
        F.countDistinct("bidder_id").alias("n_active_bidders"),
    )
    ended = (
        items.filter(F.col("ended_at").isNotNull())
        .groupBy(utc_date("ended_at").alias("day"))
        .agg(
            F.count("*").alias("n_ended"),
            F.count(F.when(_sold(), 1)).alias("n_sold"),
            F.sum(F.when(_sold(), F.col("final_price"))).alias("gmv"),
        )
    )
    j = new.join(bids, "day", "full").join(ended, "day", "full")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "day",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("n_new_listings", "n_bids", "n_accepted_bids", "n_active_bidders", "n_ended", "n_sold")],
        F.coalesce(F.col("gmv"), F.lit(0)).cast("decimal(28,2)").alias("gmv"),
    )


def bidder_activity(audited: DataFrame, items: DataFrame) -> DataFrame:
    """Per bidder: bids placed, accepted and refused, items bid on, auctions won, spend."""
    bids = audited.groupBy("bidder_id").agg(
        F.count("*").alias("n_bids"),
        F.count(F.when(_accepted(), 1)).alias("n_accepted"),
        F.count(F.when(~_accepted(), 1)).alias("n_refused"),
        F.countDistinct("item_id").alias("n_items"),
    )
    won = (
        items.filter(_sold())
        .groupBy(F.col("leader_id").alias("bidder_id"))
        .agg(F.count("*").alias("n_won"), F.sum("final_price").alias("spend"))
    )
    return bids.join(won, "bidder_id", "left").select(
        "bidder_id",
        "n_bids",
        "n_accepted",
        "n_refused",
        "n_items",
        F.coalesce(F.col("n_won"), F.lit(0)).cast("bigint").alias("n_won"),
        F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
    )


def bidding_sessions(audited: DataFrame, gap_seconds: int = 1800, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Each bidder's bids grouped into sessions split by quiet gaps over ``gap_seconds``.

    A bid opens a session when the bidder's previous bid (in (bid_at, bid_id)
    order) is more than the gap before it; its session start is the latest
    opening time at or before it. Both are running maxima, computed per
    bidder and time bucket so that a heavy bidder spreads over many tasks.
    They read the bids several times, so these are stored first.
    """
    bids = stored(audited.select("bid_id", "bidder_id", "item_id", "bid_at", _accepted().alias("_accepted")), "session-bids")
    sessions = session_starts(bids, "bidder_id", "bid_at", "bid_id", gap_seconds * 1_000_000, "session_start", bucket_micros)
    return sessions.groupBy("bidder_id", "session_start").agg(
        F.max("bid_at").alias("session_end"),
        F.count("*").alias("n_bids"),
        F.countDistinct("item_id").alias("n_items"),
        F.count(F.when(F.col("_accepted"), 1)).alias("n_accepted"),
    )


def _day_index(c) -> F.Column:
    """Index of the first UTC midnight at or after a timestamp (days since epoch)."""
    return F.ceil(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("bigint")


def open_auctions_daily(
    items: DataFrame, audited: DataFrame, as_of=DEFAULT_AS_OF, first_midnight="2026-01-02"
) -> DataFrame:
    """For every UTC midnight D up to ``as_of``: auctions open at D, those with a
    leader at D, and auctions that ended during the day before D, each as D saw it.

    A bid's status depends only on earlier bids, so the state at D is the
    final audit restricted to times up to D. An auction is open at D when
    listed_at <= D < min(closed_at, buy-now time), and has a leader from its
    first accepted bid on. Each auction therefore adds +1 at one midnight and
    -1 at a later one; a running sum over the days gives the counts.
    """
    acc = audited.filter(_accepted()).groupBy("item_id").agg(
        F.min("bid_at").alias("_first_acc"),
        F.min(F.when(F.col("status") == "buy_now", F.col("bid_at"))).alias("_buy_now_at"),
    )
    it = items.select("item_id", "listed_at", "closed_at").join(acc, "item_id", "left")
    end_open = F.least("closed_at", "_buy_now_at")
    it = it.withColumn("_end_open", end_open).withColumn(
        "_lead_from", F.greatest("listed_at", "_first_acc")
    ).withColumn("_ended", F.coalesce("_buy_now_at", "closed_at"))
    opens = it.select(_day_index("listed_at").alias("d"), F.lit(1).alias("open"), F.lit(0).alias("lead"))
    closes = it.select(_day_index("_end_open").alias("d"), F.lit(-1).alias("open"), F.lit(0).alias("lead"))
    with_lead = it.filter(F.col("_first_acc").isNotNull() & (F.col("_lead_from") < F.col("_end_open")))
    lead_on = with_lead.select(_day_index("_lead_from").alias("d"), F.lit(0).alias("open"), F.lit(1).alias("lead"))
    lead_off = with_lead.select(_day_index("_end_open").alias("d"), F.lit(0).alias("open"), F.lit(-1).alias("lead"))
    deltas = (
        opens.unionByName(closes).unionByName(lead_on).unionByName(lead_off)
        .groupBy("d")
        .agg(F.sum("open").alias("d_open"), F.sum("lead").alias("d_lead"))
    )
    ended = it.groupBy(
        (F.floor(F.unix_micros("_ended") / F.lit(MICROS_PER_DAY)).cast("bigint") + 1).alias("d")
    ).agg(F.count("*").alias("n_ended"))
    start = int(to_utc(first_midnight).timestamp() // 86400)
    last = int(to_utc(as_of).timestamp() // 86400)
    spark = items.sparkSession
    calendar = spark.range(start, last + 1).select(F.col("id").alias("d"), F.lit(True).alias("_cal"))
    days = deltas.join(calendar, "d", "full").join(ended, "d", "left")
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    out = days.select(
        "d",
        "_cal",
        F.sum(F.coalesce("d_open", F.lit(0))).over(running).alias("n_open"),
        F.sum(F.coalesce("d_lead", F.lit(0))).over(running).alias("n_open_with_leader"),
        F.coalesce(F.col("n_ended"), F.lit(0)).alias("n_ended"),
    )
    return out.filter(F.col("_cal")).select(
        F.date_from_unix_date((F.col("d") - 1).cast("int")).alias("day"),
        F.col("n_open").cast("bigint"),
        F.col("n_open_with_leader").cast("bigint"),
        F.col("n_ended").cast("bigint"),
    )


def price_percentiles_by_category(items: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of final prices of sold items per category.

    Prices are first counted per (category, price), a partial aggregate, so
    the ordered pass runs over distinct prices only, never over one task
    holding a whole category.
    """
    sold = items.filter(_sold()).select("category_id", "final_price")
    counts = sold.groupBy("category_id", "final_price").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("category_id").orderBy("final_price")
    cum = counts.select(
        "category_id",
        "final_price",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("category_id")).alias("_total"),
    )
    picks = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col("final_price"))).alias(f"p{p}")
        for p in percents
    ]
    return cum.groupBy("category_id").agg(
        F.max("_total").alias("n_sold"),
        F.min("final_price").alias("min_price"),
        *picks,
        F.max("final_price").alias("max_price"),
    ).select("category_id", "n_sold", "min_price", *[f"p{p}" for p in percents], "max_price")


def category_monthly_sales(items: DataFrame) -> DataFrame:
    """Sales per category and UTC month of the auction's end."""
    return (
        items.filter(_sold())
        .groupBy("category_id", utc_month("ended_at").alias("month"))
        .agg(
            F.count("*").alias("n_sold"),
            F.count(F.when(F.col("outcome") == "sold_buy_now", 1)).alias("n_buy_now"),
            F.sum("final_price").cast("decimal(28,2)").alias("gmv"),
            F.max("final_price").alias("max_final_price"),
        )
        .select(
            "category_id", "month", "n_sold", "n_buy_now", "gmv",
            (F.col("gmv").cast("double") / F.col("n_sold")).alias("avg_final_price"),
            "max_final_price",
        )
    )


def seller_performance(items: DataFrame, feedback: DataFrame, users: DataFrame) -> DataFrame:
    """Per seller: listings, open, sold and unsold auctions, sales value,
    sell-through rate and seller rating."""
    per_seller = items.groupBy("seller_id").agg(
        F.count("*").alias("n_listings"),
        F.count(F.when(F.col("outcome") == "open", 1)).alias("n_open"),
        F.count(F.when(_sold(), 1)).alias("n_sold"),
        F.count(F.when(F.col("outcome") == "unsold", 1)).alias("n_unsold"),
        _money_sum(F.when(_sold(), F.col("final_price"))).alias("gmv"),
    )
    rated = (
        rating_totals(feedback, "seller")
        .join(users.select("user_id"), "user_id", "left_semi")
        .select(F.col("user_id").alias("seller_id"), "avg_rating")
    )
    done = F.col("n_sold") + F.col("n_unsold")
    return per_seller.join(rated, "seller_id", "left").select(
        "seller_id", "n_listings", "n_open", "n_sold", "n_unsold", "gmv",
        F.when(done > 0, F.col("n_sold") / done).alias("sell_through"),
        "avg_rating",
    )


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def bidder_cohorts(audited: DataFrame) -> DataFrame:
    """Bidders by UTC month of first eligible bid, and how many bid again in each later month."""
    active = eligible_bids(audited).select("bidder_id", utc_month("bid_at").alias("activity_month")).distinct()
    cohorts = active.groupBy("bidder_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (
        active.join(cohorts, "bidder_id", "inner")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("n_active"))
        .join(sizes, "cohort_month", "inner")
        .select(
            "cohort_month",
            "activity_month",
            (_month_index("activity_month") - _month_index("cohort_month")).cast("int").alias("months_since"),
            "n_active",
            "cohort_size",
            (F.col("n_active") / F.col("cohort_size")).alias("retention"),
        )
    )


def trending_items(audited: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5, span_hours: int = 6) -> DataFrame:
    """For every UTC hour boundary H, the k items with the most distinct eligible
    bidders over [H - span, H): a sliding window with a one-hour slide.

    A bidder's bids on an item are first counted by hour. An hour with bids lies
    in the ``span_hours`` windows after it, but adds the bidder only to those that
    end before the bidder's next such hour is over, which adds them to the rest.
    """
    hour = F.floor(F.unix_micros("bid_at") / F.lit(MICROS_PER_HOUR))
    bids = eligible_bids(audited).select("item_id", "bidder_id", hour.alias("hour"))
    hours = bids.repartition("item_id", "bidder_id").groupBy("item_id", "bidder_id", "hour").agg(F.count("*").alias("n"))
    following = F.lead("hour").over(Window.partitionBy("item_id", "bidder_id").orderBy("hour"))
    windows = hours.withColumn("following", following).withColumn(
        "end", F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + span_hours))
    )
    counts = (
        windows.groupBy("end", "item_id")
        .agg(
            F.count(F.when(F.col("following").isNull() | (F.col("end") <= F.col("following")), 1)).alias("n_bidders"),
            F.sum("n").alias("n_bids"),
        )
        .withColumn("window_end", F.timestamp_micros(F.col("end") * MICROS_PER_HOUR))
        .filter(F.col("window_end") <= ts_lit(as_of))
    )
    w = Window.partitionBy("window_end").orderBy(F.desc("n_bidders"), F.desc("n_bids"), F.asc("item_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("window_end", F.col("rank").cast("int"), "item_id", "n_bidders", "n_bids")
    )


def user_trust_profile(
    users: DataFrame, orders: DataFrame, feedback: DataFrame, reports: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """One profile per account: age, orders bought and sold, ratings, reports received."""
    bought = orders.groupBy(F.col("buyer_id").alias("user_id")).agg(F.count("*").alias("n_bought"))
    sold = orders.groupBy(F.col("seller_id").alias("user_id")).agg(
        F.count("*").alias("n_sold"), F.count(F.when(F.col("status") == "finalized", 1)).alias("n_sold_finalized")
    )
    seller = rating_totals(feedback, "seller").select("user_id", F.col("avg_rating").alias("seller_avg_rating"))
    bidder = rating_totals(feedback, "bidder").select("user_id", F.col("avg_rating").alias("bidder_avg_rating"))
    received = reports_received(reports, as_of)
    zero = F.lit(0).cast("bigint")
    j = (
        users.select("user_id", "username", "created_at")
        .join(bought, "user_id", "left")
        .join(sold, "user_id", "left")
        .join(seller, "user_id", "left")
        .join(bidder, "user_id", "left")
        .join(received, "user_id", "left")
    )
    return j.select(
        "user_id",
        "username",
        days_between("created_at", ts_lit(as_of)).alias("account_age_days"),
        F.coalesce("n_bought", zero).alias("n_bought"),
        F.coalesce("n_sold", zero).alias("n_sold"),
        F.coalesce("n_sold_finalized", zero).alias("n_sold_finalized"),
        "seller_avg_rating",
        "bidder_avg_rating",
        F.coalesce("n_reports_received", zero).alias("n_reports_received"),
        F.coalesce("n_reporters", zero).alias("n_reporters"),
    )


def bidder_seller_concentration(
    audited_terms: DataFrame, items: DataFrame, min_items: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Bidders placing most of their eligible bids on one seller's items,
    across at least ``min_items`` auctions: a sign of shill bidding.

    ``audited_terms`` is the bid audit with listing terms (seller_id) kept.
    """
    bids = eligible_bids(audited_terms).select("bidder_id", "seller_id", "item_id")
    pairs = bids.groupBy("bidder_id", "seller_id").agg(
        F.count("*").alias("n_bids"), F.countDistinct("item_id").alias("n_items")
    )
    per_bidder = Window.partitionBy("bidder_id")
    shares = pairs.withColumn("share", F.col("n_bids") / F.sum("n_bids").over(per_bidder))
    won = (
        items.filter(_sold())
        .groupBy(F.col("leader_id").alias("bidder_id"), "seller_id")
        .agg(F.count("*").alias("n_won"))
    )
    return (
        shares.filter((F.col("n_items") >= min_items) & (F.col("share") >= min_share))
        .join(won, ["bidder_id", "seller_id"], "left")
        .select(
            "bidder_id", "seller_id", "n_bids", "n_items", "share",
            F.coalesce(F.col("n_won"), F.lit(0)).cast("bigint").alias("n_won"),
        )
    )


# ---------------------------------------------------------------- entry points


def hourly_bid_volume_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hourly_bid_volume(MarketState(spark, root, as_of).audited)


def daily_marketplace_kpis_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return daily_marketplace_kpis(s.tables.listings, s.audited, s.items, as_of)


def bidder_activity_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return bidder_activity(s.audited, s.items)


def bidding_sessions_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, gap_seconds: int = 1800):
    return bidding_sessions(MarketState(spark, root, as_of).audited, gap_seconds)


def open_auctions_daily_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return open_auctions_daily(s.items, s.audited, as_of)


def price_percentiles_by_category_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return price_percentiles_by_category(MarketState(spark, root, as_of).items)


def category_monthly_sales_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return category_monthly_sales(MarketState(spark, root, as_of).items)


def seller_performance_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    return seller_performance(s.items, s.feedback, s.tables.users)


def bidder_cohorts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bidder_cohorts(MarketState(spark, root, as_of).audited)


def trending_items_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5, span_hours: int = 6):
    return trending_items(MarketState(spark, root, as_of).audited, as_of, k, span_hours)


def user_trust_profile_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = MarketState(spark, root, as_of)
    t = s.tables
    return user_trust_profile(t.users, s.orders, s.feedback, accepted_reports(t.report_requests, t.users), as_of)


def bidder_seller_concentration_job(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_items: int = 3, min_share: float = 0.5
) -> DataFrame:
    from gavel.operators.bidding import audit_bids

    s = MarketState(spark, root, as_of)
    t = s.tables
    audited_terms = audit_bids(t.bids, t.listings, t.users, as_of, keep_terms=True)
    return bidder_seller_concentration(audited_terms, s.items, min_items, min_share)


# ------------------------------------------------------------- reference SQL

_AUDIT = f"audit AS ({AUDIT_BIDS_SQL})"
_ITEMS = f"items AS ({SETTLE_AUCTIONS_SQL})"
_ACC = "status IN ('lead', 'buy_now')"
_ELIG = "status IN ('lead', 'buy_now', 'not_above_start', 'not_above_leader', 'after_buy_now')"
_SOLD = "outcome IN ('sold_buy_now', 'sold_at_close')"

HOURLY_BID_VOLUME_SQL = f"""
WITH {_AUDIT}
SELECT date_trunc('hour', bid_at) AS hour_start, count(*) AS n_bids, count(DISTINCT bidder_id) AS n_bidders,
       count(DISTINCT item_id) AS n_items, count(*) FILTER (WHERE {_ACC}) AS n_accepted,
       CAST(coalesce(sum(amount) FILTER (WHERE {_ACC}), 0) AS DECIMAL(28,2)) AS amount_accepted
FROM audit GROUP BY 1
"""

DAILY_MARKETPLACE_KPIS_SQL = f"""
WITH {_AUDIT}, {_ITEMS},
n AS (SELECT CAST(listed_at AS DATE) AS day, count(*) AS c FROM listings WHERE listed_at <= {AS_OF_SQL} GROUP BY 1),
b AS (SELECT CAST(bid_at AS DATE) AS day, count(*) AS nb, count(*) FILTER (WHERE {_ACC}) AS na,
             count(DISTINCT bidder_id) AS nd FROM audit GROUP BY 1),
e AS (SELECT CAST(ended_at AS DATE) AS day, count(*) AS ne, count(*) FILTER (WHERE {_SOLD}) AS ns,
             sum(final_price) FILTER (WHERE {_SOLD}) AS g FROM items WHERE ended_at IS NOT NULL GROUP BY 1),
d AS (SELECT day FROM n UNION SELECT day FROM b UNION SELECT day FROM e)
SELECT d.day, coalesce(n.c, 0) AS n_new_listings, coalesce(b.nb, 0) AS n_bids, coalesce(b.na, 0) AS n_accepted_bids,
       coalesce(b.nd, 0) AS n_active_bidders, coalesce(e.ne, 0) AS n_ended, coalesce(e.ns, 0) AS n_sold,
       CAST(coalesce(e.g, 0) AS DECIMAL(28,2)) AS gmv
FROM d LEFT JOIN n ON n.day = d.day LEFT JOIN b ON b.day = d.day LEFT JOIN e ON e.day = d.day
"""

BIDDER_ACTIVITY_SQL = f"""
WITH {_AUDIT}, {_ITEMS},
w AS (SELECT leader_id, count(*) AS n, sum(final_price) AS s FROM items WHERE {_SOLD} GROUP BY leader_id)
SELECT a.bidder_id, count(*) AS n_bids, count(*) FILTER (WHERE {_ACC}) AS n_accepted,
       count(*) FILTER (WHERE NOT ({_ACC})) AS n_refused, count(DISTINCT a.item_id) AS n_items,
       coalesce(any_value(w.n), 0) AS n_won, CAST(coalesce(any_value(w.s), 0) AS DECIMAL(28,2)) AS spend
FROM audit a LEFT JOIN w ON w.leader_id = a.bidder_id GROUP BY a.bidder_id
"""

BIDDING_SESSIONS_SQL = f"""
WITH {_AUDIT}, g AS (
  SELECT *, CASE WHEN lag(bid_at) OVER w IS NULL
                   OR epoch_us(bid_at) - epoch_us(lag(bid_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS nw
  FROM audit WINDOW w AS (PARTITION BY bidder_id ORDER BY bid_at, bid_id)
), s AS (
  SELECT *, sum(nw) OVER (PARTITION BY bidder_id ORDER BY bid_at, bid_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT bidder_id, min(bid_at) AS session_start, max(bid_at) AS session_end, count(*) AS n_bids,
       count(DISTINCT item_id) AS n_items, count(*) FILTER (WHERE {_ACC}) AS n_accepted
FROM s GROUP BY bidder_id, sid
"""

OPEN_AUCTIONS_DAILY_SQL = f"""
WITH {_AUDIT}, {_ITEMS},
a AS (SELECT item_id, min(bid_at) AS first_acc, min(bid_at) FILTER (WHERE status = 'buy_now') AS bn
      FROM audit WHERE {_ACC} GROUP BY item_id),
i AS (SELECT i.item_id, i.listed_at, i.closed_at, a.first_acc, a.bn FROM items i LEFT JOIN a ON a.item_id = i.item_id),
cal AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-01-02 00:00:00+00', {AS_OF_SQL}, INTERVAL 1 DAY)) AS d)
SELECT CAST(cal.d - INTERVAL 1 DAY AS DATE) AS day,
       count(i.item_id) FILTER (WHERE i.listed_at <= cal.d AND i.closed_at > cal.d
                                  AND (i.bn IS NULL OR i.bn > cal.d)) AS n_open,
       count(i.item_id) FILTER (WHERE i.listed_at <= cal.d AND i.closed_at > cal.d
                                  AND (i.bn IS NULL OR i.bn > cal.d) AND i.first_acc <= cal.d) AS n_open_with_leader,
       count(i.item_id) FILTER (WHERE coalesce(i.bn, i.closed_at) >= cal.d - INTERVAL 1 DAY
                                  AND coalesce(i.bn, i.closed_at) < cal.d) AS n_ended
FROM cal LEFT JOIN i ON true GROUP BY cal.d
"""

PRICE_PERCENTILES_BY_CATEGORY_SQL = f"""
WITH {_ITEMS}, s AS (
  SELECT category_id, final_price, row_number() OVER (PARTITION BY category_id ORDER BY final_price) AS r,
         count(*) OVER (PARTITION BY category_id) AS n
  FROM items WHERE {_SOLD}
)
SELECT category_id, any_value(n) AS n_sold, min(final_price) AS min_price,
       min(final_price) FILTER (WHERE r * 100 >= n * 50) AS p50,
       min(final_price) FILTER (WHERE r * 100 >= n * 90) AS p90,
       min(final_price) FILTER (WHERE r * 100 >= n * 99) AS p99,
       max(final_price) AS max_price
FROM s GROUP BY category_id
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH {_ITEMS}
SELECT category_id, CAST(date_trunc('month', ended_at) AS DATE) AS month, count(*) AS n_sold,
       count(*) FILTER (WHERE outcome = 'sold_buy_now') AS n_buy_now, CAST(sum(final_price) AS DECIMAL(28,2)) AS gmv,
       CAST(sum(final_price) AS DOUBLE) / count(*) AS avg_final_price, max(final_price) AS max_final_price
FROM items WHERE {_SOLD} GROUP BY 1, 2
"""

SELLER_PERFORMANCE_SQL = f"""
WITH {_ITEMS}, {FEEDBACK_CTE},
r AS (SELECT target_id, avg(CAST(rating AS DOUBLE)) AS a FROM fb WHERE target_role = 'seller'
      AND target_id IN (SELECT user_id FROM users) GROUP BY target_id),
p AS (SELECT seller_id, count(*) AS n_listings, count(*) FILTER (WHERE outcome = 'open') AS n_open,
             count(*) FILTER (WHERE {_SOLD}) AS n_sold, count(*) FILTER (WHERE outcome = 'unsold') AS n_unsold,
             CAST(coalesce(sum(final_price) FILTER (WHERE {_SOLD}), 0) AS DECIMAL(28,2)) AS gmv
      FROM items GROUP BY seller_id)
SELECT p.*, CASE WHEN n_sold + n_unsold > 0 THEN CAST(n_sold AS DOUBLE) / (n_sold + n_unsold) END AS sell_through,
       r.a AS avg_rating
FROM p LEFT JOIN r ON r.target_id = p.seller_id
"""

BIDDER_COHORTS_SQL = f"""
WITH {_AUDIT}, m AS (
  SELECT DISTINCT bidder_id, CAST(date_trunc('month', bid_at) AS DATE) AS am FROM audit WHERE {_ELIG}
), c AS (SELECT bidder_id, min(am) AS cm FROM m GROUP BY bidder_id),
z AS (SELECT cm, count(*) AS size FROM c GROUP BY cm)
SELECT c.cm AS cohort_month, m.am AS activity_month,
       CAST((year(m.am) * 12 + month(m.am)) - (year(c.cm) * 12 + month(c.cm)) AS INT) AS months_since,
       count(*) AS n_active, any_value(z.size) AS cohort_size, count(*) / any_value(z.size) AS retention
FROM m JOIN c ON c.bidder_id = m.bidder_id JOIN z ON z.cm = c.cm GROUP BY c.cm, m.am
"""

TRENDING_ITEMS_SQL = f"""
WITH {_AUDIT}, e AS (SELECT item_id, bidder_id, bid_at FROM audit WHERE {_ELIG}),
h AS (SELECT DISTINCT date_trunc('hour', bid_at) + INTERVAL (k) HOUR AS window_end
      FROM e, range(1, 7) t(k)),
c AS (
  SELECT h.window_end, e.item_id, count(DISTINCT e.bidder_id) AS n_bidders, count(*) AS n_bids
  FROM h JOIN e ON e.bid_at >= h.window_end - INTERVAL 6 HOUR AND e.bid_at < h.window_end
  WHERE h.window_end <= {AS_OF_SQL}
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n_bidders DESC, n_bids DESC, item_id) AS INT)
         AS rank FROM c
)
SELECT window_end, rank, item_id, n_bidders, n_bids FROM r WHERE rank <= 5
"""

USER_TRUST_PROFILE_SQL = f"""
WITH o AS ({FULFIL_ORDERS_SQL}), {FEEDBACK_CTE},
rep AS (SELECT * FROM ({REPORT_STATUS_SQL}) WHERE status = 'ok' AND submitted_at <= {AS_OF_SQL})
SELECT u.user_id, u.username,
       CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(u.created_at)) / 86400e6) AS INT) AS account_age_days,
       (SELECT count(*) FROM o WHERE o.buyer_id = u.user_id) AS n_bought,
       (SELECT count(*) FROM o WHERE o.seller_id = u.user_id) AS n_sold,
       (SELECT count(*) FROM o WHERE o.seller_id = u.user_id AND o.status = 'finalized') AS n_sold_finalized,
       (SELECT avg(CAST(rating AS DOUBLE)) FROM fb WHERE fb.target_id = u.user_id AND target_role = 'seller')
         AS seller_avg_rating,
       (SELECT avg(CAST(rating AS DOUBLE)) FROM fb WHERE fb.target_id = u.user_id AND target_role = 'bidder')
         AS bidder_avg_rating,
       (SELECT count(*) FROM rep WHERE rep.reported_user_id = u.user_id) AS n_reports_received,
       (SELECT count(DISTINCT reporter_id) FROM rep WHERE rep.reported_user_id = u.user_id) AS n_reporters
FROM users u
"""

BIDDER_SELLER_CONCENTRATION_SQL = f"""
WITH {_AUDIT}, {_ITEMS},
e AS (SELECT a.bidder_id, l.seller_id, a.item_id FROM audit a JOIN listings l ON l.item_id = a.item_id
      WHERE a.{_ELIG}),
p AS (SELECT bidder_id, seller_id, count(*) AS n_bids, count(DISTINCT item_id) AS n_items FROM e GROUP BY 1, 2),
s AS (SELECT *, n_bids / sum(n_bids) OVER (PARTITION BY bidder_id) AS share FROM p)
SELECT s.bidder_id, s.seller_id, s.n_bids, s.n_items, s.share,
       (SELECT count(*) FROM items i WHERE i.{_SOLD} AND i.leader_id = s.bidder_id AND i.seller_id = s.seller_id)
         AS n_won
FROM s WHERE n_items >= 3 AND share >= 0.5
"""
