"""The sales forecast against what happened, and on hand-made auctions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from gavel.operators.bidding import settle_auctions_job
from gavel.operators.forecast import sales_forecast, sales_forecast_job
from tests.conftest import sf_dir


@pytest.mark.parametrize("start", [dt.date(2026, 7, 15), dt.date(2026, 5, 4)])
def test_better_than_last_week(spark, start):
    """The error is well below that of repeating each weekday of the week before."""
    root = sf_dir("sf0.1")
    forecast = {(r.category_id, r.day): r.predicted_sold for r in sales_forecast_job(spark, root, f"{start} 00:00:00").collect()}
    later = settle_auctions_job(spark, root, f"{start + dt.timedelta(14)} 00:00:00").filter("outcome LIKE 'sold%'")
    sold = Counter((r.category_id, r.day) for r in later.selectExpr("category_id", "to_date(ended_at) AS day").collect())
    assert len(forecast) == 40 * 14 and min(forecast.values()) >= 0

    def error(guess):
        return math.sqrt(sum((guess(c, day) - sold[c, day]) ** 2 for c, day in forecast) / len(forecast))

    def last_week(category, day):
        return sold[category, day - dt.timedelta(7 if (day - start).days < 7 else 14)]

    ratio = error(lambda c, day: forecast[c, day]) / error(last_week)
    assert ratio <= 0.85, ratio


def test_categories_without_auctions(spark):
    items = "item_id long, category_id int, buy_now_price double, listed_at timestamp, closed_at timestamp, ended_at timestamp, outcome string, first_lead_at timestamp"
    categories = spark.createDataFrame([(1,), (2,)], "category_id int")
    empty = sales_forecast(spark.createDataFrame([], items), categories, "2026-07-15").collect()
    assert len(empty) == 28 and {r.predicted_sold for r in empty} == {0.0}

    def day(n):
        return dt.datetime(2026, 7, 15, 12) + dt.timedelta(n)

    # Both earlier auctions with a leader sold at their end, so the open one is expected to: (2 + 1) of (2 + 2).
    rows = [(i, 1, None, day(-40), day(-10), day(-10), "sold_at_close", day(-39)) for i in (1, 2)] + [(3, 1, None, day(-40), day(3), None, "open", day(-2))]
    got = {(r.category_id, r.day.day): r.predicted_sold for r in sales_forecast(spark.createDataFrame(rows, items), categories, "2026-07-15").collect()}
    assert got.pop((1, 18)) == pytest.approx(0.75) and set(got.values()) == {0.0}
