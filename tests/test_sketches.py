"""Approximate operators stay within their stated error against exact counts."""

from __future__ import annotations

import pytest

from gavel.operators import sketches
from tests.conftest import sf_dir
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_bidders_per_item(spark, folder):
    root = sf_dir(folder)
    got = {r.item_id: (r.n_bids, r.n_bidders_est) for r in sketches.approx_distinct_bidders_per_item_job(spark, root).collect()}
    _, exact = duckdb_rows(root, """SELECT item_id, count(DISTINCT bid_id), count(DISTINCT bidder_id) FROM bids
        WHERE bid_at <= TIMESTAMPTZ '2026-07-15 00:00:00+00' GROUP BY item_id""")
    assert len(got) == len(exact)
    for item, n_bids, n_bidders in exact:
        assert got[item][0] == n_bids
        assert abs(got[item][1] - n_bidders) <= max(2, 0.05 * n_bidders)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_bidders(spark, folder):
    root = sf_dir(folder)
    got = {r.day: (r.n_bidders_est, r.n_bidders_7d_est) for r in sketches.approx_daily_active_bidders_job(spark, root).collect()}
    _, exact = duckdb_rows(root, """
        WITH b AS (SELECT DISTINCT CAST(bid_at AS DATE) AS d, bidder_id FROM bids
                   WHERE bid_at <= TIMESTAMPTZ '2026-07-15 00:00:00+00')
        SELECT d, count(*), (SELECT count(DISTINCT bidder_id) FROM b b2 WHERE b2.d BETWEEN b1.d - 6 AND b1.d)
        FROM b b1 GROUP BY d""")
    assert len(got) == len(exact)
    for day, n1, n7 in exact:
        assert abs(got[day][0] - n1) <= max(2, 0.02 * n1)
        assert abs(got[day][1] - n7) <= max(2, 0.02 * n7)


def test_heavy_hitters(spark):
    root = sf_dir("sf0.01")
    got = sketches.heavy_hitter_bidders_job(spark, root).collect()
    _, exact = duckdb_rows(root, """SELECT bidder_id, count(DISTINCT bid_id) AS n FROM bids
        WHERE bid_at <= TIMESTAMPTZ '2026-07-15 00:00:00+00' GROUP BY 1 ORDER BY n DESC, bidder_id""")
    counts = {b: n for b, n in exact}
    kth = exact[19][1]
    listed = {r.bidder_id for r in got}
    assert len(got) == 20
    assert {b for b, n in exact if n > 1.05 * kth} <= listed
    for r in got:
        assert counts[r.bidder_id] >= 0.95 * kth
        assert abs(r.n_bids_est - counts[r.bidder_id]) <= 0.01 * counts[r.bidder_id]


def test_price_quantiles_rank_error(spark):
    root = sf_dir("sf0.01")
    got = {r.category_id: r for r in sketches.approx_price_quantiles_job(spark, root).collect()}
    con_lo = {r[0]: r for r in duckdb_rows(root, _bounds_sql(-1))[1]}
    con_hi = {r[0]: r for r in duckdb_rows(root, _bounds_sql(1))[1]}
    assert set(got) == set(con_lo)
    for cat, r in got.items():
        for i, est in enumerate((r.p50_est, r.p90_est, r.p99_est)):
            assert float(con_lo[cat][1 + i]) <= est <= float(con_hi[cat][1 + i]), (cat, i, est)


def _bounds_sql(shift: int) -> str:
    from gavel.operators.bidding import SETTLE_AUCTIONS_SQL

    ps = [min(100, max(0, p + shift)) for p in (50, 90, 99)]
    picks = ", ".join(
        f"min(final_price) FILTER (WHERE r * 100 >= n * {p})" if p > 0 else "min(final_price)" for p in ps
    )
    return f"""WITH items AS ({SETTLE_AUCTIONS_SQL}), s AS (
      SELECT category_id, final_price, row_number() OVER (PARTITION BY category_id ORDER BY final_price) AS r,
             count(*) OVER (PARTITION BY category_id) AS n
      FROM items WHERE outcome IN ('sold_buy_now', 'sold_at_close'))
    SELECT category_id, {picks} FROM s GROUP BY category_id"""


@pytest.mark.parametrize("capacity", [3, 50])
def test_heavy_hitters_with_small_summaries(spark, capacity):
    from gavel.sources.tables import load_tables

    root = sf_dir("sf0.001")
    got = [(r.bidder_id, r.n_bids_est) for r in sketches.heavy_hitter_bidders(load_tables(spark, root).bids, k=5, capacity=capacity).collect()]
    _, exact = duckdb_rows(root, """SELECT bidder_id, count(DISTINCT bid_id) AS n FROM bids
        WHERE bid_at <= TIMESTAMPTZ '2026-07-15 00:00:00+00' GROUP BY 1 ORDER BY n DESC, bidder_id LIMIT 5""")
    assert got == [tuple(r) for r in exact]
