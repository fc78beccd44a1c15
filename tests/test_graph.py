"""Graph operators against plain-Python versions of the same definitions."""

from __future__ import annotations

import numpy as np
import pytest

from gavel.operators import graph
from gavel.operators.bidding import AUDIT_BIDS_SQL
from gavel.operators.reputation import ACCEPT_FEEDBACK_SQL
from tests.conftest import sf_dir
from tests.oracle import duckdb_rows

EDGES_SQL = f"""
WITH audit AS ({AUDIT_BIDS_SQL})
SELECT a.bidder_id, l.seller_id FROM audit a JOIN listings l ON l.item_id = a.item_id
WHERE a.status IN ('lead', 'buy_now', 'not_above_start', 'not_above_leader', 'after_buy_now')
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) >= 3:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collusion_components(spark, folder):
    root = sf_dir(folder)
    _, edges = duckdb_rows(root, EDGES_SQL)
    expected = components([(a, b) for a, b in edges if a != b])
    got = {r.user_id: (r.component_id, r.component_size) for r in graph.collusion_components_job(spark, root).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "src long, dst long")
    labels = {r.node: r.label for r in graph.connected_components(chain).collect()}
    assert all(labels[i] == 0 for i in range(41))
    assert labels[100] == labels[101] == 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trust_rank(spark, folder):
    root = sf_dir(folder)
    _, rows = duckdb_rows(root, f"SELECT author_id, target_id, rating FROM ({ACCEPT_FEEDBACK_SQL}) WHERE status = 'ok'")
    nodes = sorted({a for a, _, _ in rows} | {t for _, t, _ in rows})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, t, r in rows:
        w[idx[a], idx[t]] += r
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = score[out == 0].sum()
        flow = (score[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - score).sum() < 1e-14:
            score = new
            break
        score = new
    got = {r.user_id: r.score for r in graph.trust_rank_job(spark, root).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - score[idx[v]]) <= 1e-5 * score[idx[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_trust_settles_in_few_rounds_where_people_rate_each_other(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "count", lambda start: (rounds.append(i) or i for i in range(start, 200)))
    pairs = [(i, (i + 1) % 30, 1 + i % 5) for i in range(29)]
    ratings = pairs + [(b, a, r) for a, b, r in pairs]
    scores = graph.trust_rank(spark.createDataFrame(ratings, "author_id long, target_id long, rating int")).collect()
    assert len(scores) == 30 and len(rounds) < 45


def test_trust_settles_where_ratings_run_in_a_circle(spark):
    ratings = [(i, (i + 1) % 4, 5) for i in range(4)] + [(9, 0, 5)]
    got = {r.user_id: r.score for r in graph.trust_rank(spark.createDataFrame(ratings, "author_id long, target_id long, rating int")).collect()}
    score = dict.fromkeys(got, 0.2)
    for _ in range(300):
        score = {v: 0.03 + 0.85 * sum(score[a] for a, t, _ in ratings if t == v) for v in got}
    assert all(abs(got[v] - score[v]) <= 1e-5 * score[v] for v in got)
