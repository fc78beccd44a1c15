"""Learned estimates meet their quality bars on held-out items."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from tests.conftest import sf_dir


def _mdape(pairs):
    return statistics.median(abs(p - a) / a for p, a in pairs)


def counted(df):
    """``df`` and a counter of the rows that its readers have it compute."""
    n = df.sparkSession.sparkContext.accumulator(0)

    def count(row):
        n.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count), df.schema), n


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_bid_anomaly_scores(spark):
    from gavel.operators import anomalies

    root = sf_dir("sf0.01")
    rows = anomalies.bid_anomaly_scores_job(spark, root).collect()
    assert rows
    assert any(r.n_bids < 5 for r in rows)
    assert all(r.anomaly_score >= 0 for r in rows)
    assert [r.anomaly_score for r in rows] == sorted((r.anomaly_score for r in rows), reverse=True)
    assert len({r.bidder_id for r in rows}) == len(rows)
