"""Recording jobs: right results, nothing added by a rerun, nothing lost by a crash."""

from __future__ import annotations

import os

import pytest

from gavel.operators import bidding, fulfilment
from gavel.plans import  recording
from gavel.sources import warehouse
from gavel.sources.warehouse import read_appended
from tests.conftest import sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql,side",
    [
        (recording.settle_auctions, bidding.SETTLE_AUCTIONS_SQL, "bid_audit"),
        (recording.fulfil_orders, fulfilment.FULFIL_ORDERS_SQL, "fulfilment"),
    ],
)
def test_state_tables_are_published(spark, scratch_dir, job, sql, side):
    root = sf_dir("sf0.001")
    assert_same(job(spark, root, scratch_dir), root, sql)
    (as_of,) = os.listdir(f"{scratch_dir}/{side}")
    assert os.path.exists(f"{scratch_dir}/{side}/{as_of}/v=1/_COMPLETE")


def test_crash_between_writes_loses_nothing(spark, scratch_dir, monkeypatch):
    def fails_on_registrations(session, rows, path, key):
        if path.endswith("registrations"):
            raise OSError("no connection")
        return warehouse.append_new_rows(session, rows, path, key)

    root = sf_dir("sf0.001")
    with monkeypatch.context() as patched:
        patched.setattr(recording, "append_new_rows", fails_on_registrations)
        with pytest.raises(OSError):
            recording.register_users(spark, root, scratch_dir)
    recording.register_users(spark, root, scratch_dir)
    users, records = (read_appended(spark, f"{scratch_dir}/{name}") for name in ("users", "registrations"))
    assert users.count() > 0
    assert sorted(users.select("user_id").collect()) == sorted(records.select("user_id").collect())
    assert "password" not in users.columns
