"""Defaults shared by the jobs, and the parsing of time parameters."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Default evaluation time of the "as of" queries: 2026-07-15 00:00 UTC.
DEFAULT_AS_OF = "2026-07-15 00:00:00"

# Statuses of audited bids.
ACCEPTED_STATUSES = ("lead", "buy_now")
# Bids that passed the validity checks and competed on price.
ELIGIBLE_STATUSES = ("lead", "buy_now", "not_above_start", "not_above_leader", "after_buy_now")
# Outcomes of settled auctions that produce an order.
SOLD_OUTCOMES = ("sold_buy_now", "sold_at_close")


def to_utc(value) -> dt.datetime:
    """Parse a time parameter (ISO text, date or datetime) as an aware UTC datetime.

    Naive values are read as UTC, so results never depend on the session or
    machine time zone.
    """
    if isinstance(value, dt.datetime):
        out = value
    elif isinstance(value, dt.date):
        out = dt.datetime(value.year, value.month, value.day)
    else:
        text = str(value).strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        if text.upper().endswith(" UTC"):
            text = text[:-4]
        out = dt.datetime.fromisoformat(text)
    if out.tzinfo is None:
        out = out.replace(tzinfo=UTC)
    return out.astimezone(UTC)


def sql_ts(value) -> str:
    """A timestamp literal for SQL text, in UTC."""
    return "TIMESTAMPTZ '" + to_utc(value).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"
