"""Column-level helpers used across the operators."""

from gavel.functions.time import (
    days_between,
    hours_between,
    seconds_between,
    ts_lit,
    utc_date,
    utc_hour,
    utc_month,
    utc_window_start,
)
from gavel.functions.text import fold_username, is_blank

__all__ = [
    "days_between",
    "fold_username",
    "hours_between",
    "is_blank",
    "seconds_between",
    "ts_lit",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_window_start",
]
