"""Business constants and run parameters, all overridable by callers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Defaults:
    """Default parameters of the reports.

    start/end bound the selected period (inclusive days); as_of is the
    moment at which subscriptions are judged running or expired; fx is the
    JPY per USD rate used to compare ad cost with lifetime value.
    """

    start: dt.date = dt.date(2024, 4, 1)
    end: dt.date = dt.date(2024, 6, 30)
    as_of: dt.datetime = dt.datetime(2024, 7, 1, 0, 0, 0)
    fx: float = 150.0
    # A trial counts as converted when the paid order follows within this many days.
    conversion_window_days: int = 30
    # Average days per month used to express tenure in months.
    days_per_month: float = 30.44


DEFAULTS = Defaults()


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    """Accept a date, datetime or ISO string and return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)
