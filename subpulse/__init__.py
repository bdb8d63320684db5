"""Subscription and acquisition analytics as Spark DataFrame jobs.

The package turns four raw exports of a subscription TV business (order
lines, trial sign-ups, daily ad spend and daily site traffic) into cleaned
tables, per-customer models and period, trend and all-time reports.  Every
operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down each report.
"""

from subpulse.settings import Defaults

__all__ = ["Defaults"]
