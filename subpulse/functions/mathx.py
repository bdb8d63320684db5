"""Guarded arithmetic with the conventions of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(a: Column, b: Column) -> Column:
    """a / b as a double when b > 0, else 0."""
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def pct(a: Column, b: Column) -> Column:
    """100 * ratio(a, b)."""
    return F.when(b > 0, F.lit(100.0) * a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def round1(x: Column) -> Column:
    """Round to one decimal, halves to even on the binary value (rint(x*10)/10)."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour spans from start to end, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def zero_if_null(x: Column, zero=0) -> Column:
    return F.coalesce(x, F.lit(zero))
