"""Selected periods and the equally long period before them.

A period is whole days from start to end inclusive.  Day columns are
compared with date literals and time columns with the half-open range from
the first midnight to the midnight after the last day, so the bounds reach
the Parquet scan as pushed filters.  Reports that compare two periods scan
the union range once and tag each row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.settings import DEFAULTS, as_date
from subpulse.sources.storage import MONTH_PARTITION

CURRENT = "current"
PREVIOUS = "previous"


def _first_of_month(day: dt.date, offset: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return dt.date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start=DEFAULTS.start, end=DEFAULTS.end) -> "Period":
        return cls(as_date(start), as_date(end))

    @classmethod
    def month(cls, as_of=DEFAULTS.as_of, offset: int = 0) -> "Period":
        """The calendar month `offset` months from as_of's, cut at as_of's day; a month still to come has no days."""
        today = as_date(as_of)
        first, following = (_first_of_month(today, offset + n) for n in (0, 1))
        return cls(first, min(following - dt.timedelta(days=1), max(today, first - dt.timedelta(days=1))))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def previous(self) -> "Period":
        """The N days before start, N being this period's length."""
        return Period(self.start - dt.timedelta(days=self.days), self.start - dt.timedelta(days=1))

    def year_before(self) -> "Period":
        """From start minus one calendar year through end (the trend window)."""
        s = self.start
        try:
            back = s.replace(year=s.year - 1)
        except ValueError:
            back = s.replace(year=s.year - 1, day=28)
        return Period(back, self.end)

    def comparison_label(self) -> str:
        """Year on year, month on month or period on period, by length."""
        if self.days >= 350:
            return "前年比"
        if self.days <= 35:
            return "前月比"
        return "前期比"

    # --- predicates

    def has_day(self, col: Column) -> Column:
        return (col >= F.lit(self.start)) & (col <= F.lit(self.end))

    def has_time(self, col: Column) -> Column:
        lo = dt.datetime.combine(self.start, dt.time())
        hi = dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time())
        return (col >= F.lit(lo).cast("timestamp_ntz")) & (col < F.lit(hi).cast("timestamp_ntz"))

    def rows(self, df: DataFrame, column: str) -> DataFrame:
        """Rows whose day in a column lies in the period.

        A table stored with a folder for each month of that column is read from the folders of the period only.
        """
        inside = self.has_day(F.col(column))
        if MONTH_PARTITION in df.columns:
            inside &= F.col(MONTH_PARTITION).between(F.lit(self.start.replace(day=1)), F.lit(self.end))
        return df.filter(inside)

    def contains(self, col: Column, kind: str) -> Column:
        return self.has_time(col) if kind == "time" else self.has_day(col)


def tag_periods(df: DataFrame, col: str, period: Period, kind: str = "day") -> DataFrame:
    """Rows of the current or previous period, tagged in column `period`."""
    prev = period.previous()
    c = F.col(col)
    both = Period(prev.start, period.end)
    rows = df.filter(both.has_time(c)) if kind == "time" else both.rows(df, col)
    return rows.withColumn(
        "period", F.when(period.contains(c, kind), F.lit(CURRENT)).otherwise(F.lit(PREVIOUS))
    )


def period_rows(spark: SparkSession) -> DataFrame:
    """The two-row table of period names, so empty periods still get a row."""
    return spark.range(2).select(
        F.when(F.col("id") == 0, F.lit(CURRENT)).otherwise(F.lit(PREVIOUS)).alias("period"),
        F.col("id").cast("int").alias("period_order"),
    )


def per_period(spark: SparkSession, agg: DataFrame, zeros: dict) -> DataFrame:
    """Right-join per-period aggregates to both period names, filling zeros."""
    out = F.broadcast(period_rows(spark)).join(agg, "period", "left")
    for name, zero in zeros.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(zero).cast(dict(agg.dtypes)[name])))
    return out.orderBy("period_order").drop("period_order")


def sql_bounds(period: Period) -> dict:
    """SQL literals of a period, its previous period and the trend window."""
    prev = period.previous()
    year = period.year_before()
    def d(x: dt.date) -> str:
        return f"DATE '{x.isoformat()}'"

    return {
        "S": d(period.start), "E": d(period.end), "E1": d(period.end + dt.timedelta(days=1)),
        "PS": d(prev.start), "PE": d(prev.end), "PE1": d(prev.end + dt.timedelta(days=1)),
        "YS": d(year.start),
    }
