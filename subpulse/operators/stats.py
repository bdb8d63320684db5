"""Exact medians from a value histogram.

Spark's median() gathers every value of a group into one buffer.  Here the
values are first counted per distinct value (a grouped aggregate with a
map-side combine), so each value's count is built where its rows are.  The
exact percentile is then taken over the histogram with the counts as
frequencies: every task merges only the distinct values of its own hash
partitions, and the final merge holds one entry per distinct value.  The
columns whose medians the reports need, money to the cent and whole days,
have few distinct values compared with their rows, so that merge stays small
however many customers or events there are, and no single-partition sort or
window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10000


def value_histogram(df: DataFrame, column: str) -> DataFrame:
    """(v, c): each distinct non-null value of a numeric column as a double, with its count."""
    return (
        df.select(F.col(column).cast("double").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """One row, `median`: the exact median of a numeric column (null if empty).

    For an even count it is the mean of the two middle values.
    """
    hist = value_histogram(df, column)
    return hist.agg(F.percentile(F.col("v"), F.lit(0.5), F.col("c")).alias("median"))
