"""Prorated monthly recurring revenue.

Each order's amount is spread per day over its validity and allocated to
the calendar months it overlaps.  Rows are expanded with explode(sequence)
of month starts (about 13 rows for an annual order), then summed per month
with a map-side combine, so the shuffle carries one row per month per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed scale for each month's share, so sums do not depend on row order.
SHARE_TYPE = "decimal(38,12)"


def mrr_shares(billing: DataFrame, conserve: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per order and overlapped month with that month's share, and the order's columns named in keep."""
    eligible = billing.filter(
        (F.col("amount") > 0) & F.col("valid_to").isNotNull() & (F.col("valid_to") > F.col("valid_from"))
    ).select("row_id", "valid_from", "valid_to", "amount", *keep)
    last_day_counted = F.date_sub(F.col("valid_to"), 1) if conserve else F.col("valid_to")
    months = eligible.withColumn(
        "month",
        F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc(last_day_counted, "month"), F.expr("INTERVAL 1 MONTH"))),
    )
    n = F.datediff(F.col("valid_to"), F.col("valid_from"))
    days = F.datediff(F.least(F.last_day("month"), last_day_counted), F.greatest(F.col("month"), F.col("valid_from"))) + 1
    share = (F.col("amount").cast("double") * days.cast("double") / n.cast("double")).cast(SHARE_TYPE)
    return months.select("row_id", "month", days.alias("days"), share.alias("share"), *keep).filter(F.col("days") > 0)


def mrr_by_month(billing: DataFrame, conserve: bool = False) -> DataFrame:
    """Monthly recurring revenue per calendar month.

    By default every month counts its days from valid_from to valid_to with
    both ends included, so an order of n days allocates amount * (n + 1) / n.
    conserve=True leaves out the end day, so each order allocates exactly
    its amount.
    """
    return (
        mrr_shares(billing, conserve)
        .groupBy("month")
        .agg(F.sum("share").cast("double").alias("mrr"))
    )


def mrr_shares_sql(conserve: bool = False) -> str:
    last = "valid_to - INTERVAL 1 DAY" if conserve else "valid_to"
    return f"""
SELECT * FROM (
  SELECT email, tier, term, CAST(m AS DATE) AS month,
         CAST(CAST(amount AS DOUBLE)
              * CAST(date_diff('day', greatest(CAST(m AS DATE), valid_from), least(last_day(CAST(m AS DATE)), CAST({last} AS DATE))) + 1 AS DOUBLE)
              / CAST(date_diff('day', valid_from, valid_to) AS DOUBLE) AS DECIMAL(38,12)) AS share,
         date_diff('day', greatest(CAST(m AS DATE), valid_from), least(last_day(CAST(m AS DATE)), CAST({last} AS DATE))) + 1 AS days
  FROM (SELECT *, unnest(generate_series(date_trunc('month', valid_from), date_trunc('month', CAST({last} AS DATE)), INTERVAL 1 MONTH)) AS m
        FROM billing_clean WHERE amount > 0 AND valid_to IS NOT NULL AND valid_to > valid_from) e
) s WHERE days > 0
"""


def _mrr_sql(conserve: bool) -> str:
    from subpulse.operators.cleaning import with_clean

    return with_clean(f"SELECT month, CAST(sum(share) AS DOUBLE) AS mrr FROM ({mrr_shares_sql(conserve)}) GROUP BY month")


MRR_BY_MONTH_SQL = _mrr_sql(False)
MRR_BY_MONTH_CONSERVED_SQL = _mrr_sql(True)
