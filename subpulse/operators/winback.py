"""Win-back events: orders placed more than a day after the previous order expired.

The predecessor of an order is the customer's previous order by time (then
row_id).  A plain lag over Window.partitionBy(email) would send every order
of a hot email to one task, so the lag runs in two levels:

1. within (email, hour of ordered_at) buckets, a lag finds the predecessor
   of every order except the first of its bucket;
2. each bucket's last order is aggregated (map-side combined), and a lag over
   the buckets of an email, at most one per hour of the data's span, gives the
   predecessor of each bucket's first order.

Both windows therefore hold bounded groups however hot one email is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subpulse.functions.mathx import whole_days
from subpulse.operators.cleaning import user_key
from subpulse.operators.customers import not_vpn

BUCKET_UNIT = "hour"


def previous_orders(billing: DataFrame, bucket_unit: str = BUCKET_UNIT) -> DataFrame:
    """Non-VPN timed orders with an end, each with its predecessor's valid_to."""
    rows = billing.filter(
        not_vpn(F.col("tier")) & F.col("ordered_at").isNotNull() & F.col("valid_to").isNotNull()
    ).select(
        user_key(F.col("email")).alias("user_key"),
        "row_id",
        "email",
        "ordered_at",
        "valid_to",
        F.date_trunc(bucket_unit, "ordered_at").alias("bucket"),
    )
    in_bucket = Window.partitionBy("user_key", "bucket").orderBy("ordered_at", "row_id")
    rows = rows.withColumn("prev_in_bucket", F.lag("valid_to").over(in_bucket))
    bucket_last = rows.groupBy("user_key", "bucket").agg(
        F.max_by("valid_to", F.struct("ordered_at", "row_id")).alias("bucket_last")
    )
    across = Window.partitionBy("user_key").orderBy("bucket")
    bucket_prev = bucket_last.select(
        "user_key", "bucket", F.lag("bucket_last").over(across).alias("prev_bucket_last")
    )
    joined = rows.join(bucket_prev, ["user_key", "bucket"], "left")
    return joined.select(
        "row_id",
        F.col("user_key").alias("email"),
        "ordered_at",
        "valid_to",
        F.coalesce(F.col("prev_in_bucket"), F.col("prev_bucket_last")).alias("prev_valid_to"),
    )


def resubscriptions(billing: DataFrame, min_gap_days: int = 1) -> DataFrame:
    """Orders whose gap after the previous order's end exceeds min_gap_days whole days."""
    prev = previous_orders(billing).filter(F.col("prev_valid_to").isNotNull())
    gap = whole_days(F.col("prev_valid_to").cast("timestamp_ntz"), F.col("ordered_at"))
    return prev.select(
        "row_id", "email", "ordered_at", "prev_valid_to", gap.cast("bigint").alias("gap_days")
    ).filter(F.col("gap_days") > min_gap_days)


def _resubscriptions_sql() -> str:
    from subpulse.operators.cleaning import with_clean

    return with_clean("""
SELECT row_id, email, ordered_at, prev_valid_to, gap_days FROM (
  SELECT row_id, coalesce(email, '') AS email, ordered_at,
         lag(valid_to) OVER (PARTITION BY coalesce(email, '') ORDER BY ordered_at, row_id) AS prev_valid_to,
         CAST(trunc((epoch(ordered_at) - epoch(CAST(lag(valid_to) OVER (PARTITION BY coalesce(email, '') ORDER BY ordered_at, row_id) AS TIMESTAMP))) / 86400) AS BIGINT) AS gap_days
  FROM billing_clean
  WHERE tier IS DISTINCT FROM 'VPN' AND ordered_at IS NOT NULL AND valid_to IS NOT NULL
) x WHERE prev_valid_to IS NOT NULL AND gap_days > 1
""")


RESUBSCRIPTIONS_SQL = _resubscriptions_sql()
