"""What changed between two exports of the order sheet, and how that restates each month's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions.timeparse import validity_start
from subpulse.operators.cleaning import parse_amount
from subpulse.sources.storage import write_version

ADDED, REMOVED = "added", "removed"


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two exports has, marked in the column `change`, in as many copies as were added or removed.

    Rows are compared by every column but row_id, so sorting the sheet anew changes nothing, and null equals only null.
    An altered row is one removed and one added.
    """
    columns = [c for c in after.columns if c != "row_id"]
    both = before.select(*columns, F.lit(-1).alias("copies")).unionByName(after.select(*columns, F.lit(1).alias("copies")))
    # Hardly any rows of one file are equal, so they are gathered before they are counted; counts per file would only fill memory.
    counts = both.repartition(*columns).groupBy(*columns).agg(F.sum("copies").alias("copies")).filter(F.col("copies") != 0)
    change = F.when(F.col("copies") > 0, ADDED).otherwise(REMOVED)
    # One row per copy; a sequence is never empty here.
    return counts.select(*columns, change.alias("change"), F.explode(F.sequence(F.lit(1), F.abs("copies"))).alias("copy")).drop("copy")


def snapshot_changes(spark: SparkSession, before: DataFrame, after: DataFrame, out: str) -> DataFrame:
    """Write every added and removed order row to a change table under `out`, and return the months they restate.

    Per month in which an order starts: rows added and removed, and the revenue of all its orders before and after.
    Rows without a readable start have the month null.  revenue counts every readable amount, refunds included.
    """
    month = F.trunc(validity_start(F.col("validity")), "month").alias("month")
    changes = spark.read.schema(changed_rows(before, after).schema).parquet(write_version(spark, changed_rows(before, after), out))
    none, nothing = F.lit(0).cast("bigint"), F.lit(None).cast("decimal(18,2)")
    parts = [
        changes.select(month, (F.col("change") == ADDED).cast("bigint").alias("added"), (F.col("change") == REMOVED).cast("bigint").alias("removed"), nothing.alias("revenue_before"), nothing.alias("revenue_after")),
        before.select(month, none.alias("added"), none.alias("removed"), parse_amount(F.col("amount")).alias("revenue_before"), nothing.alias("revenue_after")),
        after.select(month, none.alias("added"), none.alias("removed"), nothing.alias("revenue_before"), parse_amount(F.col("amount")).alias("revenue_after")),
    ]
    totals = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("month").agg(
        F.sum("added").alias("added"), F.sum("removed").alias("removed"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("revenue_before", "revenue_after")],
    )
    return totals.filter(F.col("added") + F.col("removed") > 0).orderBy("month")
