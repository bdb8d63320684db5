"""Distinct customers of any period, from small sketches that are stored for each day.

Distinct counts of single days cannot be added up, for a customer may order on several of them.  Sketches can: those of
the days in a period are merged, so a dashboard gets the count of any period without reading the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.operators.cleaning import user_key
from subpulse.plans.geography import DROPPED_COUNTRY
from subpulse.plans.periods import Period
from subpulse.sources.storage import MONTH_PARTITION, new_stamp, write_months

#: A sketch has 2^PRECISION registers, for a standard error below 1 % and at most some 10 KB a day and country.
PRECISION = 14


def daily_sketches(billing: DataFrame) -> DataFrame:
    """A HyperLogLog sketch of the ordering customers for each first day of validity and country.

    Orders without such a day are in no period and have no sketch.  Rows without an address count as one customer.
    """
    # The sketch passes over empty strings, which stand for a missing address, but not over their hashes.
    customer = F.xxhash64(user_key(F.col("email")))
    dated = billing.filter(F.col("valid_from").isNotNull() & (F.col("country") != DROPPED_COUNTRY))
    return dated.groupBy(F.col("valid_from").alias("day"), "country").agg(
        F.hll_sketch_agg(customer, PRECISION).alias("customers")
    )


def store_sketches(spark: SparkSession, sketches: DataFrame, base: str) -> DataFrame:
    """Write daily sketches as a new version under base, with a folder for each month, and return them as written."""
    path = f"{base.rstrip('/')}/{new_stamp()}"
    write_months(sketches, path, "day")
    return spark.read.schema(sketches.schema.add(MONTH_PARTITION, "date")).parquet(path)


def distinct_users(sketches: DataFrame, period: Period) -> DataFrame:
    """Approximate distinct ordering customers per country in the period and in the one before.

    Countries without orders in either have no row.
    """
    before = period.previous()
    merged = Period(before.start, period.end).rows(sketches, "day").groupBy("country").agg(*(
        F.hll_union_agg(F.when(p.has_day(F.col("day")), F.col("customers"))).alias(name)
        for name, p in (("users", period), ("previous_users", before))
    ))
    counts = (F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("bigint").alias(name) for name in ("users", "previous_users"))
    return merged.select("country", *counts).orderBy(F.desc("users"), "country")
