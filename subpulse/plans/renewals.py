"""Customers whose subscription is about to end, with the chance that they do not renew.

The chance is measured, not assumed: the same list is drawn up for earlier
dates whose outcome is known by now, and customers with as many orders and
as long a subscription lapsed at a certain rate then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.operators.customers import paid_orders
from subpulse.settings import DEFAULTS, as_datetime

NOTICE_DAYS = 30  # a subscription is listed when it ends within this many days
GRACE_DAYS = 30  # and has lapsed when no order follows within this many days of its end
PAST_LISTS = 6
MOST_ORDERS = 12  # customers with more orders count as having this many
LENGTHS = (45, 120)  # days up to which a subscription counts as monthly, as quarterly; longer ones are yearly
PRIOR_CUSTOMERS = 10  # weight of the overall rate in the rate of a small group


def _stratum(orders: Column, days: Column) -> Column:
    length = F.when(days <= LENGTHS[0], 0).when(days <= LENGTHS[1], 1).otherwise(2)
    return (length * MOST_ORDERS + F.least(orders, F.lit(MOST_ORDERS)) - 1).cast("bigint")


def ending_subscriptions(known: DataFrame, dates: list[dt.datetime]) -> DataFrame:
    """Per date and email: a subscription that ends within NOTICE_DAYS, its stratum and whether it lapsed.

    One aggregation with a row per customer serves all dates, and it combines map-side.  `lapsed` holds for dates whose
    grace has passed.
    """
    facts, lists = [], []
    for n, date in enumerate(dates):
        at = F.lit(date).cast("timestamp_ntz")
        before = F.col("ordered_at") < at
        found = {
            "last_end": F.max(F.when(before, F.col("valid_to"))),
            "last_start": F.max(F.when(before, F.col("valid_from"))),
            "orders": F.count_if(before),
            "next_order": F.min(F.when(~before, F.col("ordered_at"))),
        }
        facts += [value.alias(f"{name}_{n}") for name, value in found.items()]
        lists.append(F.struct(at.alias("at"), *[F.col(f"{name}_{n}").alias(name) for name in found]))
    customers = known.groupBy("email").agg(*facts).select("email", F.inline(F.array(*lists)))
    day = F.to_date("at")
    renewed = F.col("next_order") < F.date_add("last_end", GRACE_DAYS + 1).cast("timestamp_ntz")
    return customers.filter(F.col("last_end").between(day, F.date_add(day, NOTICE_DAYS))).select(
        "at", "email", "last_end",
        _stratum(F.col("orders"), F.datediff("last_end", "last_start")).alias("stratum"),
        (~F.coalesce(renewed, F.lit(False))).alias("lapsed"),
    )


def lapse_rates(spark: SparkSession, past: DataFrame) -> DataFrame:
    """The share that lapsed in every stratum, drawn towards the overall share where few customers are known.

    Without any past customer every rate is one half.
    """
    counts = past.groupBy("stratum").agg(F.count(F.lit(1)).alias("listed"), F.count_if("lapsed").alias("lapses"))
    strata = spark.range((len(LENGTHS) + 1) * MOST_ORDERS).withColumnRenamed("id", "stratum")
    everyone = Window.partitionBy(F.lit(0))  # a few dozen strata
    filled = strata.join(counts, "stratum", "left").na.fill(0)
    overall = (F.sum("lapses").over(everyone) + 1) / (F.sum("listed").over(everyone) + 2)
    return filled.select(
        "stratum", ((F.col("lapses") + PRIOR_CUSTOMERS * overall) / (F.col("listed") + PRIOR_CUSTOMERS)).alias("risk")
    )


def renewal_risk(billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Customers whose subscription ends within 30 days of as_of, with their estimated risk of not renewing (0 to 1).

    Only orders placed before as_of are used.
    """
    now = as_datetime(as_of)
    known = paid_orders(billing).filter(F.col("ordered_at") < F.lit(now).cast("timestamp_ntz"))
    settled = now - dt.timedelta(days=NOTICE_DAYS + GRACE_DAYS + 1)
    earlier = [settled - dt.timedelta(days=NOTICE_DAYS * n) for n in range(PAST_LISTS)]
    listed = ending_subscriptions(known, [now, *earlier])
    today = F.col("at") == F.lit(now).cast("timestamp_ntz")
    rates = lapse_rates(billing.sparkSession, listed.filter(~today))
    return listed.filter(today).join(F.broadcast(rates), "stratum").select("email", "last_end", "risk")
