"""The renewal list names the right customers, knows nothing of the future and ranks lapses first."""

import os

from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.operators.customers import paid_orders
from subpulse.plans.periods import Period
from subpulse.plans.renewals import renewal_risk
from subpulse.workspace import Workspace
from tests.conftest import data_root

AS_OF = "2024-07-01 00:00:00"


def test_list_and_ranking(spark):
    billing = Workspace(spark, os.path.join(data_root(), "sf0.1")).billing
    got = {r.email: r for r in renewal_risk(billing, AS_OF).collect()}
    orders = paid_orders(billing).select("email", "ordered_at", "valid_to").toPandas()
    known = orders[orders.ordered_at < AS_OF].dropna(subset=["valid_to"]).groupby("email").valid_to.max()
    day = Period.of(AS_OF[:10], "2024-07-31")
    assert {e: r.last_end for e, r in got.items()} == {e: d for e, d in known.items() if day.start <= d <= day.end}

    later = orders[orders.ordered_at >= AS_OF].groupby("email").ordered_at.min().to_dict()
    renewed = {e: e in later and (later[e].date() - r.last_end).days <= 30 for e, r in got.items()}
    lapsed_risks = [r.risk for e, r in got.items() if not renewed[e]]
    kept_risks = [r.risk for e, r in got.items() if renewed[e]]
    wins = sum((a > b) + (a == b) / 2 for a in lapsed_risks for b in kept_risks)
    share = wins / (len(lapsed_risks) * len(kept_risks))
    assert share >= 0.55, share


def test_later_orders_change_nothing(spark):
    billing = Workspace(spark, os.path.join(data_root(), "odd")).billing
    past = billing.filter(F.col("ordered_at") < AS_OF)
    assert sorted(map(tuple, renewal_risk(billing, AS_OF).collect())) == sorted(map(tuple, renewal_risk(past, AS_OF).collect()))


def test_without_history(spark):
    order = spark.createDataFrame([("a", "2024-06-20", "2024-07-20")], "email string, f string, t string").select(
        "email", F.lit(rules.PLAN_TIERS[0]).alias("tier"), F.lit(5).cast("decimal(18,2)").alias("amount"),
        F.col("f").cast("timestamp_ntz").alias("ordered_at"), F.col("f").cast("date").alias("valid_from"), F.col("t").cast("date").alias("valid_to"),
    )
    assert [r.risk for r in renewal_risk(order, AS_OF).collect()] == [0.5]
    assert renewal_risk(order.limit(0), AS_OF).count() == 0


def test_month_presets():
    assert Period.month("2024-07-10", -1) == Period.of("2024-06-01", "2024-06-30")
    assert Period.month("2024-07-10") == Period.of("2024-07-01", "2024-07-10")
    assert Period.month("2024-01-31", -1) == Period.of("2023-12-01", "2023-12-31")
    assert Period.month("2024-12-05", 1).days == 0
