"""Properties that hold whatever the data: conservation, partitioning, brute-force agreement."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from subpulse import jobs
from subpulse.operators import revenue, winback
from subpulse.operators.stats import exact_median
from subpulse.workspace import Workspace
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 10.0], [5.0], [2.0, 2.0, 2.0, 9.0, 9.0], []])
def test_exact_median_small(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = exact_median(df, "v").first()["median"]
    assert got == (float(np.median(values)) if values else None)


def test_exact_median_random(spark):
    rnd = random.Random(7)
    values = [float(round(rnd.choice([0, 12, 15, 27.36, 45]) * rnd.randint(1, 40), 2)) for _ in range(5001)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    assert exact_median(df, "v").first()["median"] == pytest.approx(float(np.median(values)))


def test_winback_lag_matches_plain_window(spark):
    # Made-up orders: one hot customer with many orders inside the same hours, plus ordinary customers.
    rnd = random.Random(3)
    rows = []
    rid = 0
    base = dt.datetime(2023, 1, 1)
    for email, n in [("hot@example.test", 400), ("a@example.test", 5), ("b@example.test", 3), ("", 20)]:
        for _ in range(n):
            rid += 1
            t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 30))
            end = (t + dt.timedelta(days=rnd.randint(0, 40))).date()
            rows.append((rid, email, t, end, "ベーシック"))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "row_id bigint, email string, ordered_at timestamp_ntz, valid_to date, tier string")
    got = {r["row_id"]: r["prev_valid_to"] for r in winback.previous_orders(df).collect()}
    w = Window.partitionBy("email").orderBy("ordered_at", "row_id")
    want = {r["row_id"]: r["p"] for r in df.select("row_id", F.lag("valid_to").over(w).alias("p")).collect()}
    assert got == want


def test_mrr_allocates_n_plus_one_over_n(spark, small):
    ws = Workspace(spark, small)
    eligible = ws.billing.filter((F.col("amount") > 0) & (F.col("valid_to") > F.col("valid_from")))
    n = F.datediff("valid_to", "valid_from")
    expect = eligible.agg(
        F.sum(F.col("amount").cast("double")).alias("plain"),
        F.sum(F.col("amount").cast("double") * (n + 1) / n).alias("extended"),
    ).first()
    standard = revenue.mrr_by_month(ws.billing).agg(F.sum("mrr")).first()[0]
    conserved = revenue.mrr_by_month(ws.billing, conserve=True).agg(F.sum("mrr")).first()[0]
    assert standard == pytest.approx(expect["extended"], rel=1e-9)
    assert conserved == pytest.approx(expect["plain"], rel=1e-9)


def test_results_survive_repartitioning(spark, small):
    before = sorted(jobs.user_ltv(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.user_ltv(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_histograms_and_funnel_add_up(spark, small):
    users = jobs.user_ltv(spark, small).count()
    assert jobs.order_count_histogram(spark, small).agg(F.sum("users")).first()[0] == users
    for r in jobs.monetization_funnel(spark, small).collect():
        assert r["new_users"] + r["renewals"] == r["ordering_users"]
    bands = jobs.churn_tenure_histogram(spark, small).collect()
    assert [b["position"] for b in bands] == [1, 2, 3, 4, 5]
    assert len(jobs.resubscription_by_gap(spark, small).collect()) == 6


def test_joins_keep_row_counts(spark, small):
    ws = Workspace(spark, small)
    from subpulse.operators.cleaning import billing_typed

    assert ws.billing.count() == billing_typed(ws.raw["billing_orders"]).count()


def test_no_python_evaluation_in_plans(spark, small):
    names = ["billing_clean", "user_ltv", "plan_user_stats", "resubscriptions", "ltv_summary", "period_kpi_board",
             "monthly_kpi_history", "channel_performance", "mrr_vs_lump_sum"]
    for name in names:
        plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
