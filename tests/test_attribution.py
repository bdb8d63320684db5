"""The effect of removing a channel, against ways followed step by step, on made-up sign-ups and orders."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from subpulse.plans.attribution import channel_removal_effect

NO_ORDERS = "email string, ordered_at string"


def tables(spark, signups, orders):
    trials = spark.createDataFrame([(i, *s) for i, s in enumerate(signups)], "row_id long, email string, t string, channel string")
    billing = spark.createDataFrame(orders, NO_ORDERS).withColumns({
        "ordered_at": F.col("ordered_at").cast("timestamp_ntz"), "tier": F.lit("ベーシック"), "amount": F.lit(5).cast("decimal(18,2)"),
    })
    return trials.withColumn("created_at", F.col("t").cast("timestamp_ntz")), billing


def chance_to_pay(steps, removed=None):
    """Follow the chain of steps for long enough that nearly every way has ended."""
    at, paid = {"start": 1.0}, 0.0
    for _ in range(400):
        following = collections.defaultdict(float)
        for state, chance in at.items():
            for other, n in steps[state].items():
                following[other] += chance * n / sum(steps[state].values())
        paid += following.pop("paid", 0)
        following.pop("lost", 0)
        following.pop(removed, 0)
        at = following
    return paid


def test_effects_match_ways_followed_step_by_step(spark):
    draw = random.Random(5)
    signups, orders, steps = [], [], collections.defaultdict(collections.Counter)
    for i in range(300):
        way = [draw.choice("aabcd") for _ in range(draw.randint(1, 5))]
        signups += [(f"u{i}", f"2024-01-{10 + day} 08:00", c) for day, c in enumerate(way)]
        pays = draw.random() < (0.8 if "b" in way else 0.3)
        if pays:
            orders.append((f"u{i}", "2024-02-01"))
            signups.append((f"u{i}", "2024-03-01", "late"))  # after the order
        for a, b in zip(["start", *way], [*way, "paid" if pays else "lost"]):
            steps[a][b] += 1
    signups += [("paid before", "2024-01-05", "a"), ("u0", "2024-01-10 09:00", signups[0][2])]
    orders += [("paid before", "2023-12-31"), ("never signed up", "2024-01-01")]
    got = {r.channel: r for r in channel_removal_effect(*tables(spark, signups, orders)).collect()}
    whole = chance_to_pay(steps)
    assert {c: r.removal_effect for c, r in got.items()} == pytest.approx({c: 1 - chance_to_pay(steps, c) / whole for c in "abcd"})
    assert sum(r.credit for r in got.values()) == pytest.approx(1)
    assert got["a"].customers == len({e for e, t, c in signups if c == "a" and e != "paid before"})


def test_no_payers_and_no_signups(spark):
    trials, billing = tables(spark, [("x", "2024-01-01", "a")], [])
    assert [tuple(r) for r in channel_removal_effect(trials, billing).collect()] == [("a", 1, 0, 0)]
    assert channel_removal_effect(trials.limit(0), billing).collect() == []
