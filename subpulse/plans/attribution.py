"""What each channel adds when customers sign up through several before they pay."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subpulse.operators.cleaning import user_key
from subpulse.operators.customers import paid_orders

START, PAID, LOST = "start", "paid", "lost"


def channel_steps(trials: DataFrame, billing: DataFrame) -> DataFrame:
    """email, at (kind and channel) and next of every step of each customer's way from the first sign-up on.

    A way leads through the channels of the sign-ups, in order of time, up to the first paid order, and ends as paid or
    lost.  Sign-ups after that order are left out, and so are customers who had paid before they first signed up.  A
    channel counts once a day, so the way of one customer is no longer than the days and channels there are.
    """
    email = user_key(F.col("email")).alias("email")
    stops = trials.groupBy(email, F.to_date("created_at").alias("day"), "channel").agg(F.min("created_at").alias("at_time"), F.min("row_id").alias("row_id"))
    paid = paid_orders(billing).groupBy(email).agg(F.min("ordered_at").alias("paid_at"))
    in_order = Window.partitionBy("email").orderBy("at_time", "row_id")
    ways = (
        stops.join(paid, "email", "left")
        .filter(F.col("paid_at").isNull() | (F.col("at_time") <= F.col("paid_at")))
        .select(
            "email", F.struct(F.lit("channel").alias("kind"), "channel").alias("at"), F.row_number().over(in_order).alias("place"),
            F.lead("channel").over(in_order).alias("following"), F.col("paid_at").isNotNull().alias("pays"),
        )
    )

    def end(kind):
        return F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("channel"))

    onward = F.when(F.col("following").isNotNull(), F.struct(F.lit("channel").alias("kind"), F.col("following").alias("channel")))
    step = F.struct("at", onward.alias("next"))
    last = F.struct("at", F.when(F.col("pays"), end(PAID)).otherwise(end(LOST)).alias("next"))
    first = F.struct(end(START).alias("at"), F.col("at").alias("next"))
    here = F.when(F.col("following").isNotNull(), step).otherwise(last)
    steps = F.when(F.col("place") == 1, F.array(first, here)).otherwise(F.array(here))
    return ways.select("email", F.inline(steps))


def channel_removal_effect(trials: DataFrame, billing: DataFrame) -> DataFrame:
    """Per channel, the share of paying customers that would be lost without it.

    The steps of all customers make a Markov chain that ends in paid or lost.  Without a channel, every way that reaches
    it is lost.  removal_effect is the part of the chance to pay that goes with it, credit the channel's part of all such
    effects, and customers those who signed up through it on their way.

    Only the numbers of steps between channels go to one task: one row per pair of channels that follow each other.
    """
    steps = channel_steps(trials, billing)
    counts = steps.groupBy("at", "next").agg(F.count(F.lit(1)).alias("n"))
    names = ["kind", "channel", "next_kind", "next_channel", "n"]
    flat = counts.select(F.col("at.kind").alias("kind"), F.col("at.channel").alias("channel"), F.col("next.kind").alias("next_kind"), F.col("next.channel").alias("next_channel"), "n")

    def effects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=names), *(f for f in frames if len(f))])
        channels = sorted(rows.channel[rows.kind == "channel"].unique())
        if not channels:
            return
        number = {c: i + 1 for i, c in enumerate(channels)}
        moves, pays = np.zeros((len(channels) + 1,) * 2), np.zeros(len(channels) + 1)
        for kind, channel, next_kind, next_channel, n in rows.itertuples(index=False):
            at = number[channel] if kind == "channel" else 0
            if next_kind == "channel":
                moves[at, number[next_channel]] += n
            elif next_kind == PAID:
                pays[at] += n
        leaving = np.bincount([number.get(c, 0) for c in rows.channel], rows.n.astype(float), len(pays))
        # visits[i, j]: how often a way from i is expected to come to j.
        visits = np.linalg.inv(np.eye(len(pays)) - moves / leaving[:, None])
        chance = visits @ (pays / leaving)
        reached = visits[0] / np.diag(visits)
        effect = (reached * chance / chance[0] if chance[0] > 0 else np.zeros(len(pays)))[1:]
        yield pd.DataFrame({"channel": channels, "removal_effect": effect, "credit": effect / effect.sum() if effect.sum() > 0 else effect})

    result = flat.coalesce(1).mapInPandas(effects, "channel string, removal_effect double, credit double")
    passed = steps.filter(F.col("at.kind") == "channel").groupBy(F.col("at.channel").alias("channel")).agg(F.count_distinct("email").alias("customers"))
    return result.join(passed, "channel").select("channel", "customers", "removal_effect", "credit").orderBy(F.desc("removal_effect"), "channel")
