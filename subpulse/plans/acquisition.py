"""Acquisition reports: ads, site traffic, trials, conversions and channels.

Inputs are the cleaned tables (ads_clean, web_clean, trials_clean,
billing_clean).  Two-period reports scan the union of both periods once,
tag each row and aggregate by period; a two-row period table guarantees a
row for an empty period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.functions.mathx import pct, ratio, round1
from subpulse.operators.cleaning import user_key
from subpulse.operators.customers import paid_orders
from subpulse.plans.periods import CURRENT, PREVIOUS, Period, per_period, tag_periods
from subpulse.settings import DEFAULTS

OWN = "own"
AGENCY = "agency"


def _sum0(col: str, typ: str = "bigint"):
    return F.coalesce(F.sum(col), F.lit(0).cast(typ))


def ad_totals(ads: DataFrame, period: Period) -> DataFrame:
    """impressions, clicks and cost per tagged period."""
    return tag_periods(ads, "date", period).groupBy("period").agg(
        _sum0("impressions").alias("impressions"),
        _sum0("clicks").alias("clicks"),
        _sum0("cost", "decimal(28,2)").alias("cost"),
    )


def ad_efficiency(spark: SparkSession, ads: DataFrame, period: Period) -> DataFrame:
    """Reach, clicks, spend, CTR and CPC for the period and the one before."""
    out = per_period(spark, ad_totals(ads, period), {"impressions": 0, "clicks": 0, "cost": 0})
    return out.select(
        "period", "impressions", "clicks", "cost",
        pct(F.col("clicks"), F.col("impressions")).alias("ctr"),
        ratio(F.col("cost"), F.col("clicks")).alias("cpc"),
    )


def site_performance(spark: SparkSession, web: DataFrame, period: Period) -> DataFrame:
    """Sessions by page type, LP share, engagement, duration and CTA rate."""
    lp = F.col("page_type") == "LP"
    other = F.col("page_type") == "Other"
    agg = tag_periods(web, "date", period).groupBy("period").agg(
        _sum0("sessions").alias("total_sessions"),
        F.coalesce(F.sum(F.when(lp, F.col("sessions"))), F.lit(0).cast("bigint")).alias("lp_sessions"),
        F.coalesce(F.sum(F.when(other, F.col("sessions"))), F.lit(0).cast("bigint")).alias("other_sessions"),
        F.avg(F.when(lp, F.col("engagement_rate"))).alias("lp_engagement"),
        F.avg(F.when(other, F.col("engagement_rate"))).alias("other_engagement"),
        F.avg(F.when(lp, F.col("avg_session_duration"))).alias("lp_duration"),
        F.avg(F.when(other, F.col("avg_session_duration"))).alias("other_duration"),
        F.coalesce(F.sum(F.when(lp, F.col("form_cta_clicks"))), F.lit(0).cast("bigint")).alias("cta_clicks"),
    )
    out = per_period(spark, agg, {
        "total_sessions": 0, "lp_sessions": 0, "other_sessions": 0, "lp_engagement": 0.0,
        "other_engagement": 0.0, "lp_duration": 0.0, "other_duration": 0.0, "cta_clicks": 0,
    })
    return out.select(
        "period", "total_sessions", "lp_sessions", "other_sessions",
        pct(F.col("lp_sessions"), F.col("total_sessions")).alias("lp_share"),
        "lp_engagement", "other_engagement", "lp_duration", "other_duration", "cta_clicks",
        pct(F.col("cta_clicks"), F.col("lp_sessions")).alias("cta_rate"),
    )


def device_sessions(web: DataFrame, period: Period) -> DataFrame:
    """LP sessions per device in the period with each device's share."""
    lp = period.rows(web, "date").filter(F.col("page_type") == "LP")
    per_device = lp.groupBy("device").agg(_sum0("sessions").alias("sessions"))
    # A handful of devices is left, so one task can total them.
    total = F.sum("sessions").over(Window.partitionBy())
    return per_device.select("device", "sessions", pct(F.col("sessions"), total).alias("share"))


def trial_counts(trials: DataFrame, period: Period) -> DataFrame:
    return tag_periods(trials, "created_at", period, "time").groupBy("period").agg(F.count(F.lit(1)).alias("trials"))


def order_row_counts(billing: DataFrame, period: Period) -> DataFrame:
    return tag_periods(billing, "valid_from", period).groupBy("period").agg(F.count(F.lit(1)).alias("order_rows"))


def conversion_kpis(spark: SparkSession, ads: DataFrame, trials: DataFrame, billing: DataFrame, period: Period) -> DataFrame:
    """Trial rows, order rows, click-to-trial rate and cost per trial, per period."""
    agg = (
        trial_counts(trials, period)
        .join(order_row_counts(billing, period), "period", "full")
        .join(ad_totals(ads, period).select("period", "clicks", "cost"), "period", "full")
    )
    out = per_period(spark, agg, {"trials": 0, "order_rows": 0, "clicks": 0, "cost": 0})
    return out.select(
        "period", "trials", "order_rows", "clicks", "cost",
        pct(F.col("trials"), F.col("clicks")).alias("cvr"),
        ratio(F.col("cost"), F.col("trials")).alias("cpa"),
    )


def _window_days(days: int):
    return F.expr(f"INTERVAL {int(days)} DAYS")


def trial_conversions(
    trials: DataFrame, billing: DataFrame, period: Period, window_days: int = DEFAULTS.conversion_window_days
) -> DataFrame:
    """Forward conversion of each email's first in-period trial row.

    The first trial row and the first in-period paid order are grouped
    aggregations per email (combined map-side); the interval test runs
    after the one-row-per-email join.
    """
    first_trial = (
        trials.filter(period.has_time(F.col("created_at")))
        .groupBy(user_key(F.col("email")).alias("email"))
        .agg(F.min_by(F.struct("row_id", "created_at", "channel"), "row_id").alias("t"))
        .select("email", "t.row_id", "t.created_at", "t.channel")
    )
    first_paid = (
        paid_orders(billing)
        .filter(period.has_time(F.col("ordered_at")))
        .groupBy(user_key(F.col("email")).alias("email"))
        .agg(F.min("ordered_at").alias("first_paid_order"))
    )
    joined = first_trial.join(first_paid, "email", "left")
    created, paid = F.col("created_at"), F.col("first_paid_order")
    converted = (paid >= created) & (paid <= created + _window_days(window_days))
    return joined.select(
        "email", "row_id", "created_at", "channel", "first_paid_order",
        F.coalesce(converted, F.lit(False)).alias("converted"),
    )


def first_trial_time(trials: DataFrame) -> DataFrame:
    """created_at of each email's first trial row of all time (smallest row_id)."""
    return trials.groupBy(user_key(F.col("email")).alias("email")).agg(
        F.min_by("created_at", "row_id").alias("trial_created_at")
    )


def _payers(billing_rows: DataFrame, trials: DataFrame, keys, window_days: int) -> DataFrame:
    first_order = (
        billing_rows.groupBy(*keys, user_key(F.col("email")).alias("email"))
        .agg(F.min_by(F.struct("row_id", "ordered_at"), "row_id").alias("o"))
        .select(*keys, "email", "o.row_id", "o.ordered_at")
    )
    joined = first_order.join(first_trial_time(trials), "email", "left")
    o, t = F.col("ordered_at"), F.col("trial_created_at")
    is_new = (t >= o - _window_days(window_days)) & (t <= o)
    return joined.withColumn("is_new", F.coalesce(is_new, F.lit(False)))


def payer_conversions(
    billing: DataFrame, trials: DataFrame, period: Period, window_days: int = DEFAULTS.conversion_window_days
) -> DataFrame:
    """Backward conversion of each email ordering in the period."""
    rows = billing.filter(period.has_time(F.col("ordered_at")))
    return _payers(rows, trials, [], window_days).select("email", "row_id", "ordered_at", "trial_created_at", "is_new")


def monetization_funnel(
    spark: SparkSession, billing: DataFrame, trials: DataFrame, period: Period,
    window_days: int = DEFAULTS.conversion_window_days,
) -> DataFrame:
    """Ordering customers split into new conversions and renewals, per period."""
    rows = tag_periods(billing, "ordered_at", period, "time")
    payers = _payers(rows, trials, ["period"], window_days).groupBy("period").agg(
        F.count(F.lit(1)).alias("ordering_users"),
        F.count_if("is_new").alias("new_users"),
    )
    agg = payers.join(trial_counts(trials, period).withColumnRenamed("trials", "trial_rows"), "period", "full")
    out = per_period(spark, agg, {"ordering_users": 0, "new_users": 0, "trial_rows": 0})
    return out.select(
        "period", "ordering_users", "new_users",
        (F.col("ordering_users") - F.col("new_users")).alias("renewals"),
        "trial_rows",
        pct(F.col("new_users"), F.col("trial_rows")).alias("conversion_rate"),
    )


def _channel_share(channel, trials=0, payers=0, revenue=0, first_trials=0, converted=0):
    """What one customer adds to a channel."""
    counts = {"trials": trials, "payers": payers, "first_trials": first_trials, "converted": converted}
    columns = [(F.lit(x) if isinstance(x, int) else x).cast("bigint").alias(name) for name, x in counts.items()]
    money = (F.lit(revenue) if isinstance(revenue, int) else revenue).cast("decimal(28,2)")
    return F.struct(channel.alias("channel"), *columns, money.alias("revenue"))


def channel_performance(
    trials: DataFrame, billing: DataFrame, period: Period, window_days: int = DEFAULTS.conversion_window_days
) -> DataFrame:
    """Per channel: trial rows, paying customers, revenue and conversion rate.

    Each table is read once and brought to one row per customer.  Only then do orders meet the customer's channel, that
    of the first trial row of all time; a conversion counts for the channel of the first trial row in the period.
    """
    signed_up = period.has_time(F.col("created_at"))
    signups = (
        trials.groupBy(user_key(F.col("email")).alias("email"), "channel")
        .agg(
            F.min("row_id").alias("row_id"),
            F.count_if(signed_up).alias("trials"),
            F.min(F.when(signed_up, F.col("row_id"))).alias("period_row"),
            F.min_by("created_at", F.when(signed_up, F.col("row_id"))).alias("created_at"),
        )
        .groupBy("email")
        .agg(F.sort_array(F.collect_list(F.struct("row_id", "channel", "trials", "period_row", "created_at"))).alias("signups"))
    )
    valid, ordered = period.has_day(F.col("valid_from")), period.has_time(F.col("ordered_at"))
    payments = (
        paid_orders(billing).filter(valid | ordered)
        .groupBy(user_key(F.col("email")).alias("email"))
        .agg(
            F.max(F.when(valid, 1).otherwise(0)).alias("payers"),
            F.sum(F.when(valid, F.col("amount"))).alias("revenue"),
            F.min(F.when(ordered, F.col("ordered_at"))).alias("paid_at"),
        )
    )
    first = F.array_min(F.transform("signups", lambda s: F.when(
        s["period_row"].isNotNull(), F.struct(s["period_row"], s["created_at"].alias("at"), s["channel"].alias("channel"))
    )))
    in_time = (F.col("paid_at") >= first["at"]) & (F.col("paid_at") <= first["at"] + _window_days(window_days))
    shares = F.concat(
        F.coalesce(F.transform("signups", lambda s: _channel_share(s["channel"], trials=s["trials"])), F.array()),
        F.array(
            _channel_share(
                F.coalesce(F.get("signups", F.lit(0))["channel"], F.lit(rules.SUPPORT_SITE)),
                payers=F.coalesce("payers", F.lit(0)), revenue=F.coalesce("revenue", F.lit(0)),
            ),
            _channel_share(
                first["channel"], first_trials=first.isNotNull().cast("int"), converted=F.coalesce(in_time, F.lit(False)).cast("int")
            ),
        ),
    )
    totals = (
        signups.join(payments, "email", "full").select(F.inline(shares))
        .filter((F.col("trials") > 0) | (F.col("payers") > 0) | (F.col("first_trials") > 0))
        .groupBy("channel").agg(*[F.sum(c).alias(c) for c in ("trials", "payers", "revenue", "first_trials", "converted")])
    )
    return totals.select(
        "channel", "trials", "payers",
        round1(F.col("revenue").cast("double")).alias("revenue"),
        round1(F.coalesce(pct(F.col("converted"), F.col("first_trials")), F.lit(0.0))).alias("conversion_rate"),
    ).orderBy(F.desc("trials"), F.asc("channel"))


def agency_performance(trials: DataFrame, billing: DataFrame, period: Period) -> DataFrame:
    """channel_performance restricted to reseller agencies."""
    return channel_performance(trials, billing, period).filter(~F.col("channel").isin(rules.OWN_CHANNELS))


def own_vs_agency(spark: SparkSession, trials: DataFrame, billing: DataFrame, period: Period) -> DataFrame:
    """Trial rows and distinct payers of own channels against agencies, per period."""
    side = F.when(rules.is_own(F.col("channel")), F.lit(OWN)).otherwise(F.lit(AGENCY))
    t = tag_periods(trials, "created_at", period, "time").groupBy("period", side.alias("side")).agg(
        F.count(F.lit(1)).alias("trials")
    )
    p = (
        tag_periods(paid_orders(billing), "valid_from", period)
        .groupBy("period", side.alias("side"))
        .agg(F.count_distinct(user_key(F.col("email"))).alias("payers"))
    )
    grid = spark.range(4).select(
        F.when(F.col("id") < 2, F.lit(CURRENT)).otherwise(F.lit(PREVIOUS)).alias("period"),
        F.when(F.col("id") % 2 == 0, F.lit(OWN)).otherwise(F.lit(AGENCY)).alias("side"),
        F.col("id").alias("pos"),
    )
    out = F.broadcast(grid).join(t, ["period", "side"], "left").join(p, ["period", "side"], "left")
    return out.select(
        "period", "side",
        F.coalesce(F.col("trials"), F.lit(0).cast("bigint")).alias("trials"),
        F.coalesce(F.col("payers"), F.lit(0).cast("bigint")).alias("payers"),
        "pos",
    ).orderBy("pos").drop("pos")


def acquisition_funnel(spark: SparkSession, ads: DataFrame, web: DataFrame, trials: DataFrame, period: Period) -> DataFrame:
    """Impressions to trials in five stages with step rates and drop-offs.

    Each table is aggregated once; the one-row totals are unioned into the
    five stages, so no table is scanned twice.
    """

    def stages(df: DataFrame, items) -> DataFrame:
        agg = df.agg(*[e.cast("bigint").alias(name) for _, name, e in items])
        rows = F.array(*[
            F.struct(F.lit(pos).alias("position"), F.lit(name).alias("stage"), F.col(name).alias("value"))
            for pos, name, _ in items
        ])
        return agg.select(F.inline(rows))

    a = period.rows(ads, "date")
    lp = period.rows(web, "date").filter(F.col("page_type") == "LP")
    t = trials.filter(period.has_time(F.col("created_at")))
    rows = (
        stages(a, [(1, "impressions", _sum0("impressions")), (2, "clicks", _sum0("clicks"))])
        .unionByName(stages(lp, [(3, "lp_sessions", _sum0("sessions")), (4, "cta_clicks", _sum0("form_cta_clicks"))]))
        .unionByName(stages(t, [(5, "trials", F.count(F.lit(1)))]))
    )
    prior = F.lag("value").over(Window.orderBy("position"))
    rate = F.when(F.col("position") == 1, F.lit(None).cast("double")).otherwise(pct(F.col("value"), prior))
    out = rows.withColumn("rate", rate)
    return out.select(
        "position", "stage", "value", "rate",
        (F.lit(100.0) - F.col("rate")).alias("drop"),
        (F.col("rate") > 10).alias("healthy"),
    ).orderBy("position")


def cac_vs_ltv(
    spark: SparkSession, ads: DataFrame, billing: DataFrame, trials: DataFrame, period: Period,
    users: DataFrame, fx: float = DEFAULTS.fx,
) -> DataFrame:
    """Acquisition cost of the period against all-time lifetime value.

    The three inputs are one-row aggregates (ad cost, new conversions, mean
    value and repeater tenure), each bound as a single scalar subquery.
    """
    cost = period.rows(ads, "date").agg(_sum0("cost", "decimal(28,2)")).scalar()
    rows = billing.filter(period.has_time(F.col("ordered_at")))
    new_users = _payers(rows, trials, [], DEFAULTS.conversion_window_days).agg(F.count_if("is_new")).scalar()
    value = users.agg(
        F.struct(
            ratio(F.sum("ltv"), F.count(F.lit(1))).alias("avg_ltv"),
            F.coalesce(F.avg(F.when(F.col("is_repeater"), F.col("tenure_months"))), F.lit(0.0)).alias("tenure"),
        )
    ).scalar()
    avg_ltv = value.getField("avg_ltv")
    avg_tenure = value.getField("tenure")
    cac_jpy = ratio(cost, new_users)
    cac_usd = cac_jpy / F.lit(float(fx))
    monthly_value = avg_ltv / F.greatest(avg_tenure, F.lit(1.0))
    r = ratio(avg_ltv, cac_usd)
    return spark.range(1).select(
        cac_jpy.alias("cac_jpy"),
        cac_usd.alias("cac_usd"),
        avg_ltv.alias("avg_ltv"),
        r.alias("ratio"),
        F.when(r >= 3, F.lit("good")).when(r >= 1, F.lit("acceptable")).otherwise(F.lit("poor")).alias("grade"),
        ratio(cac_usd, monthly_value).alias("payback_months"),
    )


def channel_profile(trials: DataFrame, billing: DataFrame, top: int = 20) -> DataFrame:
    """The most common raw reseller values, and row counts per channel in both sheets."""
    agents = (
        trials.groupBy(F.col("agent").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc_nulls_first("value"))
        .limit(top)
        .select(F.lit("agent_top").alias("kind"), "value", "rows")
    )
    tch = trials.groupBy(F.col("channel").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("trial_channel").alias("kind"), "value", "rows"
    )
    och = billing.groupBy(F.col("channel").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("order_channel").alias("kind"), "value", "rows"
    )
    return agents.unionByName(tch).unionByName(och)


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.customers import with_customers
    from subpulse.plans.periods import sql_bounds

    b = sql_bounds(Period.of())
    periods = f"""
periods(period, ps, pe, pe1, ord) AS (VALUES ('current', {b['S']}, {b['E']}, {b['E1']}, 0),
                                            ('previous', {b['PS']}, {b['PE']}, {b['PE1']}, 1)),
ad_p AS (
  SELECT p.period, CAST(coalesce(sum(a.impressions), 0) AS BIGINT) AS impressions,
         CAST(coalesce(sum(a.clicks), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(a.cost), 0) AS DECIMAL(28,2)) AS cost
  FROM periods p LEFT JOIN ads_clean a ON a.date BETWEEN p.ps AND p.pe GROUP BY p.period
),
tr_p AS (
  SELECT p.period, count(t.row_id) AS trials
  FROM periods p LEFT JOIN trials_clean t ON t.created_at >= p.ps AND t.created_at < p.pe1 GROUP BY p.period
),
payer_rows AS (
  SELECT p.period, coalesce(b.email, '') AS email, arg_min(b.ordered_at, b.row_id) AS ordered_at, min(b.row_id) AS row_id
  FROM periods p JOIN billing_clean b ON b.ordered_at >= p.ps AND b.ordered_at < p.pe1 GROUP BY 1, 2
),
payer_conv AS (
  SELECT r.*, f.trial_created_at,
         coalesce(f.trial_created_at >= r.ordered_at - INTERVAL 30 DAY AND f.trial_created_at <= r.ordered_at, false) AS is_new
  FROM payer_rows r LEFT JOIN first_trial f ON f.user_key = r.email
),
funnel_p AS (
  SELECT p.period, count(c.email) AS ordering_users, CAST(count_if(c.is_new) AS BIGINT) AS new_users
  FROM periods p LEFT JOIN payer_conv c USING (period) GROUP BY p.period
),
trial_conv AS (
  SELECT t.email, t.row_id, t.created_at, t.channel, o.first_paid_order,
         coalesce(o.first_paid_order >= t.created_at AND o.first_paid_order <= t.created_at + INTERVAL 30 DAY, false) AS converted
  FROM (SELECT coalesce(email, '') AS email, min(row_id) AS row_id, arg_min(created_at, row_id) AS created_at,
               arg_min(channel, row_id) AS channel
        FROM trials_clean WHERE created_at >= {b['S']} AND created_at < {b['E1']} GROUP BY 1) t
  LEFT JOIN (SELECT coalesce(email, '') AS email, min(ordered_at) AS first_paid_order FROM paid
             WHERE ordered_at >= {b['S']} AND ordered_at < {b['E1']} GROUP BY 1) o USING (email)
),
chan AS (
  SELECT channel, coalesce(t.trials, 0) AS trials, coalesce(p.payers, 0) AS payers,
         round_even(coalesce(CAST(p.revenue AS DOUBLE), 0.0) * 10, 0) / 10 AS revenue,
         round_even(coalesce(c.rate, 0.0) * 10, 0) / 10 AS conversion_rate
  FROM (SELECT channel, count(*) AS trials FROM trials_clean WHERE created_at >= {b['S']} AND created_at < {b['E1']} GROUP BY 1) t
  FULL JOIN (SELECT channel, count(DISTINCT coalesce(email, '')) AS payers, sum(amount) AS revenue FROM paid
             WHERE valid_from BETWEEN {b['S']} AND {b['E']} GROUP BY 1) p USING (channel)
  FULL JOIN (SELECT channel, count_if(converted) / count(*) * 100.0 AS rate FROM trial_conv GROUP BY 1) c USING (channel)
)
"""
    own = "channel IN ('サポートサイト', '公式サイト')"
    return {
        "ad_efficiency": with_customers("""
SELECT period, impressions, clicks, cost,
       CASE WHEN impressions > 0 THEN 100.0 * clicks / impressions ELSE 0.0 END AS ctr,
       CASE WHEN clicks > 0 THEN CAST(cost AS DOUBLE) / clicks ELSE 0.0 END AS cpc
FROM ad_p""", periods),
        "site_performance": with_customers(f"""
SELECT p.period, CAST(coalesce(sum(w.sessions), 0) AS BIGINT) AS total_sessions,
       CAST(coalesce(sum(w.sessions) FILTER (w.page_type = 'LP'), 0) AS BIGINT) AS lp_sessions,
       CAST(coalesce(sum(w.sessions) FILTER (w.page_type = 'Other'), 0) AS BIGINT) AS other_sessions,
       CASE WHEN coalesce(sum(w.sessions), 0) > 0 THEN 100.0 * coalesce(sum(w.sessions) FILTER (w.page_type = 'LP'), 0) / sum(w.sessions) ELSE 0.0 END AS lp_share,
       coalesce(avg(w.engagement_rate) FILTER (w.page_type = 'LP'), 0.0) AS lp_engagement,
       coalesce(avg(w.engagement_rate) FILTER (w.page_type = 'Other'), 0.0) AS other_engagement,
       coalesce(avg(w.avg_session_duration) FILTER (w.page_type = 'LP'), 0.0) AS lp_duration,
       coalesce(avg(w.avg_session_duration) FILTER (w.page_type = 'Other'), 0.0) AS other_duration,
       CAST(coalesce(sum(w.form_cta_clicks) FILTER (w.page_type = 'LP'), 0) AS BIGINT) AS cta_clicks,
       CASE WHEN coalesce(sum(w.sessions) FILTER (w.page_type = 'LP'), 0) > 0
            THEN 100.0 * coalesce(sum(w.form_cta_clicks) FILTER (w.page_type = 'LP'), 0) / sum(w.sessions) FILTER (w.page_type = 'LP') ELSE 0.0 END AS cta_rate
FROM periods p LEFT JOIN web_clean w ON w.date BETWEEN p.ps AND p.pe GROUP BY p.period""", periods),
        "device_sessions": with_customers(f"""
SELECT device, CAST(sum(sessions) AS BIGINT) AS sessions,
       CASE WHEN sum(sum(sessions)) OVER () > 0 THEN 100.0 * sum(sessions) / sum(sum(sessions)) OVER () ELSE 0.0 END AS share
FROM web_clean WHERE page_type = 'LP' AND date BETWEEN {b['S']} AND {b['E']} GROUP BY device""", periods),
        "conversion_kpis": with_customers("""
SELECT p.period, t.trials, (SELECT count(*) FROM billing_clean WHERE valid_from BETWEEN p.ps AND p.pe) AS order_rows,
       a.clicks, a.cost,
       CASE WHEN a.clicks > 0 THEN 100.0 * t.trials / a.clicks ELSE 0.0 END AS cvr,
       CASE WHEN t.trials > 0 THEN CAST(a.cost AS DOUBLE) / t.trials ELSE 0.0 END AS cpa
FROM periods p JOIN tr_p t USING (period) JOIN ad_p a USING (period)""", periods),
        "trial_conversions": with_customers("SELECT * FROM trial_conv", periods),
        "payer_conversions": with_customers(
            "SELECT email, row_id, ordered_at, trial_created_at, is_new FROM payer_conv WHERE period = 'current'", periods
        ),
        "channel_performance": with_customers("SELECT * FROM chan", periods),
        "agency_performance": with_customers(f"SELECT * FROM chan WHERE NOT ({own})", periods),
        "own_vs_agency": with_customers(f"""
SELECT p.period, s.side,
       (SELECT count(*) FROM trials_clean t WHERE t.created_at >= p.ps AND t.created_at < p.pe1
          AND (CASE WHEN {own} THEN 'own' ELSE 'agency' END) = s.side) AS trials,
       (SELECT count(DISTINCT coalesce(email, '')) FROM paid x WHERE x.valid_from BETWEEN p.ps AND p.pe
          AND (CASE WHEN {own} THEN 'own' ELSE 'agency' END) = s.side) AS payers
FROM periods p, (VALUES ('own'), ('agency')) s(side)""", periods),
        "monetization_funnel": with_customers("""
SELECT p.period, f.ordering_users, f.new_users, f.ordering_users - f.new_users AS renewals, t.trials AS trial_rows,
       CASE WHEN t.trials > 0 THEN 100.0 * f.new_users / t.trials ELSE 0.0 END AS conversion_rate
FROM periods p JOIN funnel_p f USING (period) JOIN tr_p t USING (period)""", periods),
        "acquisition_funnel": with_customers(
            'SELECT position, stage, value, rate, 100.0 - rate AS "drop", rate > 10 AS healthy FROM rated',
            periods + f""",
stages AS (
  SELECT 1 AS position, 'impressions' AS stage, impressions AS value FROM ad_p WHERE period = 'current'
  UNION ALL SELECT 2, 'clicks', clicks FROM ad_p WHERE period = 'current'
  UNION ALL SELECT 3, 'lp_sessions', CAST(coalesce(sum(sessions), 0) AS BIGINT) FROM web_clean
            WHERE page_type = 'LP' AND date BETWEEN {b['S']} AND {b['E']}
  UNION ALL SELECT 4, 'cta_clicks', CAST(coalesce(sum(form_cta_clicks), 0) AS BIGINT) FROM web_clean
            WHERE page_type = 'LP' AND date BETWEEN {b['S']} AND {b['E']}
  UNION ALL SELECT 5, 'trials', trials FROM tr_p WHERE period = 'current'
),
rated AS (
  SELECT position, stage, value,
         CASE WHEN position = 1 THEN NULL WHEN lag(value) OVER (ORDER BY position) > 0
              THEN 100.0 * value / lag(value) OVER (ORDER BY position) ELSE 0.0 END AS rate
  FROM stages
)"""),
    }


ACQUISITION_SQL = _reference_sql()


def _more_sql() -> dict[str, str]:
    from subpulse.operators.customers import with_customers
    from subpulse.plans import retention
    from subpulse.plans.periods import sql_bounds

    b = sql_bounds(Period.of())
    funnel = ACQUISITION_SQL["monetization_funnel"]
    churn = retention.RETENTION_SQL["period_churn"]
    summary = retention.RETENTION_SQL["ltv_summary"]
    return {
        "net_user_change": f"""
SELECT f.period, f.new_users, c.churned, f.new_users - c.churned AS net
FROM ({funnel}) f JOIN ({churn}) c USING (period)""",
        "cac_vs_ltv": f"""
WITH inputs AS (
  SELECT (SELECT CAST(coalesce(sum(cost), 0) AS DOUBLE) FROM ({ACQUISITION_SQL['ad_efficiency']}) a WHERE period = 'current') AS cost,
         (SELECT new_users FROM ({funnel}) f WHERE period = 'current') AS new_users,
         (SELECT avg_ltv FROM ({summary}) s) AS avg_ltv,
         (SELECT avg_repeater_tenure FROM ({summary}) s) AS avg_tenure
), cac AS (
  SELECT *, CASE WHEN new_users > 0 THEN cost / new_users ELSE 0.0 END AS cac_jpy FROM inputs
), cac2 AS (
  SELECT *, cac_jpy / {float(DEFAULTS.fx)} AS cac_usd FROM cac
), r AS (
  SELECT *, CASE WHEN cac_usd > 0 THEN avg_ltv / cac_usd ELSE 0.0 END AS ratio,
         avg_ltv / greatest(avg_tenure, 1.0) AS monthly_value FROM cac2
)
SELECT cac_jpy, cac_usd, avg_ltv, ratio,
       CASE WHEN ratio >= 3 THEN 'good' WHEN ratio >= 1 THEN 'acceptable' ELSE 'poor' END AS grade,
       CASE WHEN monthly_value > 0 THEN cac_usd / monthly_value ELSE 0.0 END AS payback_months
FROM r""",
        "channel_profile": with_customers("""
SELECT * FROM (SELECT 'agent_top' AS kind, agent AS value, count(*) AS rows FROM trials_clean
               GROUP BY agent ORDER BY rows DESC, value ASC NULLS FIRST LIMIT 20)
UNION ALL SELECT 'trial_channel', channel, count(*) FROM trials_clean GROUP BY channel
UNION ALL SELECT 'order_channel', channel, count(*) FROM billing_clean GROUP BY channel"""),
    }


ACQUISITION_SQL.update(_more_sql())
