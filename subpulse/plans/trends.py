"""Monthly trends over the year before a period through its end.

Months are grouped with trunc(); the zero-filled spine runs from the first
to the last observed month and is generated from a one-row min/max
aggregate, so it is as long as the span of months, not the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.functions.mathx import pct, ratio, round1
from subpulse.operators.cleaning import user_key
from subpulse.operators.revenue import mrr_by_month
from subpulse.plans.periods import Period
from subpulse.settings import DEFAULTS

def _one_month():
    return F.expr("INTERVAL 1 MONTH")


def fill_months(agg: DataFrame, zeros: dict) -> DataFrame:
    """Zero-fill the months between the first and last month of agg, which has one row per month.

    Each row also stands for the empty months up to the next one, so agg is computed once.
    """
    following = F.lead("month").over(Window.partitionBy(F.lit(0)).orderBy("month"))
    gaps = agg.filter(F.col("month").isNotNull()).withColumn("last", F.coalesce(F.add_months(following, -1), F.col("month")))
    known = [F.when(F.col("gap") == 0, F.col(c)).alias(c) for c in agg.columns if c != "month"]
    out = gaps.select("*", F.posexplode(F.sequence("month", "last", _one_month())).alias("gap", "filled")).select(
        F.col("filled").alias("month"), *known
    )
    types = dict(agg.dtypes)
    for name, zero in zeros.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(zero).cast(types[name])))
    return out.orderBy("month")


def _month(col: str):
    return F.trunc(F.col(col), "month").alias("month")


def monthly_ads(ads: DataFrame, period: Period) -> DataFrame:
    w = period.year_before()
    agg = w.rows(ads, "date").groupBy(_month("date")).agg(
        F.coalesce(F.sum("impressions"), F.lit(0).cast("bigint")).alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0).cast("bigint")).alias("clicks"),
        F.coalesce(F.sum("cost"), F.lit(0).cast("decimal(28,2)")).alias("cost"),
    )
    return fill_months(agg, {"impressions": 0, "clicks": 0, "cost": 0})


def monthly_sessions(web: DataFrame, period: Period) -> DataFrame:
    w = period.year_before()
    rows = w.rows(web, "date")

    def series(page_type: str, prefix: str) -> DataFrame:
        agg = rows.filter(F.col("page_type") == page_type).groupBy(_month("date")).agg(
            F.coalesce(F.sum("sessions"), F.lit(0).cast("bigint")).alias(f"{prefix}_sessions"),
            F.coalesce(F.sum("engaged_sessions"), F.lit(0).cast("bigint")).alias(f"{prefix}_engaged"),
        )
        return fill_months(agg, {f"{prefix}_sessions": 0, f"{prefix}_engaged": 0})

    j = series("LP", "lp").join(series("Other", "other"), "month", "full")
    cols = ["lp_sessions", "lp_engaged", "other_sessions", "other_engaged"]
    return j.select("month", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in cols]).orderBy("month")


def monthly_trials(trials: DataFrame, period: Period) -> DataFrame:
    w = period.year_before()
    agg = trials.filter(w.has_time(F.col("created_at"))).groupBy(_month("created_at")).agg(
        F.count(F.lit(1)).alias("trials")
    )
    return fill_months(agg, {"trials": 0})


def monthly_orders(billing: DataFrame, period: Period) -> DataFrame:
    w = period.year_before()
    agg = w.rows(billing, "valid_from").groupBy(_month("valid_from")).agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    return fill_months(agg, {"order_rows": 0})


def mrr_vs_lump_sum(billing: DataFrame, period: Period, mrr: DataFrame | None = None) -> DataFrame:
    """Prorated revenue beside amounts booked in full in their start month."""
    w = period.year_before()
    mrr = mrr_by_month(billing) if mrr is None else mrr
    m = mrr.filter((F.col("month") >= F.lit(w.start)) & (F.col("month") <= F.lit(w.end))).select(
        "month", round1(F.col("mrr")).alias("mrr")
    )
    lump = w.rows(billing, "valid_from").groupBy(_month("valid_from")).agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("lump_sum")
    )
    lump = fill_months(lump, {"lump_sum": 0})
    j = m.join(lump, "month", "full")
    return j.select(
        "month",
        F.coalesce(F.col("mrr"), F.lit(0.0)).alias("mrr"),
        F.coalesce(F.col("lump_sum"), F.lit(0).cast("decimal(28,2)")).alias("lump_sum"),
    ).orderBy("month")


def data_freshness(spark: SparkSession, ads: DataFrame, web: DataFrame, billing: DataFrame, trials: DataFrame) -> DataFrame:
    """Latest data point of the daily feeds and of the weekly feeds."""
    daily = ads.select(F.col("date").cast("timestamp_ntz").alias("t")).unionByName(
        web.select(F.col("date").cast("timestamp_ntz").alias("t"))
    ).agg(F.max("t")).scalar()
    weekly = billing.select(F.col("ordered_at").alias("t")).unionByName(
        trials.select(F.col("created_at").alias("t"))
    ).agg(F.max("t")).scalar()
    rows = F.array(
        F.struct(F.lit("daily").alias("feed"), daily.alias("latest")),
        F.struct(F.lit("weekly").alias("feed"), weekly.alias("latest")),
    )
    return spark.range(1).select(F.inline(rows))


def _zero(c: str, typ: str = "bigint"):
    return F.coalesce(F.col(c), F.lit(0).cast(typ))


def monthly_kpi_history(
    ads: DataFrame, trials: DataFrame, billing: DataFrame, base: DataFrame,
    window_days: int = DEFAULTS.conversion_window_days,
) -> DataFrame:
    """The period reports for every calendar month of the data as its own period.

    Every measure is grouped by month in one pass per table instead of
    running the period reports once per month.  The churn base of a month
    (customers whose latest end is on or after its first day) is a suffix
    sum over the per-month end counts, a table as long as the span of months.
    """
    ad_m = ads.groupBy(_month("date")).agg(
        F.coalesce(F.sum("impressions"), F.lit(0).cast("bigint")).alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0).cast("bigint")).alias("clicks"),
        F.coalesce(F.sum("cost"), F.lit(0).cast("decimal(28,2)")).alias("cost"),
    )
    tr_m = trials.groupBy(_month("created_at")).agg(F.count(F.lit(1)).alias("trials"))
    or_m = billing.groupBy(_month("valid_from")).agg(F.count(F.lit(1)).alias("order_rows"))
    first_trial = trials.groupBy(user_key(F.col("email")).alias("email")).agg(
        F.min_by("created_at", "row_id").alias("trial_created_at")
    )
    payers = (
        billing.filter(F.col("ordered_at").isNotNull())
        .groupBy(_month("ordered_at"), user_key(F.col("email")).alias("email"))
        .agg(F.min_by("ordered_at", "row_id").alias("ordered_at"))
        .join(first_trial, "email", "left")
    )
    o, t = F.col("ordered_at"), F.col("trial_created_at")
    is_new = F.coalesce((t >= o - F.expr(f"INTERVAL {int(window_days)} DAYS")) & (t <= o), F.lit(False))
    pay_m = payers.groupBy("month").agg(
        F.count(F.lit(1)).alias("ordering_users"), F.count_if(is_new).alias("new_users")
    )
    ends = base.filter(F.col("last_validity_end").isNotNull()).groupBy(_month("last_validity_end")).agg(
        F.count(F.lit(1)).alias("ended")
    )
    bounds = reduce(
        DataFrame.unionByName,
        [ad_m.select("month"), tr_m.select("month"), or_m.select("month")],
    ).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", _one_month())).alias("month"))
    # The base of a month counts customers whose latest end is in that month or later:
    # a suffix sum over every month that has ends or is in the spine.
    later = Window.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = spine.withColumn("in_spine", F.lit(True)).join(ends, "month", "full")
    churn_full = months.select(
        "month",
        F.coalesce(F.col("in_spine"), F.lit(False)).alias("in_spine"),
        F.coalesce(F.col("ended"), F.lit(0).cast("bigint")).alias("churned"),
        F.sum(F.coalesce(F.col("ended"), F.lit(0).cast("bigint"))).over(later).alias("base"),
    ).filter(F.col("in_spine")).drop("in_spine")
    j = churn_full.join(ad_m, "month", "left").join(tr_m, "month", "left").join(or_m, "month", "left").join(pay_m, "month", "left")
    j = j.select(
        "month",
        _zero("impressions").alias("impressions"), _zero("clicks").alias("clicks"), _zero("cost", "decimal(28,2)").alias("cost"),
        _zero("trials").alias("trials"), _zero("order_rows").alias("order_rows"),
        _zero("ordering_users").alias("ordering_users"), _zero("new_users").alias("new_users"),
        _zero("churned").alias("churned"), _zero("base").alias("base"),
    )
    return j.select(
        "month", "impressions", "clicks", "cost",
        pct(F.col("clicks"), F.col("impressions")).alias("ctr"),
        ratio(F.col("cost"), F.col("clicks")).alias("cpc"),
        "trials", "order_rows",
        pct(F.col("trials"), F.col("clicks")).alias("cvr"),
        ratio(F.col("cost"), F.col("trials")).alias("cpa"),
        "ordering_users", "new_users", "churned",
        pct(F.col("churned"), F.col("base")).alias("churn_rate"),
    ).orderBy("month")


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.customers import with_customers
    from subpulse.operators.revenue import MRR_BY_MONTH_SQL
    from subpulse.plans.periods import sql_bounds

    b = sql_bounds(Period.of())

    def filled(agg_sql: str, cols: dict[str, str]) -> str:
        zero = ", ".join(f"CAST(coalesce(a.{c}, 0) AS {t}) AS {c}" for c, t in cols.items())
        return f"""(WITH a AS ({agg_sql}),
  spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a)
  SELECT spine.month, {zero} FROM spine LEFT JOIN a USING (month))"""

    win_day = f"BETWEEN {b['YS']} AND {b['E']}"
    ads_m = filled(
        f"""SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(impressions) AS impressions, sum(clicks) AS clicks,
                   sum(cost) AS cost FROM ads_clean WHERE date {win_day} GROUP BY 1""",
        {"impressions": "BIGINT", "clicks": "BIGINT", "cost": "DECIMAL(28,2)"},
    )

    def sessions_m(pt: str, prefix: str) -> str:
        return filled(
            f"""SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(sessions) AS {prefix}_sessions,
                       sum(engaged_sessions) AS {prefix}_engaged FROM web_clean
                WHERE date {win_day} AND page_type = '{pt}' GROUP BY 1""",
            {f"{prefix}_sessions": "BIGINT", f"{prefix}_engaged": "BIGINT"},
        )

    trials_m = filled(
        f"""SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS trials FROM trials_clean
            WHERE created_at >= {b['YS']} AND created_at < {b['E1']} GROUP BY 1""",
        {"trials": "BIGINT"},
    )
    orders_m = filled(
        f"""SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, count(*) AS order_rows FROM billing_clean
            WHERE valid_from {win_day} GROUP BY 1""",
        {"order_rows": "BIGINT"},
    )
    lump_m = filled(
        f"""SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, sum(amount) AS lump_sum FROM billing_clean
            WHERE valid_from {win_day} GROUP BY 1""",
        {"lump_sum": "DECIMAL(28,2)"},
    )
    mrr_inner = MRR_BY_MONTH_SQL.strip()
    return {
        "monthly_ads": with_customers(f"SELECT * FROM {ads_m} x"),
        "monthly_sessions": with_customers(f"""
SELECT month, coalesce(lp_sessions, 0) AS lp_sessions, coalesce(lp_engaged, 0) AS lp_engaged,
       coalesce(other_sessions, 0) AS other_sessions, coalesce(other_engaged, 0) AS other_engaged
FROM {sessions_m('LP', 'lp')} l FULL JOIN {sessions_m('Other', 'other')} o USING (month)"""),
        "monthly_trials": with_customers(f"SELECT * FROM {trials_m} x"),
        "monthly_orders": with_customers(f"SELECT * FROM {orders_m} x"),
        "mrr_vs_lump_sum": f"""
SELECT month, coalesce(m.mrr, 0.0) AS mrr, CAST(coalesce(l.lump_sum, 0) AS DECIMAL(28,2)) AS lump_sum
FROM (SELECT month, round_even(mrr * 10, 0) / 10 AS mrr FROM ({mrr_inner}) r
      WHERE month >= {b['YS']} AND month <= {b['E']}) m
FULL JOIN ({with_customers(f"SELECT * FROM {lump_m} x")}) l USING (month)""",
        "data_freshness": with_customers("""
SELECT 'daily' AS feed, max(t) AS latest FROM (SELECT CAST(date AS TIMESTAMP) AS t FROM ads_clean
                                             UNION ALL SELECT CAST(date AS TIMESTAMP) FROM web_clean)
UNION ALL
SELECT 'weekly', max(t) FROM (SELECT ordered_at AS t FROM billing_clean UNION ALL SELECT created_at FROM trials_clean)"""),
    }


TRENDS_SQL = _reference_sql()


def _history_sql() -> str:
    from subpulse.operators.customers import with_customers

    ctes = """
months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM (
    SELECT date_trunc('month', date) AS m FROM ads_clean
    UNION ALL SELECT date_trunc('month', created_at) FROM trials_clean
    UNION ALL SELECT date_trunc('month', valid_from) FROM billing_clean)
),
ad_m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(impressions) AS impressions, sum(clicks) AS clicks,
                sum(cost) AS cost FROM ads_clean GROUP BY 1),
tr_m AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS trials FROM trials_clean GROUP BY 1),
or_m AS (SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, count(*) AS order_rows FROM billing_clean GROUP BY 1),
pay AS (
  SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, coalesce(email, '') AS user_key,
         arg_min(ordered_at, row_id) AS ordered_at
  FROM billing_clean WHERE ordered_at IS NOT NULL GROUP BY 1, 2
),
pay_m AS (
  SELECT p.month, count(*) AS ordering_users,
         count(*) FILTER (f.trial_created_at >= p.ordered_at - INTERVAL 30 DAY AND f.trial_created_at <= p.ordered_at) AS new_users
  FROM pay p LEFT JOIN first_trial f USING (user_key) GROUP BY 1
),
kpi AS (
  SELECT m.month,
         CAST(coalesce(a.impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks,
         CAST(coalesce(a.cost, 0) AS DECIMAL(28,2)) AS cost,
         coalesce(t.trials, 0) AS trials, coalesce(o.order_rows, 0) AS order_rows,
         coalesce(p.ordering_users, 0) AS ordering_users, coalesce(p.new_users, 0) AS new_users,
         (SELECT count(*) FROM churn_base c WHERE date_trunc('month', c.last_validity_end) = m.month) AS churned,
         (SELECT count(*) FROM churn_base c WHERE c.last_validity_end >= m.month) AS base
  FROM months m LEFT JOIN ad_m a USING (month) LEFT JOIN tr_m t USING (month) LEFT JOIN or_m o USING (month)
  LEFT JOIN pay_m p USING (month)
)"""
    return with_customers("""
SELECT month, impressions, clicks, cost,
       CASE WHEN impressions > 0 THEN 100.0 * clicks / impressions ELSE 0.0 END AS ctr,
       CASE WHEN clicks > 0 THEN CAST(cost AS DOUBLE) / clicks ELSE 0.0 END AS cpc,
       trials, order_rows,
       CASE WHEN clicks > 0 THEN 100.0 * trials / clicks ELSE 0.0 END AS cvr,
       CASE WHEN trials > 0 THEN CAST(cost AS DOUBLE) / trials ELSE 0.0 END AS cpa,
       ordering_users, new_users, churned,
       CASE WHEN base > 0 THEN 100.0 * churned / base ELSE 0.0 END AS churn_rate
FROM kpi""", ctes)


TRENDS_SQL["monthly_kpi_history"] = _history_sql()
