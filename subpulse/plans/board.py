"""The period comparison board and the detail listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions.mathx import pct, ratio
from subpulse.operators.cleaning import user_key
from subpulse.operators.customers import is_paid, tenure_months
from subpulse.plans.acquisition import ad_efficiency, site_performance
from subpulse.plans.periods import CURRENT, PREVIOUS, Period
from subpulse.settings import DEFAULTS

# Metrics compared in points rather than in percent change.
RATE_METRICS = ["ctr", "lp_share", "lp_engagement", "other_engagement", "cta_rate", "cvr", "conversion_rate", "churn_rate"]
# Metrics for which a decrease is an improvement.
LOWER_IS_BETTER = ["cpc", "cost", "cpa", "churned", "churn_rate"]


def _long(report: DataFrame, metrics: list[str]) -> DataFrame:
    """(period, metric, value) rows of a two-period report."""
    cols = [F.col(m).cast("double").alias(m) for m in metrics]
    return report.select("period", *cols).unpivot("period", metrics, "metric", "value")


def compare_periods(long_rows: DataFrame, period: Period) -> DataFrame:
    """Current against previous per metric with change, direction and label."""
    wide = long_rows.groupBy("metric").agg(
        F.max(F.when(F.col("period") == CURRENT, F.col("value"))).alias("current"),
        F.max(F.when(F.col("period") == PREVIOUS, F.col("value"))).alias("previous"),
    )
    cur, prev = F.col("current"), F.col("previous")
    is_rate = F.col("metric").isin(RATE_METRICS)
    diff = cur - prev
    change = (
        F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("double"))
        .when(is_rate, F.when(diff != 0, diff))
        .otherwise(F.when(prev != 0, F.lit(100.0) * diff / F.abs(prev)))
    )
    wide = wide.withColumn("change", change)
    ch = F.col("change")
    direction = (
        F.when(ch.isNull(), F.lit(None).cast("string"))
        .when(F.col("metric").isin(LOWER_IS_BETTER), F.when(ch < 0, F.lit("up")).otherwise(F.lit("down")))
        .otherwise(F.when(ch > 0, F.lit("up")).otherwise(F.lit("down")))
    )
    return wide.select(
        "metric", "current", "previous", "change", direction.alias("direction"),
        F.lit(period.comparison_label()).alias("label"),
    ).orderBy("metric")


def customer_kpis(
    billing: DataFrame, trials: DataFrame, period: Period, window_days: int = DEFAULTS.conversion_window_days
) -> DataFrame:
    """Every metric of orders, sign-ups and churn for both periods, from one pass over each table.

    Orders and sign-ups are first added up per customer, in numbers of fixed width that Spark combines without sorting,
    and meet once, one row per customer.
    """
    periods = {CURRENT: period, PREVIOUS: period.previous()}
    paid = is_paid(F.col("tier"), F.col("amount"))
    by_customer = user_key(F.col("email")).alias("email")

    def each(column):
        """The columns that `column` gives for both periods."""
        return [c for name, p in periods.items() for c in column(name, p)]

    orders = billing.groupBy(by_customer).agg(
        F.sum(F.when(paid, F.col("amount"))).alias("ltv"),
        F.min(F.when(paid, F.col("ordered_at"))).alias("first_order"),
        F.max(F.when(paid, F.col("ordered_at"))).alias("last_order"),
        F.max(F.when(paid, F.col("valid_to"))).alias("last_end"),
        *each(lambda name, p: [
            F.count_if(p.has_day(F.col("valid_from"))).alias(f"{name}_rows"),
            F.count_if(p.has_day(F.col("valid_from")) & paid).alias(f"{name}_paid"),
            F.min_by("ordered_at", F.when(p.has_time(F.col("ordered_at")), F.col("row_id"))).alias(f"{name}_ordered_at"),
        ]),
    )
    signups = trials.groupBy(by_customer).agg(
        F.min_by("is_own", "row_id").alias("is_own"),
        F.min_by("created_at", "row_id").alias("created_at"),
        *each(lambda name, p: [
            F.count_if(p.has_time(F.col("created_at")) & F.col("is_own")).alias(f"{name}_own"),
            F.count_if(p.has_time(F.col("created_at")) & ~F.col("is_own")).alias(f"{name}_agency"),
        ]),
    )
    # Customers without a trial came through the support site, an own channel.
    own = F.coalesce("is_own", F.lit(True))

    def totals(name, p):
        ordered_at, created, churned = F.col(f"{name}_ordered_at"), F.col("created_at"), p.has_day(F.col("last_end"))
        new = (created <= ordered_at) & (created >= ordered_at - F.expr(f"INTERVAL {int(window_days)} DAYS"))
        has_paid = F.col(f"{name}_paid") > 0
        return [F.struct(
            F.lit(name).alias("period"),
            F.coalesce(F.sum(f"{name}_rows"), F.lit(0)).alias("order_rows"),
            F.coalesce(F.sum(f"{name}_own"), F.lit(0)).alias("trials_own"),
            F.coalesce(F.sum(f"{name}_agency"), F.lit(0)).alias("trials_agency"),
            F.count_if(has_paid & own).alias("payers_own"),
            F.count_if(has_paid & ~own).alias("payers_agency"),
            F.count(ordered_at).alias("ordering_users"),
            F.count_if(new).alias("new_users"),
            F.count_if(churned).alias("churned"),
            F.coalesce(F.avg(F.when(churned, tenure_months(F.col("first_order"), F.col("last_order")))), F.lit(0.0)).alias("avg_tenure"),
            F.sum(F.when(churned, F.col("ltv"))).alias("churned_ltv"),
            F.count_if(F.col("last_end") >= F.lit(p.start)).alias("base"),
        )]

    both = orders.join(signups, "email", "full").agg(F.array(*each(totals)).alias("both")).select(F.inline("both"))
    trial_rows = F.col("trials_own") + F.col("trials_agency")
    return both.select(
        "*", trial_rows.alias("trials"), trial_rows.alias("trial_rows"),
        (F.col("ordering_users") - F.col("new_users")).alias("renewals"), (F.col("new_users") - F.col("churned")).alias("net"),
        pct(F.col("new_users"), trial_rows).alias("conversion_rate"),
        ratio(F.col("churned_ltv"), F.col("churned")).alias("avg_ltv"), pct(F.col("churned"), F.col("base")).alias("churn_rate"),
    )


def period_kpi_board(spark: SparkSession, ads: DataFrame, web: DataFrame, trials: DataFrame, billing: DataFrame, period: Period) -> DataFrame:
    """Every compared headline metric of a period against the one before; each table is read once."""
    spent = ad_efficiency(spark, ads, period)
    customers = customer_kpis(billing, trials, period).join(spent, "period").select(
        "*", pct(F.col("trials"), F.col("clicks")).alias("cvr"), ratio(F.col("cost"), F.col("trials")).alias("cpa")
    )
    parts = [
        _long(customers, [
            "impressions", "clicks", "cost", "ctr", "cpc", "trials", "order_rows", "cvr", "cpa", "trials_own", "payers_own", "trials_agency",
            "payers_agency", "ordering_users", "new_users", "renewals", "trial_rows", "conversion_rate", "churned", "avg_tenure", "avg_ltv",
            "base", "churn_rate", "net",
        ]),
        _long(site_performance(spark, web, period), [
            "total_sessions", "lp_sessions", "other_sessions", "lp_share", "lp_engagement", "other_engagement", "lp_duration",
            "other_duration", "cta_clicks", "cta_rate",
        ]),
    ]
    return compare_periods(reduce(DataFrame.unionByName, parts), period)


ORDER_DETAIL_COLUMNS = ["row_id", "email", "package_name", "valid_from", "valid_to", "ordered_at", "amount", "order_type", "city"]
TRIAL_DETAIL_COLUMNS = ["row_id", "email", "created_at", "agent", "channel", "city"]
AD_DETAIL_COLUMNS = ["row_id", "date", "campaign", "impressions", "clicks", "cost"]
TRAFFIC_DETAIL_COLUMNS = [
    "row_id", "date", "page_type", "device", "landing_page", "sessions", "engaged_sessions",
    "engagement_rate", "avg_session_duration", "form_cta_clicks",
]


def newest_first(time_column: str) -> list[Column]:
    """The order of the listings: newest time first, later sheet rows first within it."""
    return [F.desc(time_column), F.desc("row_id")]


def period_order_details(billing: DataFrame, period: Period) -> DataFrame:
    """Orders starting in the period."""
    return period.rows(billing, "valid_from").select(*ORDER_DETAIL_COLUMNS)


def period_trial_details(trials: DataFrame, period: Period) -> DataFrame:
    """Trial sign-ups in the period."""
    return trials.filter(period.has_time(F.col("created_at"))).select(*TRIAL_DETAIL_COLUMNS)


def period_ad_details(ads: DataFrame, period: Period) -> DataFrame:
    """Daily ad rows of the period."""
    return period.rows(ads, "date").select(*AD_DETAIL_COLUMNS)


def period_traffic_details(web: DataFrame, period: Period) -> DataFrame:
    """Daily site traffic rows of the period."""
    return period.rows(web, "date").select(*TRAFFIC_DETAIL_COLUMNS)


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.customers import with_customers
    from subpulse.plans.periods import sql_bounds

    b = sql_bounds(Period.of())
    return {
        "period_order_details": with_customers(f"""
SELECT row_id, email, package_name, valid_from, valid_to, ordered_at, amount, order_type, city FROM billing_clean
WHERE valid_from BETWEEN {b['S']} AND {b['E']}"""),
        "period_trial_details": with_customers(f"""
SELECT row_id, email, created_at, agent, channel, city FROM trials_clean
WHERE created_at >= {b['S']} AND created_at < {b['E1']}"""),
        "period_ad_details": with_customers(f"""
SELECT {', '.join(AD_DETAIL_COLUMNS)} FROM ads_clean
WHERE date BETWEEN {b['S']} AND {b['E']}"""),
        "period_traffic_details": with_customers(f"""
SELECT {', '.join(TRAFFIC_DETAIL_COLUMNS)} FROM web_clean
WHERE date BETWEEN {b['S']} AND {b['E']}"""),
    }


BOARD_SQL = _reference_sql()
