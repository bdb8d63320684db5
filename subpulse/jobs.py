"""Runnable jobs: each reads a folder of exports and returns its report.

Every function takes (spark, folder) plus optional parameters with the
defaults of subpulse.settings, so a scheduler or notebook can run any
report by name.  The folder holds billing_orders, trial_signups, ad_daily
and site_traffic as <name>.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.operators import cleaning, customers, revenue, winback
from subpulse.plans import acquisition as acq
from subpulse.plans import attribution, board, corrections, geography, movement, outlook, reach, renewals, retention, snapshot, subscriptions, trends
from subpulse.plans.periods import Period
from subpulse.settings import DEFAULTS
from subpulse.sources.raw import ADS, BILLING, TRIALS, WEB
from subpulse.sources.storage import work_folder, write_checked, write_cleaned
from subpulse.workspace import Workspace


def _ws(spark, folder, as_of=DEFAULTS.as_of) -> Workspace:
    return Workspace(spark, folder, as_of=as_of)


def _p(start, end) -> Period:
    return Period.of(start, end)


# ---------------------------------------------------------------- cleaning and rules

# The four cleaning jobs write the typed table and the rejected raw rows with
# the reason, and return the typed table as written.

def billing_clean(spark: SparkSession, folder: str) -> DataFrame:
    ws = _ws(spark, folder)
    checked = cleaning.billing_checked(ws.raw[BILLING], ws.trials)
    return write_checked(spark, checked, cleaning.REJECTED, _work(spark, "billing_clean", folder), "valid_from")


def trials_clean(spark: SparkSession, folder: str) -> DataFrame:
    ws = _ws(spark, folder)
    return write_cleaned(spark, ws.trials, cleaning.trials_quarantine(ws.raw[TRIALS]), _work(spark, "trials_clean", folder))


def ads_clean(spark: SparkSession, folder: str) -> DataFrame:
    ws = _ws(spark, folder)
    return write_cleaned(spark, ws.ads, cleaning.ads_quarantine(ws.raw[ADS]), _work(spark, "ads_clean", folder), "date")


def web_clean(spark: SparkSession, folder: str) -> DataFrame:
    ws = _ws(spark, folder)
    return write_cleaned(spark, ws.web, cleaning.web_quarantine(ws.raw[WEB]), _work(spark, "web_clean", folder), "date")


def package_classification(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.package_classification(_ws(spark, folder).raw[BILLING])


def country_normalization(spark: SparkSession, folder: str) -> DataFrame:
    ws = _ws(spark, folder)
    return cleaning.country_normalization(ws.raw[BILLING], ws.raw[TRIALS])


def channel_classification(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.channel_classification(_ws(spark, folder).raw[TRIALS])


def order_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    ws = _ws(spark, folder)
    return cleaning.order_channel_attribution(ws.raw[BILLING], ws.trials)


def load_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    ws = _ws(spark, folder)
    r = ws.raw
    return cleaning.load_quality_report(r["billing_orders"], r["trial_signups"], r["ad_daily"], r["site_traffic"])


# ---------------------------------------------------------------- customer models

def paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.paid_orders(_ws(spark, folder).billing).select(
        "row_id", "email", "valid_from", "valid_to", "ordered_at", "amount", "tier", "term", "channel", "country"
    )


def active_orders(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return customers.active_orders(_ws(spark, folder).billing, as_of).select(
        "row_id", "email", "valid_from", "valid_to", "amount", "tier", "country"
    )


def user_category(spark: SparkSession, folder: str) -> DataFrame:
    return customers.user_category(_ws(spark, folder).billing)


def user_validity_end(spark: SparkSession, folder: str) -> DataFrame:
    return customers.user_validity_end(_ws(spark, folder).billing)


def latest_user_plan(spark: SparkSession, folder: str) -> DataFrame:
    return customers.latest_user_plan(_ws(spark, folder).billing)


def user_ltv(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return _ws(spark, folder, as_of).users


def plan_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _ws(spark, folder).plan_users


def churn_base(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return _ws(spark, folder, as_of).churn_base


def mrr_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.mrr_by_month(_ws(spark, folder).billing).orderBy("month")


def mrr_by_month_conserved(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.mrr_by_month(_ws(spark, folder).billing, conserve=True).orderBy("month")


def resubscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return _ws(spark, folder).resubs


# ---------------------------------------------------------------- acquisition

def ad_efficiency(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    return acq.ad_efficiency(spark, _ws(spark, folder).ads, _p(start, end))


def site_performance(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    return acq.site_performance(spark, _ws(spark, folder).web, _p(start, end))


def device_sessions(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    return acq.device_sessions(_ws(spark, folder).web, _p(start, end))


def conversion_kpis(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.conversion_kpis(spark, ws.ads, ws.trials, ws.billing, _p(start, end))


def trial_conversions(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.trial_conversions(ws.trials, ws.billing, _p(start, end))


def payer_conversions(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.payer_conversions(ws.billing, ws.trials, _p(start, end))


def channel_performance(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.channel_performance(ws.trials, ws.billing, _p(start, end))


def own_vs_agency(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.own_vs_agency(spark, ws.trials, ws.billing, _p(start, end))


def agency_performance(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.agency_performance(ws.trials, ws.billing, _p(start, end))


def monetization_funnel(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.monetization_funnel(spark, ws.billing, ws.trials, _p(start, end))


def acquisition_funnel(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.acquisition_funnel(spark, ws.ads, ws.web, ws.trials, _p(start, end))


def cac_vs_ltv(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end, as_of=DEFAULTS.as_of, fx=DEFAULTS.fx) -> DataFrame:
    ws = _ws(spark, folder, as_of)
    return acq.cac_vs_ltv(spark, ws.ads, ws.billing, ws.trials, _p(start, end), ws.users, fx)


def channel_profile(spark, folder) -> DataFrame:
    ws = _ws(spark, folder)
    return acq.channel_profile(ws.trials, ws.billing)


# ---------------------------------------------------------------- retention

def ltv_summary(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.ltv_summary(spark, _ws(spark, folder, as_of).users)


def approx_ltv_summary(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.ltv_summary(spark, _ws(spark, folder, as_of).users, approximate=True)


def active_user_count(spark, folder, start=DEFAULTS.start) -> DataFrame:
    return retention.active_user_count(_ws(spark, folder).billing, start)


def active_users_by_plan(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.active_users_by_plan(_ws(spark, folder).billing, as_of)


def plan_ltv_comparison(spark, folder) -> DataFrame:
    return retention.plan_ltv_comparison(_ws(spark, folder).plan_users)


def plan_retention_summary(spark, folder) -> DataFrame:
    return retention.plan_retention_summary(_ws(spark, folder).plan_users)


def order_count_histogram(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.order_count_histogram(_ws(spark, folder, as_of).users)


def plan_order_count_histogram(spark, folder, plan: str | None = None) -> DataFrame:
    return retention.plan_order_count_histogram(_ws(spark, folder).plan_users, plan)


def period_churn(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.period_churn(_ws(spark, folder, as_of).churn_base, _p(start, end))


def net_user_change(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end, as_of=DEFAULTS.as_of) -> DataFrame:
    ws = _ws(spark, folder, as_of)
    p = _p(start, end)
    funnel = acq.monetization_funnel(spark, ws.billing, ws.trials, p)
    return retention.net_user_change(funnel, retention.period_churn(ws.churn_base, p))


def churn_by_plan(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.churn_by_plan(_ws(spark, folder, as_of).churn_base, _p(start, end))


def churn_by_country(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.churn_by_country(_ws(spark, folder, as_of).churn_base, _p(start, end))


def churn_by_channel(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.churn_by_channel(_ws(spark, folder, as_of).churn_base, _p(start, end))


def churn_tenure_histogram(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end, as_of=DEFAULTS.as_of) -> DataFrame:
    return retention.churn_tenure_histogram(spark, _ws(spark, folder, as_of).churn_base, _p(start, end))


def resubscription_summary(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    ws = _ws(spark, folder, as_of)
    return retention.resubscription_summary(ws.resubs, ws.users)


def resubscription_by_gap(spark, folder) -> DataFrame:
    return retention.resubscription_by_gap(spark, _ws(spark, folder).resubs)


def resubscription_by_plan(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    ws = _ws(spark, folder, as_of)
    return retention.resubscription_by_plan(ws.resubs, ws.users)


def approx_resubscription_gaps(spark, folder) -> DataFrame:
    return retention.approx_resubscription_gaps(_ws(spark, folder).resubs)


# ---------------------------------------------------------------- geography

def country_summary(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return geography.country_summary(ws.billing, ws.trials, _p(start, end))


def country_summary_with_trial_only(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return geography.country_summary(ws.billing, ws.trials, _p(start, end), keep_trial_only=True)


def us_region_breakdown(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    return geography.us_region_breakdown(_ws(spark, folder).billing, _p(start, end))


def active_users_by_country(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return geography.active_users_by_country(_ws(spark, folder).billing, as_of)


def active_country_iso(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return geography.active_country_iso(spark, _ws(spark, folder).billing, as_of)


def approx_country_users(spark, folder) -> DataFrame:
    return geography.approx_country_users(_ws(spark, folder).billing)


def stored_distinct_users(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    """Store the daily customer sketches anew, then count the period and the one before from them."""
    sketches = reach.store_sketches(spark, reach.daily_sketches(_ws(spark, folder).billing), _work(spark, "customer_sketches", folder))
    return reach.distinct_users(sketches, _p(start, end))


# ---------------------------------------------------------------- trends

def monthly_ads(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    return trends.monthly_ads(_ws(spark, folder).ads, _p(start, end))


def monthly_sessions(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    return trends.monthly_sessions(_ws(spark, folder).web, _p(start, end))


def monthly_trials(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    return trends.monthly_trials(_ws(spark, folder).trials, _p(start, end))


def monthly_orders(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    return trends.monthly_orders(_ws(spark, folder).billing, _p(start, end))


def mrr_vs_lump_sum(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return trends.mrr_vs_lump_sum(ws.billing, _p(start, end), ws.mrr)


def monthly_kpi_history(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    ws = _ws(spark, folder, as_of)
    return trends.monthly_kpi_history(ws.ads, ws.trials, ws.billing, ws.users)


def data_freshness(spark, folder) -> DataFrame:
    ws = _ws(spark, folder)
    return trends.data_freshness(spark, ws.ads, ws.web, ws.billing, ws.trials)


def revenue_movement(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return movement.revenue_movement(_ws(spark, folder).billing, as_of)


def renewal_risk(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return renewals.renewal_risk(_ws(spark, folder).billing, as_of)


def mrr_by_plan_month(spark, folder) -> DataFrame:
    return movement.mrr_by_plan_month(_ws(spark, folder).billing)


def cohort_retention(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return movement.cohort_retention(_ws(spark, folder).billing, as_of)


def month_progress(spark, folder, as_of=DEFAULTS.as_of, offset: int = 0) -> DataFrame:
    ws = _ws(spark, folder)
    return movement.month_progress(spark, ws.ads, ws.trials, ws.billing, as_of, offset)


def subscription_spells(spark, folder) -> DataFrame:
    return subscriptions.subscription_spells(_ws(spark, folder).billing)


def survival_curve(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return subscriptions.survival_curve(_ws(spark, folder, as_of).facts, as_of)


def daily_running_orders(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return subscriptions.daily_running_orders(_ws(spark, folder).billing, as_of)


def channel_removal_effect(spark, folder) -> DataFrame:
    ws = _ws(spark, folder)
    return attribution.channel_removal_effect(ws.trials, cleaning.billing_typed(ws.raw[BILLING]))


def acquisition_payback(spark, folder, as_of=DEFAULTS.as_of, fx=DEFAULTS.fx) -> DataFrame:
    ws = _ws(spark, folder)
    return outlook.acquisition_payback(ws.ads, ws.billing, as_of, fx)


def revenue_forecast(spark, folder, as_of=DEFAULTS.as_of) -> DataFrame:
    return outlook.revenue_forecast(spark, _ws(spark, folder).billing, as_of)


def kpi_anomalies(spark, folder) -> DataFrame:
    ws = _ws(spark, folder)
    return outlook.kpi_anomalies(ws.ads, ws.web, ws.trials, ws.billing)


# ---------------------------------------------------------------- board and listings

def sheet_corrections(spark, folder) -> DataFrame:
    raw = _ws(spark, folder).raw
    faults = corrections.sheet_corrections(raw)
    return snapshot.write_report(faults, _work(spark, "sheet_corrections", folder), [F.col("table"), F.col("row_id"), F.col("fault")])


def period_reports(ws: Workspace, period: Period, fx: float = DEFAULTS.fx) -> dict[str, DataFrame]:
    """Every period report of one period, keyed by report name."""
    spark = ws.spark
    funnel = acq.monetization_funnel(spark, ws.billing, ws.trials, period)
    churn = retention.period_churn(ws.churn_base, period)
    return {
        "ad_efficiency": acq.ad_efficiency(spark, ws.ads, period),
        "site_performance": acq.site_performance(spark, ws.web, period),
        "device_sessions": acq.device_sessions(ws.web, period),
        "conversion_kpis": acq.conversion_kpis(spark, ws.ads, ws.trials, ws.billing, period),
        "channel_performance": acq.channel_performance(ws.trials, ws.billing, period),
        "own_vs_agency": acq.own_vs_agency(spark, ws.trials, ws.billing, period),
        "agency_performance": acq.agency_performance(ws.trials, ws.billing, period),
        "acquisition_funnel": acq.acquisition_funnel(spark, ws.ads, ws.web, ws.trials, period),
        "monetization_funnel": funnel,
        "cac_vs_ltv": acq.cac_vs_ltv(spark, ws.ads, ws.billing, ws.trials, period, ws.users, fx),
        "period_churn": churn,
        "net_user_change": retention.net_user_change(funnel, churn),
        "churn_by_plan": retention.churn_by_plan(ws.churn_base, period),
        "churn_by_country": retention.churn_by_country(ws.churn_base, period),
        "churn_by_channel": retention.churn_by_channel(ws.churn_base, period),
        "churn_tenure_histogram": retention.churn_tenure_histogram(spark, ws.churn_base, period),
        "country_summary": geography.country_summary(ws.billing, ws.trials, period),
        "us_region_breakdown": geography.us_region_breakdown(ws.billing, period),
        "period_kpi_board": board.period_kpi_board(spark, ws.ads, ws.web, ws.trials, ws.billing, period),
    }


def period_kpi_board(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    ws = _ws(spark, folder)
    return board.period_kpi_board(spark, ws.ads, ws.web, ws.trials, cleaning.billing_typed(ws.raw[BILLING]), _p(start, end))


def period_order_details(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    listing = board.period_order_details(_ws(spark, folder).billing, _p(start, end))
    return snapshot.write_report(listing, _work(spark, "period_order_details", folder), board.newest_first("valid_from"))


def period_trial_details(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    listing = board.period_trial_details(_ws(spark, folder).trials, _p(start, end))
    return snapshot.write_report(listing, _work(spark, "period_trial_details", folder), board.newest_first("created_at"))


def period_ad_details(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    listing = board.period_ad_details(_ws(spark, folder).ads, _p(start, end))
    return snapshot.write_report(listing, _work(spark, "period_ad_details", folder), board.newest_first("date"))


def period_traffic_details(spark, folder, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    listing = board.period_traffic_details(_ws(spark, folder).web, _p(start, end))
    return snapshot.write_report(listing, _work(spark, "period_traffic_details", folder), board.newest_first("date"))


# ---------------------------------------------------------------- writing jobs and streams
# These jobs write under the shared folder named by spark.checkpoint.dir,
# in a sub-folder per input folder, and return what they wrote.

def _work(spark: SparkSession, job: str, folder: str) -> str:
    import hashlib

    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_folder(spark, "subpulse", job, tag)


def ingest_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    from subpulse.sources.raw import TABLES, export_path, ingest_raw_exports as ingest

    inputs = {t: export_path(folder, t) for t in TABLES}
    return ingest(spark, inputs, _work(spark, "landed", folder))


def build_snapshot(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return snapshot.build_snapshot(spark, _ws(spark, folder, as_of), _work(spark, "snapshot", folder), as_of)


def snapshot_workspace(spark: SparkSession, folder: str) -> Workspace:
    """The newest complete snapshot that build_snapshot wrote for a folder of exports."""
    return snapshot.snapshot_workspace(spark, _work(spark, "snapshot", folder))


def period_report_bundle(
    spark: SparkSession, folder: str, start=DEFAULTS.start, end=DEFAULTS.end, as_of=DEFAULTS.as_of, fx=DEFAULTS.fx
) -> DataFrame:
    ws = _ws(spark, folder, as_of)
    return snapshot.period_report_bundle(spark, ws, _work(spark, "reports", folder), _p(start, end), as_of, fx)


def stream_trial_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from subpulse.streaming import feeds

    return feeds.stream_trial_ingest(spark, folder, _work(spark, "stream_trial_ingest", folder))


def stream_billing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from subpulse.streaming import feeds

    return feeds.stream_billing_ingest(spark, folder, _work(spark, "stream_billing_ingest", folder))


def stream_daily_feeds(spark: SparkSession, folder: str) -> DataFrame:
    from subpulse.streaming import feeds

    return feeds.stream_daily_feeds(spark, folder, _work(spark, "stream_daily_feeds", folder))


def stream_monthly_trials(spark: SparkSession, folder: str) -> DataFrame:
    from subpulse.streaming import feeds

    return feeds.stream_monthly_trials(spark, folder, _work(spark, "stream_monthly_trials", folder))


def stream_mrr_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from subpulse.streaming import feeds

    return feeds.stream_mrr_by_month(spark, folder, _work(spark, "stream_mrr_by_month", folder))


def stream_trial_conversions(spark: SparkSession, folder: str, start=DEFAULTS.start, end=DEFAULTS.end) -> DataFrame:
    from subpulse.streaming import feeds

    return feeds.stream_trial_conversions(spark, folder, _work(spark, "stream_trial_conversions", folder), _p(start, end))


def trial_expiry_alerts(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    from subpulse.streaming import feeds

    return feeds.trial_expiry_alerts(spark, folder, _work(spark, "trial_expiry_alerts", folder), as_of)
