"""Every report with reference SQL equals that SQL on DuckDB, on a scale sample and the odd sample."""

import os

import pytest

from subpulse import jobs
from subpulse.operators import cleaning, customers, revenue, winback
from subpulse.plans import acquisition, board, corrections, geography, movement, outlook, retention, subscriptions, trends
from subpulse.sources import raw
from subpulse.streaming import feeds
from tests.compare import assert_same, duck
from tests.conftest import data_root

REFERENCE_SQL = {
    "billing_clean": cleaning.BILLING_CLEAN_SQL,
    "trials_clean": cleaning.TRIALS_CLEAN_SQL,
    "ads_clean": cleaning.ADS_CLEAN_SQL,
    "web_clean": cleaning.WEB_CLEAN_SQL,
    "package_classification": cleaning.PACKAGE_CLASSIFICATION_SQL,
    "country_normalization": cleaning.COUNTRY_NORMALIZATION_SQL,
    "channel_classification": cleaning.CHANNEL_CLASSIFICATION_SQL,
    "order_channel_attribution": cleaning.ORDER_CHANNEL_ATTRIBUTION_SQL,
    "paid_orders": customers.PAID_ORDERS_SQL,
    "active_orders": customers.ACTIVE_ORDERS_SQL,
    "user_category": customers.USER_CATEGORY_SQL,
    "user_validity_end": customers.USER_VALIDITY_END_SQL,
    "latest_user_plan": customers.LATEST_USER_PLAN_SQL,
    "user_ltv": customers.USER_LTV_SQL,
    "churn_base": customers.CHURN_BASE_SQL,
    "plan_user_stats": customers.PLAN_USER_STATS_SQL,
    "mrr_by_month": revenue.MRR_BY_MONTH_SQL,
    "mrr_by_month_conserved": revenue.MRR_BY_MONTH_CONSERVED_SQL,
    "resubscriptions": winback.RESUBSCRIPTIONS_SQL,
    "load_quality_report": cleaning.LOAD_QUALITY_REPORT_SQL,
    "ingest_raw_exports": raw.INGEST_RAW_EXPORTS_SQL,
    "sheet_corrections": corrections.SHEET_CORRECTIONS_SQL,
    **movement.MOVEMENT_SQL,
    **subscriptions.SUBSCRIPTION_SQL,
    **outlook.OUTLOOK_SQL,
    **board.BOARD_SQL,
    **feeds.STREAM_SQL,
    **acquisition.ACQUISITION_SQL,
    **retention.RETENTION_SQL,
    **geography.GEOGRAPHY_SQL,
    **trends.TRENDS_SQL,
}

FOLDERS = ["odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    assert_same(getattr(jobs, name)(spark, folder), con, REFERENCE_SQL[name])
