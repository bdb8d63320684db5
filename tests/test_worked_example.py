"""A month of a small shop, worked out by hand: every report gives the expected figures.

All rows are made up for the test.
"""

import datetime as dt
import math

import pytest

from subpulse.operators import cleaning, customers
from subpulse.plans import acquisition, geography, retention, trends
from subpulse.plans.periods import Period
from subpulse.workspace import Workspace

BILLING = """row_id,email,package_name,business_name,validity,ordered_at,amount,order_type,city
1,a,モバイル ベーシック 1ヶ月,モバイル専用,2024-01-16-2024-02-15,2024-01-16 09:00:00,30,新购,Canada
2,a,モバイル ベーシック 1ヶ月,モバイル専用,2024-02-17 - 2024-03-18,2024-02-17 00:00:00,30,续费,<b>アメリカ(西海岸)</b>
3,b,コンボ プレミアム 1ヶ月,モバイル+テレビ,2024-04-04-2024-05-04,2024-03-25 12:00:00,60,续费,America (East Coast)
4,b,コンボ プレミアム 1ヶ月,モバイル+テレビ,2024-03-05-2024-04-04,2024/3/5 12:00,60,新购,America (East Coast)
5,c,TEST 1ヶ月,モバイル専用,2024-03-10-2024-04-09,2024-03-10 08:00:00,0,新购,日本
6,d,VPN 31日,VPN,2024-03-01-2024-03-31,2024-03-01 00:00:00,15,新购,深セン
7,e,BS民放7局+CS14局 31日,モバイル専用,2024-03-31-2024-04-30,2024-03-31 10:00:00,30,新购,대한민국
8,e,BS民放7局+CS14局 31日,モバイル専用,2024-04-30-2024-05-30,2024-03-31 23:59:59,30,续费,대한민국
9,f,コンボ ベーシック 12ヶ月,モバイル+テレビ,2024-03-20,n/a,120,新购,デフォルト
10,g,モバイル プレミアム 1年,モバイル専用,,2024-03-15 00:00:00,200,新购,Canada
"""
TRIALS = """row_id,email,created_at,agent,city
1,a,2024-01-10 00:00:00,,USA
2,b,2024-02-10 00:00:00,110,USA
3,c,2024-03-09 00:00:00,205,日本
4,e,2024-03-01 10:00:00,205,대한민국
5,e,2024-02-01 00:00:00,110,대한민국
6,h,2024-03-31 23:59:59,None,Germany
7,i,bad,110,Canada
"""
ADS = """row_id,date,campaign,impressions,clicks,cost
1,2024-01-29,x,999,99,9999
2,2024-01-30,x,1000,40,6000
3,2024-03-01,x,1500,60,6000
4,2024-03-31,x,500,40,3000
5,bad,x,1,1,1
"""
WEB = """row_id,date,page_type,device,landing_page,sessions,engaged_sessions,engagement_rate,avg_session_duration,form_cta_clicks
1,2024-03-01,LP,mobile,/,60,30,50,40,9
2,2024-03-02,LP,desktop,/,20,18,90,80,3
3,2024-03-02,Other,desktop,/,15,6,40,120,0
4,2024-03-03,Blog,mobile,/,5,1,20,10,0
"""
MARCH = Period.of("2024-03-01", "2024-03-31")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    for name, text in {"billing_orders": BILLING, "trial_signups": TRIALS, "ad_daily": ADS, "site_traffic": WEB}.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return Workspace(spark, str(folder), fmt="csv", as_of="2024-04-15 00:00:00")


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def has(row, **want):
    for name, value in want.items():
        assert float(row[name]) == pytest.approx(value), (name, row)


def test_cleaning(shop):
    assert shop.billing.count() == 9
    assert customers.paid_orders(shop.billing).count() == 7
    assert shop.trials.count() == 6
    assert shop.ads.count() == 4
    assert [r.reason for r in cleaning.billing_quarantine(shop.raw["billing_orders"]).collect()] == ["blank validity"]


def test_customer_values(shop):
    users = by(shop.users, "email")
    assert {k: (int(u["ltv"]), u["order_count"]) for k, u in users.items()} == {
        "a": (60, 2), "b": (120, 2), "e": (60, 2), "f": (120, 1)
    }
    assert [round(users[k]["tenure_months"] * 30.44) for k in "abe"] == [31, 20, 0]
    assert users["f"]["tenure_months"] is None
    summary = retention.ltv_summary(shop.spark, shop.users).first()
    figures = [float(v) for v in summary if v is not None]
    for expected in [4, 90, 1.75, 75, 25, 17 / 30.44]:
        assert any(math.isclose(v, expected, rel_tol=1e-6) for v in figures), (expected, summary)
    assert retention.active_user_count(shop.billing, MARCH.start).first()[0] == 4


def test_recurring_revenue(shop):
    got = {r.month: r.mrr for r in shop.mrr.collect()}
    want = {1: 16, 2: 28, 3: 88.5, 4: 93, 5: 38}
    assert got == {dt.date(2024, m, 1): pytest.approx(v) for m, v in want.items()}


def test_ads_and_traffic(shop):
    ads = by(acquisition.ad_efficiency(shop.spark, shop.ads, MARCH), "period")
    has(ads["current"], ctr=5, cpc=90)
    has(ads["previous"], ctr=4, cpc=150)
    site = by(acquisition.site_performance(shop.spark, shop.web, MARCH), "period")
    has(site["current"], total_sessions=100, lp_sessions=80, other_sessions=15, lp_engagement=70, cta_rate=15)
    has(site["previous"], total_sessions=0, lp_sessions=0, cta_rate=0)
    months = {r.month.month: r.impressions for r in trends.monthly_ads(shop.ads, MARCH).collect()}
    assert months == {1: 1999, 2: 0, 3: 2000}


def test_conversion(shop):
    kpis = by(acquisition.conversion_kpis(shop.spark, shop.ads, shop.trials, shop.billing, MARCH), "period")
    has(kpis["current"], trials=3, cvr=3, cpa=3000)
    channels = acquisition.channel_performance(shop.trials, shop.billing, MARCH)
    got = {r.channel: (r.trials, r.payers, float(r.revenue), r.conversion_rate) for r in channels.collect()}
    assert got == {"代理店205": (2, 1, 30, 50), "サポートサイト": (1, 1, 120, 0), "公式サイト": (0, 1, 60, 0)}


def test_churn_and_winback(shop):
    churn = retention.period_churn(shop.churn_base, MARCH)
    has(by(churn, "period")["current"], churned=1)
    funnel = acquisition.monetization_funnel(shop.spark, shop.billing, shop.trials, MARCH)
    net = by(retention.net_user_change(funnel, churn), "period")
    has(net["current"], net=1)
    event, = shop.resubs.collect()
    assert event.email == "a"
    countries = {r[0]: (r[1], r[2]) for r in geography.country_summary(shop.billing, shop.trials, MARCH).collect()}
    assert countries == {"アメリカ": (1, 0), "日本": (1, 1), "中国": (1, 0), "韓国": (1, 1), "不明": (1, 0)}


def test_plans(shop):
    plans = by(retention.plan_ltv_comparison(shop.plan_users), "plan")
    figures = {k: [float(v) for v in list(r.values()) if not isinstance(v, str)] for k, r in plans.items()}
    for plan, expected in {
        "モバイル・ベーシック（1ヶ月）": [2, 60, 1.5, 50, 1.0], "コンボ・プレミアム（1ヶ月）": [1, 120, 2, 100, 0.7]
    }.items():
        for value in expected:
            assert any(abs(v - value) < 0.06 for v in figures[plan]), (value, plans[plan])
