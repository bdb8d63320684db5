"""Each branch of the shop's text rules, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from subpulse.functions import rules


def one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} string" for n in names))
    return df.select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "pkg, biz, tier",
    [
        ("TEST コンボ プレミアム 1年", "モバイル+テレビ", None),
        ("テスト用 モバイル 1ヶ月", "モバイル専用", None),
        ("测试套餐 31日", "VPN", None),
        ("手工补单 コンボ 1年", "モバイル+テレビ", None),
        ("海外VPN 31日", "VPN", "VPN"),
        ("BS民放7局 1ヶ月プラン", "モバイル専用", "ベーシック"),
        ("【期間限定】コンボ CS14局 1ヶ月プラン", "モバイル+テレビ", "プレミアム"),
        ("BS19局 1年", "", "プレミアム"),
        ("モバイル ベーシ ック 31日", "モバイル専用", "ベーシック"),
        ("プレミアム＋+コンボ 1ヶ月", "モバイル+テレビ", "プレミアム"),
        ("スタンダード 1ヶ月プラン", "モバイル+テレビ", "不明"),
        ("ベーシック 1ヶ月", "モバイル専用", "不明"),
        (None, None, "不明"),
    ],
)
def test_tier(spark, pkg, biz, tier):
    assert one(spark, rules.tier(F.col("p"), F.col("b")), p=pkg, b=biz) == tier


@pytest.mark.parametrize(
    "pkg, term",
    [
        ("モバイル ベーシック 1ヶ月", "1ヶ月"),
        ("モバイル ベーシ ック 31日", "1ヶ月"),
        ("モバイルベーシ ック（1年）", "12ヶ月"),
        ("コンボ プレミアム 365日", "12ヶ月"),
        ("BS民放7局 3ヶ月", "3ヶ月"),
        ("VPN 93日", "3ヶ月"),
        ("【期間限定】コンボ BS民放7局 12ヶ月", "その他"),
        ("モバイル 11ヶ月", "1ヶ月"),
        ("モバイル 13ヶ月", "3ヶ月"),
        ("", "その他"),
    ],
)
def test_term(spark, pkg, term):
    assert one(spark, rules.term(F.col("p")), p=pkg) == term


@pytest.mark.parametrize(
    "pkg, biz, cat",
    [
        ("コンボ ベーシック 1ヶ月", "モバイル専用", "コンボ"),
        ("モバイル プレミアム 1ヶ月", "モバイル+テレビ", "モバイル"),
        ("BS19局 1ヶ月プラン", "モバイル+テレビ", "コンボ"),
        ("BS19局 1ヶ月プラン", "モバイル専用", "モバイル"),
        ("BS19局 1ヶ月プラン", "other", "不明"),
    ],
)
def test_order_category(spark, pkg, biz, cat):
    assert one(spark, rules.order_category(F.col("p"), F.col("b")), p=pkg, b=biz) == cat


@pytest.mark.parametrize(
    "agent, channel, own",
    [
        (None, "サポートサイト", True),
        ("", "サポートサイト", True),
        ("nan", "サポートサイト", True),
        ("None", "サポートサイト", True),
        ("110", "公式サイト", True),
        (" 110 ", "公式サイト", True),
        ("0110", "公式サイト", True),
        ("205.0", "代理店205", False),
        ("205", "代理店205", False),
        ("0", "代理店0", False),
        ("abc", "代理店abc", False),
    ],
)
def test_channel(spark, agent, channel, own):
    ch = rules.channel(F.col("a"))
    df = spark.createDataFrame([(agent,)], "a string").select(ch.alias("c"), rules.is_own(ch).alias("o"))
    row = df.first()
    assert (row["c"], row["o"]) == (channel, own)


@pytest.mark.parametrize(
    "city, country, region",
    [
        ("<b>アメリカ(東海岸)</b>", "アメリカ", "東海岸"),
        ("アメリカ(西海岸)", "アメリカ", "西海岸"),
        ("United States (West Coast)", "United States (West Coast)", "西海岸"),
        (" Thailand ", "タイ", "地域不明"),
        ("日本　", "日本", "地域不明"),
        ("\t香港 ", "香港", "地域不明"),
        ("中国香港", "香港", "地域不明"),
        ("デフォルト", "不明", "地域不明"),
        ("UNITED STATES OF AMERICA", "UNITED STATES OF AMERICA", "地域不明"),
        ("", "", "地域不明"),
        (None, "", "地域不明"),
        ("0", "0", "地域不明"),
    ],
)
def test_country_and_region(spark, city, country, region):
    df = spark.createDataFrame([(city,)], "c string")
    row = df.select(rules.country(F.col("c")).alias("k"), rules.us_region(F.col("c")).alias("r")).first()
    assert (row["k"], row["r"]) == (country, region)


def test_plan_labels(spark):
    df = spark.createDataFrame(
        [("モバイル", "ベーシック", "1ヶ月"), ("コンボ", "プレミアム", "12ヶ月"), ("コンボ", "プレミアム", "3ヶ月"),
         ("その他", "ベーシック", "1ヶ月"), ("モバイル", "不明", "1ヶ月"), ("コンボ", None, "1ヶ月")],
        "c string, t string, p string",
    )
    out = df.select(
        rules.full_plan(F.col("c"), F.col("t"), F.col("p")).alias("full"),
        rules.short_plan(F.col("c"), F.col("t")).alias("short"),
    ).collect()
    assert [r["full"] for r in out] == [
        "モバイル・ベーシック（1ヶ月）", "コンボ・プレミアム（12ヶ月）", "不明", "不明", "不明", "不明",
    ]
    assert [r["short"] for r in out][-2:] == ["モバイル・不明", "コンボ・不明"]
    assert len(rules.NAMED_PLANS) == 8 and rules.NAMED_PLANS[0] == "モバイル・ベーシック（1ヶ月）"


@pytest.mark.parametrize(
    "value, position",
    [(0.0, 1), (1.5, 1), (1.51, 2), (3.5, 2), (6.5, 3), (12.5, 4), (12.51, 5), (None, 5)],
)
def test_tenure_bands(spark, value, position):
    pos, _ = rules.band(F.col("v"), rules.TENURE_BANDS)
    assert spark.createDataFrame([(value,)], "v double").select(pos.alias("p")).first()["p"] == position


@pytest.mark.parametrize("value, position", [(2, 1), (7, 1), (8, 2), (30, 2), (90, 3), (180, 4), (365, 5), (366, 6)])
def test_gap_bands(spark, value, position):
    pos, _ = rules.band(F.col("v"), rules.GAP_BANDS)
    assert spark.createDataFrame([(value,)], "v bigint").select(pos.alias("p")).first()["p"] == position
