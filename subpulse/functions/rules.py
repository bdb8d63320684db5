"""The shop's fixed text rules, as ordered `when` chains over columns.

Every rule is a case-sensitive substring test and the first match wins.
The literals are data values of the exports (Japanese and Chinese plan,
business, channel and country names) and must be kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subpulse.functions.text import strip_tags, text_or_empty, ustrip

# Tier labels.
BASIC = "ベーシック"
PREMIUM = "プレミアム"
VPN = "VPN"
UNKNOWN = "不明"

# Markers of test and manual orders in a plan name.
TEST_MARKERS = ["测试", "テスト", "TEST", "手工"]
# Channel packs that decide the tier on their own.
BASIC_PACKS = ["BS民放7局"]
PREMIUM_PACKS = ["BS19局", "CS14局"]

# Term labels and the substrings that select them, in rule order.
TERM_RULES = [
    ("1ヶ月", ["1ヶ月", "31日"]),
    ("12ヶ月", ["1年", "365日"]),
    ("3ヶ月", ["3ヶ月", "93日"]),
]
TERM_OTHER = "その他"

# Categories of an order, and of a customer over their lifetime.
COMBO = "コンボ"
MOBILE = "モバイル"
CATEGORY_OTHER = "その他"
BUSINESS_COMBO = "モバイル+テレビ"
BUSINESS_MOBILE = "モバイル専用"

# Acquisition channels.
SUPPORT_SITE = "サポートサイト"
OFFICIAL_SITE = "公式サイト"
AGENCY_PREFIX = "代理店"
OFFICIAL_AGENT = "110"
NO_AGENT_VALUES = ["", "nan", "None"]
OWN_CHANNELS = [SUPPORT_SITE, OFFICIAL_SITE]

# Renewal order type.
RENEWAL = "续费"

# Country aliases: raw location (after tag removal and stripping) -> country.
COUNTRY_ALIASES = {
    "アメリカ": "アメリカ",
    "アメリカ合衆国": "アメリカ",
    "アメリカ(西海岸)": "アメリカ",
    "アメリカ(東海岸)": "アメリカ",
    "USA": "アメリカ",
    "United States of America": "アメリカ",
    "united states of america": "アメリカ",
    "United States (East Coast)": "アメリカ",
    "America (East Coast)": "アメリカ",
    "America (West Coast)": "アメリカ",
    "미국": "アメリカ",
    "대한민국": "韓国",
    "大韓民国": "韓国",
    "深セン": "中国",
    "中華人民共和国": "中国",
    "チェンマイ": "タイ",
    "Thailand": "タイ",
    "ドバイ": "UAE",
    "アラブ首長国連邦": "UAE",
    "멕시코": "メキシコ",
    "England": "イギリス",
    "Bulgaria": "ブルガリア",
    "Australia": "オーストラリア",
    "Vietnam": "ベトナム",
    "Germany": "ドイツ",
    "Canada": "カナダ",
    "others": "その他",
    "中国香港": "香港",
    "デフォルト": "不明",
    "العراق": "イラク",
}
USA = "アメリカ"

# US coast regions and the substrings that select them, in rule order.
WEST_COAST = "西海岸"
EAST_COAST = "東海岸"
REGION_UNKNOWN = "地域不明"
REGION_RULES = [(WEST_COAST, ["西海岸", "West Coast"]), (EAST_COAST, ["東海岸", "East Coast"])]

# ISO alpha-3 codes of the countries shown on the map.
ISO3_CODES = {
    "日本": "JPN", "中国": "CHN", "アメリカ": "USA", "韓国": "KOR", "台湾": "TWN",
    "香港": "HKG", "タイ": "THA", "ベトナム": "VNM", "シンガポール": "SGP", "マレーシア": "MYS",
    "インドネシア": "IDN", "フィリピン": "PHL", "インド": "IND", "オーストラリア": "AUS",
    "ニュージーランド": "NZL", "カナダ": "CAN", "イギリス": "GBR", "ドイツ": "DEU",
    "フランス": "FRA", "イタリア": "ITA", "スペイン": "ESP", "ブルガリア": "BGR",
    "UAE": "ARE", "イラク": "IRQ", "メキシコ": "MEX", "ブラジル": "BRA",
}

# The eight named plans, in display order: category, then tier, then term.
PLAN_CATEGORIES = [MOBILE, COMBO]
PLAN_TIERS = [BASIC, PREMIUM]
PLAN_TERMS = ["1ヶ月", "12ヶ月"]
NAMED_PLANS = [f"{c}・{t}（{p}）" for c in PLAN_CATEGORIES for t in PLAN_TIERS for p in PLAN_TERMS]

# Short plan labels of active customers, in display order.
SHORT_PLAN_LABELS = [
    "モバイル・ベーシック",
    "モバイル・プレミアム",
    "コンボ・ベーシック",
    "コンボ・プレミアム",
    "コンボ・不明",
    "モバイル・不明",
]

# Tenure bands of churned customers: (upper bound in months, label).
TENURE_BANDS = [(1.5, "1ヶ月以下"), (3.5, "2〜3ヶ月"), (6.5, "4〜6ヶ月"), (12.5, "7〜12ヶ月"), (None, "13ヶ月以上")]
# Gap bands of win-back events: (upper bound in days, label).
GAP_BANDS = [(7, "1週間以内"), (30, "1ヶ月以内"), (90, "3ヶ月以内"), (180, "6ヶ月以内"), (365, "1年以内"), (None, "1年超")]


# All tiers of paid orders and all terms, for aggregates that carry them as numbers.
PAID_TIERS = [*PLAN_TIERS, UNKNOWN]
TERMS = [label for label, _ in TERM_RULES] + [TERM_OTHER]


def label_code(label: Column, labels: list[str]) -> Column:
    """The position of a label in a list, from 1."""
    return F.array_position(F.array(*map(F.lit, labels)), label).cast("int")


def label_of(code: Column, labels: list[str]) -> Column:
    """The label that label_code gave this number."""
    return F.try_element_at(F.array(*map(F.lit, labels)), code.cast("int"))


def _has_any(col: Column, needles) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | col.contains(n)
    return cond


def tier(package_name: Column, business_name: Column) -> Column:
    """Basic, premium, VPN or unknown; null for test and manual orders."""
    pkg = text_or_empty(package_name)
    biz = text_or_empty(business_name)
    plan_word = _has_any(pkg, [MOBILE, COMBO])
    return (
        F.when(_has_any(pkg, TEST_MARKERS), F.lit(None).cast("string"))
        .when(biz == VPN, F.lit(VPN))
        .when(_has_any(pkg, BASIC_PACKS), F.lit(BASIC))
        .when(_has_any(pkg, PREMIUM_PACKS), F.lit(PREMIUM))
        .when(plan_word & pkg.contains("ベーシ"), F.lit(BASIC))
        .when(plan_word & pkg.contains("プレミ"), F.lit(PREMIUM))
        .otherwise(F.lit(UNKNOWN))
    )


def term(package_name: Column) -> Column:
    """Subscription term: 1, 12 or 3 months, else other."""
    pkg = text_or_empty(package_name)
    expr = None
    for label, needles in TERM_RULES:
        cond = _has_any(pkg, needles)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(TERM_OTHER))


def order_category(package_name: Column, business_name: Column) -> Column:
    """Combo or mobile from the plan name, else from the business name."""
    pkg = text_or_empty(package_name)
    biz = text_or_empty(business_name)
    return (
        F.when(pkg.contains(COMBO), F.lit(COMBO))
        .when(pkg.contains(MOBILE), F.lit(MOBILE))
        .when(biz == BUSINESS_COMBO, F.lit(COMBO))
        .when(biz == BUSINESS_MOBILE, F.lit(MOBILE))
        .otherwise(F.lit(UNKNOWN))
    )


def canonical_agent(agent: Column) -> Column:
    """Stripped reseller number; whole numbers lose leading zeros and a '.0'."""
    a = ustrip(agent)
    digits = F.regexp_extract(a, r"^0*(\d+?)(?:\.0+)?$", 1)
    return F.when(a.rlike(r"^\d+(?:\.0+)?$"), digits).otherwise(a)


def channel(agent: Column) -> Column:
    """Acquisition channel of a trial from its reseller number."""
    a = canonical_agent(agent)
    return (
        F.when(a.isNull() | a.isin(NO_AGENT_VALUES), F.lit(SUPPORT_SITE))
        .when(a == OFFICIAL_AGENT, F.lit(OFFICIAL_SITE))
        .otherwise(F.concat(F.lit(AGENCY_PREFIX), a))
    )


def is_own(channel_col: Column) -> Column:
    """Own channels are the support site and the official site."""
    return F.coalesce(channel_col.isin(OWN_CHANNELS), F.lit(False))


def _alias_map() -> Column:
    items = []
    for k, v in COUNTRY_ALIASES.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def country(city: Column) -> Column:
    """Normalized country of a location cell; unknown values pass through stripped."""
    cleaned = ustrip(strip_tags(text_or_empty(city)))
    return F.coalesce(F.try_element_at(_alias_map(), cleaned), cleaned)


def us_region(city: Column) -> Column:
    """West coast, east coast or unknown, from the raw location text."""
    raw = text_or_empty(city)
    expr = None
    for label, needles in REGION_RULES:
        cond = _has_any(raw, needles)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(REGION_UNKNOWN))


def lifetime_category(has_tv: Column, has_mobile: Column) -> Column:
    """Customer category from whether any order was for TV or mobile."""
    return F.when(has_tv, F.lit(COMBO)).when(has_mobile, F.lit(MOBILE)).otherwise(F.lit(CATEGORY_OTHER))


def full_plan(category: Column, tier_col: Column, term_col: Column) -> Column:
    """category・tier（term） for the eight named plans, else unknown."""
    named = category.isin(PLAN_CATEGORIES) & tier_col.isin(PLAN_TIERS) & term_col.isin(PLAN_TERMS)
    label = F.concat(category, F.lit("・"), tier_col, F.lit("（"), term_col, F.lit("）"))
    return F.when(F.coalesce(named, F.lit(False)), label).otherwise(F.lit(UNKNOWN))


def short_plan(category: Column, tier_col: Column) -> Column:
    """category・tier for basic and premium tiers, else category・unknown."""
    t = F.when(F.coalesce(tier_col.isin(PLAN_TIERS), F.lit(False)), tier_col).otherwise(F.lit(UNKNOWN))
    return F.concat(category, F.lit("・"), t)


def band(value: Column, bands) -> tuple[Column, Column]:
    """(position, label) of the first band whose upper bound holds value."""
    pos_expr = None
    lab_expr = None
    for i, (upper, label) in enumerate(bands, start=1):
        if upper is None:
            pos_expr = pos_expr.otherwise(F.lit(i))
            lab_expr = lab_expr.otherwise(F.lit(label))
        else:
            cond = value <= F.lit(upper)
            pos_expr = F.when(cond, F.lit(i)) if pos_expr is None else pos_expr.when(cond, F.lit(i))
            lab_expr = F.when(cond, F.lit(label)) if lab_expr is None else lab_expr.when(cond, F.lit(label))
    return pos_expr, lab_expr
