"""Cleaning jobs: raw exports to typed tables, with quarantine of unusable rows.

Each clean table keeps one row per usable raw row (repeated rows stay) and
the rows it cannot use go to a quarantine table with the reason.  All
parsing is column expressions, so the scan, parse and filter of a table
run in one code-generated stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.functions.text import WHITE_SPACE_CHARS, is_blank, text_or_empty, ustrip
from subpulse.functions.timeparse import (
    parse_iso_date,
    parse_timestamp,
    parse_timestamp_stripped,
    parse_ymd_date,
    validity_end,
    validity_start,
    validity_start_stripped,
)


def user_key(email: Column) -> Column:
    """Customer key: the email exactly as written; a null cell reads as ''."""
    return text_or_empty(email)


def _amount_from_plain(t: Column) -> Column:
    return F.when(t.rlike(r"^[+-]?\d+(\.\d+)?$"), t.try_cast("decimal(18,2)"))


def parse_amount(amount: Column) -> Column:
    """USD amount as DECIMAL(18,2); null unless a plain signed number."""
    return _amount_from_plain(F.regexp_replace(ustrip(amount), ",", ""))


# ---------------------------------------------------------------- trials

def _trials_parsed(trials_raw: DataFrame) -> DataFrame:
    # Stripped text and the channel are projected once and parsed in the next
    # projection, so the regular expressions run once per cell.
    staged = trials_raw.select(
        "row_id", "email", "agent", "city",
        ustrip(F.col("created_at")).alias("_created_at"),
        rules.channel(F.col("agent")).alias("channel"),
    )
    return staged.select(
        "row_id",
        "email",
        parse_timestamp_stripped(F.col("_created_at")).alias("created_at"),
        "agent",
        "channel",
        rules.is_own(F.col("channel")).alias("is_own"),
        "city",
        rules.country(F.col("city")).alias("country"),
        rules.us_region(F.col("city")).alias("us_region"),
    )


def trials_clean(trials_raw: DataFrame) -> DataFrame:
    """Typed trial sign-ups; rows with an unreadable created_at are left out."""
    return _trials_parsed(trials_raw).filter(F.col("created_at").isNotNull())


def trials_quarantine(trials_raw: DataFrame) -> DataFrame:
    """Raw trial rows without a readable created_at, with the reason."""
    parsed = parse_timestamp(F.col("created_at"))
    return trials_raw.filter(parsed.isNull()).withColumn(
        "reason", F.when(is_blank(F.col("created_at")), F.lit("blank created_at")).otherwise(F.lit("unreadable created_at"))
    )


def first_trial_channel(trials: DataFrame) -> DataFrame:
    """Channel of each email's first trial row in sheet order (smallest row_id).

    A grouped min_by combines map-side, so a hot email costs one partial row
    per task rather than one oversized group.
    """
    return trials.groupBy(user_key(F.col("email")).alias("user_key")).agg(
        F.min_by("channel", "row_id").alias("channel")
    )


# ---------------------------------------------------------------- billing

def _billing_parsed(billing_raw: DataFrame, *kept: Column) -> DataFrame:
    """Every raw row typed but not yet classified, and after that the columns `kept` of the raw row."""
    staged = billing_raw.select(
        "row_id", "email", "package_name", "business_name", "validity", "order_type", "city",
        ustrip(F.col("validity")).alias("_validity"),
        ustrip(F.col("ordered_at")).alias("_ordered_at"),
        F.regexp_replace(ustrip(F.col("amount")), ",", "").alias("_amount"),
        *kept,
    )
    return staged.select(
        "row_id",
        user_key(F.col("email")).alias("email"),
        "package_name",
        "business_name",
        validity_start_stripped(F.col("_validity")).alias("valid_from"),
        validity_end(F.col("validity")).alias("valid_to"),
        parse_timestamp_stripped(F.col("_ordered_at")).alias("ordered_at"),
        _amount_from_plain(F.col("_amount")).alias("amount"),
        "order_type",
        "city",
        *staged.columns[10:],
    )


def classified(billing: DataFrame) -> DataFrame:
    """Typed orders with everything that the fixed rules say of them.

    This comes after joins and other shuffles of the orders, so that these texts are not moved with them.
    """
    pkg, biz = F.col("package_name"), F.col("business_name")
    return billing.withColumns({
        "is_renewal": F.coalesce(F.col("order_type") == rules.RENEWAL, F.lit(False)),
        "tier": rules.tier(pkg, biz),
        "term": rules.term(pkg),
        "order_category": rules.order_category(pkg, biz),
        "country": rules.country(F.col("city")),
        "us_region": rules.us_region(F.col("city")),
    })


BILLING_CLEAN_COLUMNS = [
    "row_id", "email", "package_name", "business_name", "valid_from", "valid_to", "ordered_at",
    "amount", "order_type", "is_renewal", "tier", "term", "order_category", "channel", "city",
    "country", "us_region",
]


def billing_typed(billing_raw: DataFrame) -> DataFrame:
    """Typed order rows with a validity start, before trial attribution."""
    typed = classified(_billing_parsed(billing_raw).filter(F.col("valid_from").isNotNull()))
    return typed.select(*[c for c in BILLING_CLEAN_COLUMNS if c != "channel"])


def with_channel(billing: DataFrame, trials: DataFrame) -> DataFrame:
    """Orders with the channel of their customer's first trial, else the support site.

    trials is the cleaned trial table.  Each part of the per-email channel
    table becomes a hash table that the orders stream past, so the orders of
    a hot email are never sorted or held in memory.
    """
    channels = first_trial_channel(trials).withColumnRenamed("user_key", "email").hint("shuffle_hash")
    return billing.join(channels, "email", "left").withColumn("channel", F.coalesce(F.col("channel"), F.lit(rules.SUPPORT_SITE)))


def billing_with_channel(billing_raw: DataFrame, trials: DataFrame) -> DataFrame:
    """billing_clean without the columns that classified() adds."""
    return with_channel(_billing_parsed(billing_raw).filter(F.col("valid_from").isNotNull()), trials)


def billing_clean(billing_raw: DataFrame, trials: DataFrame) -> DataFrame:
    """Typed order table with each order's trial channel."""
    return classified(billing_with_channel(billing_raw, trials)).select(*BILLING_CLEAN_COLUMNS)


def _no_start() -> Column:
    return F.when(is_blank(F.col("validity")), F.lit("blank validity")).otherwise(F.lit("no readable validity start"))


def billing_quarantine(billing_raw: DataFrame) -> DataFrame:
    """Raw order rows without a validity start, with the reason."""
    return billing_raw.filter(validity_start(F.col("validity")).isNull()).withColumn("reason", _no_start())


REJECTED = "rejected"


def billing_checked(billing_raw: DataFrame, trials: DataFrame) -> DataFrame:
    """billing_clean and billing_quarantine in one table, so that each cell is parsed once.

    `rejected` holds the raw row and the reason where there is no validity start, and is null in all other rows.
    """
    raw = F.struct(*billing_raw.columns, _no_start().alias("reason"))
    parsed = _billing_parsed(billing_raw, raw.alias("_raw")).withColumn(REJECTED, F.when(F.col("valid_from").isNull(), F.col("_raw")))
    return classified(with_channel(parsed, trials)).select(*BILLING_CLEAN_COLUMNS, REJECTED)


# ---------------------------------------------------------------- ads and web

def ads_clean(ads_raw: DataFrame) -> DataFrame:
    """Typed daily ad rows; unreadable dates are left out."""
    return ads_raw.select(
        "row_id",
        parse_ymd_date(F.col("date")).alias("date"),
        "campaign",
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("cost").try_cast("decimal(18,2)").alias("cost"),
    ).filter(F.col("date").isNotNull())


def ads_quarantine(ads_raw: DataFrame) -> DataFrame:
    return ads_raw.filter(parse_ymd_date(F.col("date")).isNull()).withColumn("reason", F.lit("unreadable date"))


def web_clean(web_raw: DataFrame) -> DataFrame:
    """Typed daily traffic rows; missing call-to-action clicks count as 0."""
    return web_raw.select(
        "row_id",
        parse_iso_date(F.col("date")).alias("date"),
        "page_type",
        "device",
        "landing_page",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("engaged_sessions").cast("bigint").alias("engaged_sessions"),
        F.col("engagement_rate").cast("double").alias("engagement_rate"),
        F.col("avg_session_duration").cast("double").alias("avg_session_duration"),
        F.coalesce(F.col("form_cta_clicks").cast("bigint"), F.lit(0).cast("bigint")).alias("form_cta_clicks"),
    ).filter(F.col("date").isNotNull())


def web_quarantine(web_raw: DataFrame) -> DataFrame:
    return web_raw.filter(parse_iso_date(F.col("date")).isNull()).withColumn("reason", F.lit("unreadable date"))


# ---------------------------------------------------------------- rule listings

def package_classification(billing_raw: DataFrame) -> DataFrame:
    """Tier, term and order category of every distinct plan and business name."""
    pairs = billing_raw.select(
        text_or_empty(F.col("package_name")).alias("package_name"),
        text_or_empty(F.col("business_name")).alias("business_name"),
    ).distinct()
    pkg, biz = F.col("package_name"), F.col("business_name")
    return pairs.select(
        pkg, biz,
        rules.tier(pkg, biz).alias("tier"),
        rules.term(pkg).alias("term"),
        rules.order_category(pkg, biz).alias("order_category"),
    )


def country_normalization(billing_raw: DataFrame, trials_raw: DataFrame) -> DataFrame:
    """Country and US region of every distinct location cell of both sheets."""
    cities = (
        billing_raw.select(text_or_empty(F.col("city")).alias("city"))
        .unionByName(trials_raw.select(text_or_empty(F.col("city")).alias("city")))
        .distinct()
    )
    return cities.select(
        "city",
        rules.country(F.col("city")).alias("country"),
        rules.us_region(F.col("city")).alias("us_region"),
    )


def channel_classification(trials_raw: DataFrame) -> DataFrame:
    """Channel and own-or-agency flag of every distinct raw reseller value."""
    agents = trials_raw.select("agent").distinct()
    ch = rules.channel(F.col("agent"))
    return agents.select("agent", ch.alias("channel"), rules.is_own(ch).alias("is_own"))


def order_channel_attribution(billing_raw: DataFrame, trials: DataFrame) -> DataFrame:
    """Each ordering email with the channel of its first trial, else the support site."""
    emails = billing_raw.select(user_key(F.col("email")).alias("user_key")).distinct()
    return (
        emails.join(first_trial_channel(trials), "user_key", "left")
        .select(
            F.col("user_key").alias("email"),
            F.coalesce(F.col("channel"), F.lit(rules.SUPPORT_SITE)).alias("channel"),
        )
    )


# ---------------------------------------------------------------- quality

def _field_counts(df: DataFrame, table: str, fields) -> DataFrame:
    """One pass over a raw table: blank, unreadable and dropped per field."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, source, parsed, drops in fields:
        blank = is_blank(F.col(source))
        aggs += [
            F.count_if(blank).alias(f"{name}__blank"),
            F.count_if(~blank & parsed.isNull()).alias(f"{name}__unreadable"),
            (F.count_if(parsed.isNull()) if drops else F.lit(0).cast("bigint")).alias(f"{name}__dropped"),
        ]
    wide = df.agg(*aggs)
    parts = [
        wide.select(
            F.lit(table).alias("table"),
            F.lit(name).alias("field"),
            F.col("rows"),
            F.col(f"{name}__blank").alias("blank"),
            F.col(f"{name}__unreadable").alias("unreadable"),
            F.col(f"{name}__dropped").alias("dropped"),
        )
        for name, _, _, _ in fields
    ]
    return reduce(DataFrame.unionByName, parts)


def load_quality_report(
    billing_raw: DataFrame, trials_raw: DataFrame, ads_raw: DataFrame, web_raw: DataFrame
) -> DataFrame:
    """Blank, unreadable and dropped rows per table and parsed field."""
    v = F.col("validity")
    billing = _field_counts(billing_raw, "billing_orders", [
        ("valid_from", "validity", validity_start(v), True),
        ("valid_to", "validity", validity_end(v), False),
        ("ordered_at", "ordered_at", parse_timestamp(F.col("ordered_at")), False),
        ("amount", "amount", parse_amount(F.col("amount")), False),
    ])
    trials = _field_counts(trials_raw, "trial_signups", [
        ("created_at", "created_at", parse_timestamp(F.col("created_at")), True),
    ])
    ads = _field_counts(ads_raw, "ad_daily", [("date", "date", parse_ymd_date(F.col("date")), True)])
    web = _field_counts(web_raw, "site_traffic", [("date", "date", parse_iso_date(F.col("date")), True)])
    return billing.unionByName(trials).unionByName(ads).unionByName(web)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw exports registered as views under their
# table names.  They restate the cleaning rules independently of the Spark
# expressions above, and the tests compare both.

def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = _sql_text(WHITE_SPACE_CHARS)


def _sql_has_any(col: str, needles) -> str:
    return "(" + " OR ".join(f"contains({col}, {_sql_text(n)})" for n in needles) + ")"


_TIER_SQL = f"""CASE
      WHEN {_sql_has_any('_pkg', rules.TEST_MARKERS)} THEN NULL
      WHEN _biz = 'VPN' THEN 'VPN'
      WHEN {_sql_has_any('_pkg', rules.BASIC_PACKS)} THEN 'ベーシック'
      WHEN {_sql_has_any('_pkg', rules.PREMIUM_PACKS)} THEN 'プレミアム'
      WHEN {_sql_has_any('_pkg', ['モバイル', 'コンボ'])} AND contains(_pkg, 'ベーシ') THEN 'ベーシック'
      WHEN {_sql_has_any('_pkg', ['モバイル', 'コンボ'])} AND contains(_pkg, 'プレミ') THEN 'プレミアム'
      ELSE '不明' END"""

_TERM_SQL = (
    "CASE "
    + " ".join(f"WHEN {_sql_has_any('_pkg', needles)} THEN {_sql_text(label)}" for label, needles in rules.TERM_RULES)
    + " ELSE 'その他' END"
)

_CATEGORY_SQL = """CASE WHEN contains(_pkg, 'コンボ') THEN 'コンボ' WHEN contains(_pkg, 'モバイル') THEN 'モバイル'
      WHEN _biz = 'モバイル+テレビ' THEN 'コンボ' WHEN _biz = 'モバイル専用' THEN 'モバイル' ELSE '不明' END"""

_ALIAS_VALUES = ", ".join(f"({_sql_text(k)}, {_sql_text(v)})" for k, v in rules.COUNTRY_ALIASES.items())


def _country_sql(col: str) -> str:
    cleaned = f"trim(regexp_replace(coalesce({col}, ''), '<[^>]+>', '', 'g'), {_WS})"
    return f"coalesce((SELECT v FROM country_alias WHERE k = {cleaned}), {cleaned})"


def _region_sql(col: str) -> str:
    raw = f"coalesce({col}, '')"
    return (
        f"CASE WHEN contains({raw}, '西海岸') OR contains({raw}, 'West Coast') THEN '西海岸' "
        f"WHEN contains({raw}, '東海岸') OR contains({raw}, 'East Coast') THEN '東海岸' ELSE '地域不明' END"
    )


def _ts_sql(t: str) -> str:
    p = f"string_split_regex({t}, '[-/T :]')"
    parts = ", ".join(f"coalesce(TRY_CAST({p}[{i}] AS INTEGER), 0)" for i in range(1, 7))
    return (
        f"CASE WHEN regexp_matches({t}, '^(\\d{{4}})[-/](\\d{{1,2}})[-/](\\d{{1,2}})(?:[T ](\\d{{1,2}}):(\\d{{2}})(?::(\\d{{2}}))?)?$') "
        f"THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {parts}), '%Y-%m-%d %H:%M:%S') END"
    )


def _ymd_sql(t: str, sep: str, pattern: str) -> str:
    p = f"string_split_regex({t}, '{sep}')"
    parts = ", ".join(f"TRY_CAST({p}[{i}] AS INTEGER)" for i in range(1, 4))
    return f"CASE WHEN regexp_matches({t}, '{pattern}') THEN CAST(try_strptime(printf('%04d-%02d-%02d', {parts}), '%Y-%m-%d') AS DATE) END"


def _channel_sql(agent: str) -> str:
    a = f"trim({agent}, {_WS})"
    canon = f"CASE WHEN regexp_matches({a}, '^\\d+(\\.0+)?$') THEN regexp_extract({a}, '^0*(\\d+?)(\\.0+)?$', 1) ELSE {a} END"
    return (
        f"CASE WHEN {canon} IS NULL OR {canon} IN ('', 'nan', 'None') THEN 'サポートサイト' "
        f"WHEN {canon} = '110' THEN '公式サイト' ELSE '代理店' || {canon} END"
    )


# The cleaned tables as common table expressions (prefix of a WITH clause).
CLEAN_TABLES_SQL = f"""
country_alias(k, v) AS (VALUES {_ALIAS_VALUES}),
bo_staged AS (
  SELECT *, trim(validity, {_WS}) AS _v, trim(ordered_at, {_WS}) AS _o,
         regexp_replace(trim(amount, {_WS}), ',', '', 'g') AS _a,
         coalesce(package_name, '') AS _pkg, coalesce(business_name, '') AS _biz,
         trim(array_to_string(string_split(trim(validity, {_WS}), '-')[1:3], '-'), {_WS}) AS _head
  FROM billing_orders
),
trials_clean AS (
  SELECT * FROM (
    SELECT row_id, email, {_ts_sql(f"trim(created_at, {_WS})")} AS created_at, agent,
           {_channel_sql('agent')} AS channel, city,
           {_country_sql('city')} AS country, {_region_sql('city')} AS us_region
    FROM trial_signups) t
  WHERE created_at IS NOT NULL
),
trials_clean_own AS (
  SELECT *, channel IN ('サポートサイト', '公式サイト') AS is_own FROM trials_clean
),
first_trial AS (
  SELECT coalesce(email, '') AS user_key, arg_min(channel, row_id) AS channel,
         arg_min(created_at, row_id) AS trial_created_at
  FROM trials_clean GROUP BY 1
),
billing_typed AS (
  SELECT row_id, coalesce(email, '') AS email, package_name, business_name,
    {_ymd_sql('_head', '[-T ]', '^(\\d{4})-(\\d{1,2})-(\\d{1,2})(?:[T ]\\d{1,2}:\\d{2}(?::\\d{2})?)?$')} AS valid_from,
    TRY_CAST(regexp_extract_all(validity, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1)[2] AS DATE) AS valid_to,
    {_ts_sql('_o')} AS ordered_at,
    CASE WHEN regexp_matches(_a, '^[+-]?\\d+(\\.\\d+)?$') THEN TRY_CAST(_a AS DECIMAL(18,2)) END AS amount,
    order_type, coalesce(order_type = '续费', false) AS is_renewal,
    {_TIER_SQL} AS tier, {_TERM_SQL} AS term, {_CATEGORY_SQL} AS order_category,
    city, {_country_sql('city')} AS country, {_region_sql('city')} AS us_region
  FROM bo_staged
),
billing_clean AS (
  SELECT b.row_id, b.email, b.package_name, b.business_name, b.valid_from, b.valid_to, b.ordered_at, b.amount,
         b.order_type, b.is_renewal, b.tier, b.term, b.order_category,
         coalesce(f.channel, 'サポートサイト') AS channel, b.city, b.country, b.us_region
  FROM billing_typed b LEFT JOIN first_trial f ON b.email = f.user_key
  WHERE b.valid_from IS NOT NULL
),
ads_clean AS (
  SELECT * FROM (
    SELECT row_id, {_ymd_sql(f"trim(date, {_WS})", '[-/]', '^(\\d{4})[-/](\\d{1,2})[-/](\\d{1,2})$')} AS date, campaign,
           CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
           CAST(cost AS DECIMAL(18,2)) AS cost
    FROM ad_daily) a
  WHERE date IS NOT NULL
),
web_clean AS (
  SELECT * FROM (
    SELECT row_id,
           CASE WHEN regexp_matches(trim(date, {_WS}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST(trim(date, {_WS}) AS DATE) END AS date,
           page_type, device, landing_page, CAST(sessions AS BIGINT) AS sessions,
           CAST(engaged_sessions AS BIGINT) AS engaged_sessions, CAST(engagement_rate AS DOUBLE) AS engagement_rate,
           CAST(avg_session_duration AS DOUBLE) AS avg_session_duration,
           CAST(coalesce(form_cta_clicks, 0) AS BIGINT) AS form_cta_clicks
    FROM site_traffic) w
  WHERE date IS NOT NULL
)
"""


def with_clean(select_sql: str, ctes: str = "") -> str:
    """A full statement: the cleaned-table CTEs, optional extra CTEs, then the select."""
    extra = f",\n{ctes.strip()}" if ctes.strip() else ""
    return "WITH " + CLEAN_TABLES_SQL.strip() + extra + "\n" + select_sql.strip()


BILLING_CLEAN_SQL = with_clean("SELECT * FROM billing_clean")
TRIALS_CLEAN_SQL = with_clean(
    "SELECT row_id, email, created_at, agent, channel, is_own, city, country, us_region FROM trials_clean_own"
)
ADS_CLEAN_SQL = with_clean("SELECT * FROM ads_clean")
WEB_CLEAN_SQL = with_clean("SELECT * FROM web_clean")
PACKAGE_CLASSIFICATION_SQL = f"""
WITH p AS (SELECT DISTINCT coalesce(package_name, '') AS _pkg, coalesce(business_name, '') AS _biz FROM billing_orders)
SELECT _pkg AS package_name, _biz AS business_name, {_TIER_SQL} AS tier, {_TERM_SQL} AS term,
       {_CATEGORY_SQL} AS order_category
FROM p
"""
COUNTRY_NORMALIZATION_SQL = f"""
WITH country_alias(k, v) AS (VALUES {_ALIAS_VALUES}),
c AS (SELECT DISTINCT coalesce(city, '') AS city FROM (SELECT city FROM billing_orders UNION ALL SELECT city FROM trial_signups))
SELECT city, {_country_sql('city')} AS country, {_region_sql('city')} AS us_region FROM c
"""
CHANNEL_CLASSIFICATION_SQL = f"""
WITH a AS (SELECT DISTINCT agent FROM trial_signups)
SELECT agent, {_channel_sql('agent')} AS channel, {_channel_sql('agent')} IN ('サポートサイト', '公式サイト') AS is_own FROM a
"""
ORDER_CHANNEL_ATTRIBUTION_SQL = with_clean("""
SELECT e.user_key AS email, coalesce(f.channel, 'サポートサイト') AS channel
FROM (SELECT DISTINCT coalesce(email, '') AS user_key FROM billing_orders) e LEFT JOIN first_trial f USING (user_key)
""")


def _quality_sql() -> str:
    def blank(c: str) -> str:
        return f"({c} IS NULL OR trim({c}, {_WS}) = '')"

    def part(table: str, field: str, source: str, parsed: str, drops: bool) -> str:
        dropped = f"count(*) FILTER ({parsed} IS NULL)" if drops else "0"
        return (
            f"SELECT '{table}' AS \"table\", '{field}' AS field, count(*) AS rows, "
            f"count(*) FILTER ({blank(source)}) AS blank, "
            f"count(*) FILTER (NOT {blank(source)} AND {parsed} IS NULL) AS unreadable, "
            f"CAST({dropped} AS BIGINT) AS dropped FROM {table}_parsed"
        )

    ctes = f"""
billing_orders_parsed AS (
  SELECT b.validity, b.ordered_at, b.amount, t.valid_from, t.valid_to, t.ordered_at AS ordered_ts, t.amount AS amount_dec
  FROM billing_orders b JOIN billing_typed t USING (row_id)
),
trial_signups_parsed AS (
  SELECT created_at, {_ts_sql(f"trim(created_at, {_WS})")} AS created_ts FROM trial_signups
),
ad_daily_parsed AS (
  SELECT date, {_ymd_sql(f"trim(date, {_WS})", '[-/]', '^(\\d{4})[-/](\\d{1,2})[-/](\\d{1,2})$')} AS d FROM ad_daily
),
site_traffic_parsed AS (
  SELECT date, CASE WHEN regexp_matches(trim(date, {_WS}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST(trim(date, {_WS}) AS DATE) END AS d
  FROM site_traffic
)"""
    selects = " UNION ALL ".join([
        part("billing_orders", "valid_from", "validity", "valid_from", True),
        part("billing_orders", "valid_to", "validity", "valid_to", False),
        part("billing_orders", "ordered_at", "ordered_at", "ordered_ts", False),
        part("billing_orders", "amount", "amount", "amount_dec", False),
        part("trial_signups", "created_at", "created_at", "created_ts", True),
        part("ad_daily", "date", "date", "d", True),
        part("site_traffic", "date", "date", "d", True),
    ])
    return with_clean(selects, ctes)


LOAD_QUALITY_REPORT_SQL = _quality_sql()
