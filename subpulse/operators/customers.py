"""Per-customer models: populations, lifetime value, plans and churn base.

All customer attributes come from one grouped aggregation over the order
table keyed by email: conditional aggregates pick out the paid rows, the
non-VPN rows and the latest rows, so the model costs a single shuffle and
a hot email combines map-side instead of forming one oversized group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.functions.mathx import whole_days
from subpulse.operators.cleaning import first_trial_channel, user_key
from subpulse.settings import DEFAULTS, as_datetime


def is_paid(tier: Column, amount: Column) -> Column:
    """Real subscriptions with a positive amount: tier set and not VPN."""
    return F.coalesce(tier.isNotNull() & (tier != rules.VPN) & (amount > 0), F.lit(False))


def not_vpn(tier: Column) -> Column:
    """Not VPN; a null tier (test order) counts as not VPN."""
    return ~tier.eqNullSafe(rules.VPN)


def paid_orders(billing: DataFrame) -> DataFrame:
    """Order rows behind lifetime value: tier set, not VPN, amount > 0."""
    return billing.filter(is_paid(F.col("tier"), F.col("amount")))


def active_orders(billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Orders whose validity end, at midnight, is at or after as_of (not VPN or test)."""
    a = F.lit(as_datetime(as_of)).cast("timestamp_ntz")
    running = F.col("valid_to").cast("timestamp_ntz") >= a
    return billing.filter(running & F.col("tier").isNotNull() & (F.col("tier") != rules.VPN))


def tenure_months(first: Column, last: Column, days_per_month: float = DEFAULTS.days_per_month) -> Column:
    return whole_days(first, last).cast("double") / F.lit(days_per_month)


def _latest_key(ordered_at: Column, row_id: Column) -> Column:
    """A number that orders paid rows by time, an unreadable time last, then by row_id.

    Spark combines rows by a number of fixed width in a hash table; by a struct it would sort them all first.
    """
    wide = "decimal(38,0)"
    rows = F.lit("20000000000000000000").cast("decimal(20,0)")  # more than there are row_ids
    minutes = (F.unix_date(ordered_at.cast("date")).cast("bigint") * 24 + F.hour(ordered_at)) * 60 + F.minute(ordered_at)
    micros = minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ordered_at) * 1_000_000).cast("bigint")
    timed = (micros.cast("decimal(18,0)") * rows).cast(wide)
    return (F.coalesce(timed, F.lit("1" + "0" * 37).cast(wide)) + row_id.cast("decimal(19,0)")).cast(wide)


def _latest_plan(paid: Column) -> list[Column]:
    """Aggregates for the row_id, tier and term of the latest paid row."""
    key = F.when(paid, _latest_key(F.col("ordered_at"), F.col("row_id")))
    code = rules.label_code(F.col("tier"), rules.PAID_TIERS) * 10 + rules.label_code(F.col("term"), rules.TERMS)
    return [F.max_by("row_id", key).alias("latest_row"), F.max_by(code, key).alias("latest_code")]


def _latest_tier_and_term() -> tuple[Column, Column]:
    code = F.col("latest_code")
    return rules.label_of(F.floor(code / 10), rules.PAID_TIERS), rules.label_of(code % 10, rules.TERMS)


def customer_facts(billing: DataFrame, as_of=DEFAULTS.as_of, days_per_month: float = DEFAULTS.days_per_month) -> DataFrame:
    """One row per email of the order table with every customer attribute."""
    paid = is_paid(F.col("tier"), F.col("amount"))
    nv = not_vpn(F.col("tier"))
    biz = F.col("business_name")
    agg = billing.groupBy(user_key(F.col("email")).alias("email")).agg(
        F.bool_or(F.coalesce(biz.contains("テレビ"), F.lit(False))).alias("has_tv"),
        F.bool_or(F.coalesce(biz.contains(rules.MOBILE), F.lit(False))).alias("has_mobile"),
        F.count_if(nv).alias("non_vpn_rows"),
        F.max(F.when(nv, F.col("valid_to"))).alias("last_end"),
        F.count_if(paid).alias("order_count"),
        F.sum(F.when(paid, F.col("amount"))).alias("ltv"),
        F.count_if(paid & F.col("is_renewal")).alias("renewal_count"),
        F.min(F.when(paid, F.col("ordered_at"))).alias("first_order"),
        F.max(F.when(paid, F.col("ordered_at"))).alias("last_order"),
        F.min(F.when(paid, F.col("valid_from"))).alias("first_day"),
        F.max(F.when(paid, F.col("valid_to"))).alias("last_validity_end"),
        *_latest_plan(paid),
        F.max_by("country", "row_id").alias("last_country"),
    )
    category = rules.lifetime_category(F.col("has_tv"), F.col("has_mobile"))
    a = F.lit(as_datetime(as_of)).cast("timestamp_ntz")
    return agg.select(
        "*",
        category.alias("category"),
        tenure_months(F.col("first_order"), F.col("last_order"), days_per_month).alias("tenure_months"),
        (F.col("order_count") >= 2).alias("is_repeater"),
        F.coalesce(F.col("last_validity_end").cast("timestamp_ntz") < a, F.lit(False)).alias("is_churned"),
        rules.full_plan(category, *_latest_tier_and_term()).alias("plan"),
    )


def user_category(billing: DataFrame) -> DataFrame:
    """Lifetime category per email: combo if any TV order, else mobile, else other."""
    biz = F.col("business_name")
    agg = billing.groupBy(user_key(F.col("email")).alias("email")).agg(
        F.bool_or(F.coalesce(biz.contains("テレビ"), F.lit(False))).alias("has_tv"),
        F.bool_or(F.coalesce(biz.contains(rules.MOBILE), F.lit(False))).alias("has_mobile"),
    )
    return agg.select("email", rules.lifetime_category(F.col("has_tv"), F.col("has_mobile")).alias("category"))


def user_validity_end(billing: DataFrame) -> DataFrame:
    """Latest subscription end per email over non-VPN rows (test and free included)."""
    return (
        billing.filter(not_vpn(F.col("tier")))
        .groupBy(user_key(F.col("email")).alias("email"))
        .agg(F.max("valid_to").alias("last_end"))
    )


def latest_user_plan(billing: DataFrame) -> DataFrame:
    """Tier and term of each paying customer's most recent paid order."""
    latest = (
        paid_orders(billing)
        .groupBy(user_key(F.col("email")).alias("email"))
        .agg(*_latest_plan(F.lit(True)))
    )
    tier, term = _latest_tier_and_term()
    return latest.select("email", F.col("latest_row").alias("row_id"), tier.alias("tier"), term.alias("term"))


USER_LTV_COLUMNS = [
    "email", "ltv", "order_count", "renewal_count", "first_order", "last_order", "last_validity_end",
    "tenure_months", "is_repeater", "is_churned", "plan",
]


def user_ltv(billing: DataFrame, as_of=DEFAULTS.as_of, facts: DataFrame | None = None) -> DataFrame:
    """Per paying customer: value, order counts, tenure, repeat and churn flags, plan."""
    facts = customer_facts(billing, as_of) if facts is None else facts
    return facts.filter(F.col("order_count") > 0).select(
        "email",
        F.col("ltv").cast("decimal(28,2)").alias("ltv"),
        "order_count", "renewal_count", "first_order", "last_order", "last_validity_end",
        "tenure_months", "is_repeater", "is_churned", "plan",
    )


CHURN_BASE_COLUMNS = [
    "email", "ltv", "order_count", "last_validity_end", "tenure_months", "is_repeater", "is_churned",
    "plan", "country", "channel",
]


def churn_base(facts: DataFrame, trials: DataFrame) -> DataFrame:
    """user_ltv rows with the country of the last order row and the trial channel.

    The channel is joined to one row per customer, never to the order rows.
    """
    channels = first_trial_channel(trials).withColumnRenamed("user_key", "email")
    return facts.filter(F.col("order_count") > 0).join(channels, "email", "left").select(
        "email",
        F.col("ltv").cast("decimal(28,2)").alias("ltv"),
        "order_count", "last_validity_end", "tenure_months", "is_repeater", "is_churned", "plan",
        F.coalesce(F.col("last_country"), F.lit(rules.UNKNOWN)).alias("country"),
        F.coalesce(F.col("channel"), F.lit(rules.SUPPORT_SITE)).alias("channel"),
    )


def plan_user_stats(billing: DataFrame, days_per_month: float = DEFAULTS.days_per_month) -> DataFrame:
    """Per named plan and customer: orders merged by day, value, first and last order.

    Paid rows are first merged per customer, tier, term and day, which
    combines map-side.  So the join with the lifetime category meets a few
    rows per day even for a customer who holds a large share of all orders.
    """
    cats = user_category(billing).withColumnRenamed("email", "user_key")
    days = (
        paid_orders(billing)
        .filter(F.col("ordered_at").isNotNull())
        .groupBy(user_key(F.col("email")).alias("user_key"), "tier", "term", F.to_date("ordered_at").alias("day"))
        .agg(F.min_by("ordered_at", "row_id").alias("order_time"), F.min("row_id").alias("row_id"), F.sum("amount").alias("amount"))
    )
    paid = (
        days.join(cats, "user_key", "left")
        .withColumn("plan", rules.full_plan(F.col("category"), F.col("tier"), F.col("term")))
        .filter(F.col("plan").isin(rules.NAMED_PLANS))
    )
    merged = paid.groupBy("plan", "user_key", "day").agg(
        F.min_by("order_time", "row_id").alias("order_time"),
        F.sum("amount").alias("amount"),
    )
    per_user = merged.groupBy("plan", "user_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("ltv"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"),
    )
    return per_user.select(
        "plan",
        F.col("user_key").alias("email"),
        "order_count",
        F.col("ltv").cast("decimal(28,2)").alias("ltv"),
        "first_order",
        "last_order",
        tenure_months(F.col("first_order"), F.col("last_order"), days_per_month).alias("tenure_months"),
        (F.col("order_count") >= 2).alias("is_repeater"),
    )


# ---------------------------------------------------------------- reference SQL

def _as_of_sql(as_of=DEFAULTS.as_of) -> str:
    return f"TIMESTAMP '{as_datetime(as_of).isoformat(sep=' ')}'"


_PAID_SQL = "tier IS NOT NULL AND tier <> 'VPN' AND amount > 0"
_DAYS_SQL = "CAST(trunc((epoch({b}) - epoch({a})) / 86400) AS BIGINT)"

# Customer-level CTEs shared by the reference statements.
CUSTOMER_CTES_SQL = f"""
paid AS (SELECT * FROM billing_clean WHERE {_PAID_SQL}),
cat AS (
  SELECT coalesce(email, '') AS email,
    CASE WHEN bool_or(coalesce(contains(business_name, 'テレビ'), false)) THEN 'コンボ'
         WHEN bool_or(coalesce(contains(business_name, 'モバイル'), false)) THEN 'モバイル' ELSE 'その他' END AS category
  FROM billing_clean GROUP BY 1
),
latest AS (
  SELECT email, row_id, tier, term FROM (
    SELECT coalesce(email, '') AS email, row_id, tier, term,
           row_number() OVER (PARTITION BY coalesce(email, '')
                              ORDER BY ordered_at IS NULL DESC, ordered_at DESC, row_id DESC) AS rn
    FROM paid) x WHERE rn = 1
),
ult AS (
  SELECT coalesce(email, '') AS email, CAST(sum(amount) AS DECIMAL(28,2)) AS ltv, count(*) AS order_count,
         CAST(count_if(is_renewal) AS BIGINT) AS renewal_count, min(ordered_at) AS first_order,
         max(ordered_at) AS last_order, max(valid_to) AS last_validity_end
  FROM paid GROUP BY 1
),
user_ltv AS (
  SELECT u.email, u.ltv, u.order_count, u.renewal_count, u.first_order, u.last_order, u.last_validity_end,
         {_DAYS_SQL.format(a='u.first_order', b='u.last_order')} / 30.44 AS tenure_months,
         u.order_count >= 2 AS is_repeater,
         coalesce(CAST(u.last_validity_end AS TIMESTAMP) < {_as_of_sql()}, false) AS is_churned,
         CASE WHEN c.category IN ('モバイル', 'コンボ') AND l.tier IN ('ベーシック', 'プレミアム') AND l.term IN ('1ヶ月', '12ヶ月')
              THEN c.category || '・' || l.tier || '（' || l.term || '）' ELSE '不明' END AS plan
  FROM ult u JOIN latest l USING (email) LEFT JOIN cat c USING (email)
),
churn_base AS (
  SELECT u.email, u.ltv, u.order_count, u.last_validity_end, u.tenure_months, u.is_repeater, u.is_churned, u.plan,
         coalesce(lc.country, '不明') AS country, coalesce(ch.channel, '不明') AS channel
  FROM user_ltv u
  LEFT JOIN (SELECT coalesce(email, '') AS email, arg_max(country, row_id) AS country,
                    max(channel) AS channel FROM billing_clean GROUP BY 1) lc USING (email)
  LEFT JOIN (SELECT coalesce(email, '') AS email, max(channel) AS channel FROM billing_clean GROUP BY 1) ch USING (email)
),
plan_rows AS (
  SELECT p.*, coalesce(p.email, '') AS user_key,
         CASE WHEN c.category IN ('モバイル', 'コンボ') AND p.tier IN ('ベーシック', 'プレミアム') AND p.term IN ('1ヶ月', '12ヶ月')
              THEN c.category || '・' || p.tier || '（' || p.term || '）' END AS plan
  FROM paid p LEFT JOIN cat c ON coalesce(p.email, '') = c.email
  WHERE p.ordered_at IS NOT NULL
),
plan_days AS (
  SELECT plan, user_key, CAST(ordered_at AS DATE) AS day, arg_min(ordered_at, row_id) AS order_time, sum(amount) AS amount
  FROM plan_rows WHERE plan IS NOT NULL GROUP BY 1, 2, 3
),
plan_user_stats AS (
  SELECT plan, user_key AS email, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(28,2)) AS ltv,
         min(order_time) AS first_order, max(order_time) AS last_order,
         {_DAYS_SQL.format(a='min(order_time)', b='max(order_time)')} / 30.44 AS tenure_months,
         count(*) >= 2 AS is_repeater
  FROM plan_days GROUP BY 1, 2
)
"""


def with_customers(select_sql: str, ctes: str = "") -> str:
    from subpulse.operators.cleaning import with_clean

    extra = CUSTOMER_CTES_SQL.strip() + (f",\n{ctes.strip()}" if ctes.strip() else "")
    return with_clean(select_sql, extra)


PAID_ORDERS_SQL = with_customers(
    "SELECT row_id, email, valid_from, valid_to, ordered_at, amount, tier, term, channel, country FROM paid"
)
ACTIVE_ORDERS_SQL = with_customers(f"""
SELECT row_id, email, valid_from, valid_to, amount, tier, country FROM billing_clean
WHERE CAST(valid_to AS TIMESTAMP) >= {_as_of_sql()} AND tier IS NOT NULL AND tier <> 'VPN'
""")
USER_CATEGORY_SQL = with_customers("SELECT email, category FROM cat")
USER_VALIDITY_END_SQL = with_customers("""
SELECT coalesce(email, '') AS email, max(valid_to) AS last_end FROM billing_clean
WHERE tier IS DISTINCT FROM 'VPN' GROUP BY 1
""")
LATEST_USER_PLAN_SQL = with_customers("SELECT email, row_id, tier, term FROM latest")
USER_LTV_SQL = with_customers("SELECT * FROM user_ltv")
CHURN_BASE_SQL = with_customers("SELECT * FROM churn_base")
PLAN_USER_STATS_SQL = with_customers("SELECT * FROM plan_user_stats")
