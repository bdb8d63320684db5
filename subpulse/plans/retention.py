"""Retention reports: lifetime value, plans, churn and win-back.

Inputs are the customer models (user_ltv, plan_user_stats, churn_base,
resubscriptions), each one row per customer or event, so every report is a
grouped aggregate whose shuffle carries one partial row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.functions.mathx import pct, ratio, round1
from subpulse.operators.customers import active_orders, user_category, user_validity_end
from subpulse.operators.cleaning import user_key
from subpulse.operators.stats import ACCURACY, exact_median
from subpulse.plans.periods import CURRENT, PREVIOUS, Period
from subpulse.settings import DEFAULTS, as_date


def _mean(sum_col, count_col):
    return ratio(sum_col, count_col)


def ltv_summary(spark: SparkSession, users: DataFrame, approximate: bool = False) -> DataFrame:
    """Headline figures over paying customers (one row; zeros when empty)."""
    repeater_tenure = F.when(F.col("is_repeater"), F.col("tenure_months"))
    totals = {
        "users": F.count(F.lit(1)),
        "ltv_sum": F.sum("ltv"),
        "orders_sum": F.sum("order_count"),
        "repeaters": F.count_if("is_repeater"),
        "churned": F.count_if("is_churned"),
        "tenure": F.sum(repeater_tenure),
        "tenures": F.count(repeater_tenure),
    }
    named = [total.alias(name) for name, total in totals.items()]
    value = F.col("ltv").cast("double")
    if approximate:
        agg = users.agg(*named, F.percentile_approx(value, 0.5, ACCURACY).alias("median"))
    else:
        # Totals per distinct value first: the percentile and the sums then come from one pass over the customers.
        median = F.percentile(value, F.lit(0.5), F.col("users")).alias("median")
        agg = users.groupBy("ltv").agg(*named).agg(*[F.sum(name).alias(name) for name in totals], median)
    agg = agg.na.fill(0, ["users", "repeaters", "churned", "tenures"])
    n = F.col("users")
    return agg.select(
        "users",
        _mean(F.col("ltv_sum"), n).alias("avg_ltv"),
        F.coalesce(F.col("median"), F.lit(0.0)).alias("median_ltv"),
        _mean(F.col("orders_sum"), n).alias("avg_orders"),
        pct(F.col("repeaters"), n).alias("repeater_pct"),
        pct(F.col("churned"), n).alias("churned_pct"),
        _mean(F.col("tenure"), F.col("tenures")).alias("avg_repeater_tenure"),
    )


def active_user_count(billing: DataFrame, start=DEFAULTS.start) -> DataFrame:
    """Customers whose latest non-VPN end is on or after the period start."""
    ends = user_validity_end(billing)
    return ends.agg(F.count_if(F.col("last_end") >= F.lit(as_date(start))).alias("users"))


def _label_position(col, labels):
    return F.array_position(F.array(*[F.lit(x) for x in labels]), col).cast("int")


def active_users_by_plan(billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Active customers per short plan label in the fixed label order."""
    active = active_orders(billing, as_of).groupBy(user_key(F.col("email")).alias("email")).agg(
        F.max_by("tier", "row_id").alias("tier")
    )
    joined = active.join(user_category(billing), "email", "left").filter(
        ~F.col("category").eqNullSafe(rules.CATEGORY_OTHER)
    )
    labelled = joined.select(rules.short_plan(F.col("category"), F.col("tier")).alias("label"))
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    return counts.select(_label_position(F.col("label"), rules.SHORT_PLAN_LABELS).alias("position"), "label", "users").orderBy(
        F.asc_nulls_last("position"), "label"
    )


def plan_ltv_comparison(plan_users: DataFrame) -> DataFrame:
    """Per named plan: customers, mean value, mean orders, repeat share, repeater tenure."""
    agg = plan_users.groupBy("plan").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("ltv").alias("ltv_sum"),
        F.sum("order_count").alias("orders_sum"),
        F.count_if("is_repeater").alias("repeaters"),
        F.avg(F.when(F.col("is_repeater"), F.col("tenure_months"))).alias("rep_tenure"),
    )
    n = F.col("users")
    return agg.select(
        _label_position(F.col("plan"), rules.NAMED_PLANS).alias("position"),
        "plan",
        "users",
        round1(_mean(F.col("ltv_sum"), n)).alias("avg_ltv"),
        round1(_mean(F.col("orders_sum"), n)).alias("avg_orders"),
        round1(pct(F.col("repeaters"), n)).alias("repeat_pct"),
        round1(F.coalesce(F.col("rep_tenure"), F.lit(0.0))).alias("avg_repeater_tenure"),
    ).orderBy("position")


def plan_retention_summary(plan_users: DataFrame) -> DataFrame:
    """plan_ltv_comparison without mean orders, largest plans first."""
    return plan_ltv_comparison(plan_users).select(
        "plan", "users", "avg_ltv", "repeat_pct", "avg_repeater_tenure"
    ).orderBy(F.desc("users"), F.asc("plan"))


def _count_bucket(order_count):
    sort = F.least(order_count, F.lit(11)).cast("int")
    bucket = F.when(order_count >= 11, F.lit("11+")).otherwise(order_count.cast("string"))
    return bucket, sort


def order_count_histogram(users: DataFrame) -> DataFrame:
    """Paying customers by number of paid orders, 1 to 10 and 11+."""
    bucket, sort = _count_bucket(F.col("order_count"))
    return users.groupBy(bucket.alias("bucket"), sort.alias("sort")).agg(F.count(F.lit(1)).alias("users")).orderBy("sort")


def plan_order_count_histogram(plan_users: DataFrame, plan: str | None = None) -> DataFrame:
    """Customers of each named plan by number of merged orders on that plan."""
    df = plan_users if plan is None else plan_users.filter(F.col("plan") == plan)
    bucket, sort = _count_bucket(F.col("order_count"))
    return df.groupBy("plan", bucket.alias("bucket"), sort.alias("sort")).agg(
        F.count(F.lit(1)).alias("users")
    ).orderBy("plan", "sort")


# ---------------------------------------------------------------- churn

def _churn_stats(base: DataFrame, period: Period, name: str):
    end = F.col("last_validity_end")
    inside = period.has_day(end)
    return [
        F.count_if(inside).alias(f"{name}_churned"),
        F.avg(F.when(inside, F.col("tenure_months"))).alias(f"{name}_tenure"),
        F.sum(F.when(inside, F.col("ltv"))).alias(f"{name}_ltv"),
        F.count_if(end >= F.lit(period.start)).alias(f"{name}_base"),
    ]


def period_churn(base: DataFrame, period: Period) -> DataFrame:
    """Customers whose latest paid end falls in each period, with the churn rate."""
    prev = period.previous()
    agg = base.agg(*_churn_stats(base, period, "c"), *_churn_stats(base, prev, "p"))

    def row(label, p):
        churned = F.col(f"{p}_churned")
        return F.struct(
            F.lit(label).alias("period"),
            churned.alias("churned"),
            F.coalesce(F.col(f"{p}_tenure"), F.lit(0.0)).alias("avg_tenure"),
            ratio(F.col(f"{p}_ltv"), churned).alias("avg_ltv"),
            F.col(f"{p}_base").alias("base"),
            pct(churned, F.col(f"{p}_base")).alias("churn_rate"),
        )

    return agg.select(F.inline(F.array(row(CURRENT, "c"), row(PREVIOUS, "p"))))


def net_user_change(funnel: DataFrame, churn: DataFrame) -> DataFrame:
    """New conversions minus churned customers, per period."""
    j = funnel.select("period", "new_users").join(churn.select("period", "churned"), "period", "inner")
    return j.select(
        "period", "new_users", "churned", (F.col("new_users") - F.col("churned")).alias("net")
    ).orderBy(F.when(F.col("period") == CURRENT, 0).otherwise(1))


def _churned_in(base: DataFrame, period: Period) -> DataFrame:
    return base.filter(period.has_day(F.col("last_validity_end")))


def churn_by_plan(base: DataFrame, period: Period, top: int = 8) -> DataFrame:
    """The plans with the most churned customers, unknown removed before the cut."""
    counts = _churned_in(base, period).groupBy("plan").agg(F.count(F.lit(1)).alias("churned"))
    return counts.filter(F.col("plan") != rules.UNKNOWN).orderBy(F.desc("churned"), F.asc("plan")).limit(top)


def churn_by_country(base: DataFrame, period: Period, top: int = 10) -> DataFrame:
    """The countries with the most churned customers, unknown removed after the cut."""
    counts = _churned_in(base, period).groupBy("country").agg(F.count(F.lit(1)).alias("churned"))
    topk = counts.orderBy(F.desc("churned"), F.asc("country")).limit(top)
    return topk.filter(F.col("country") != rules.UNKNOWN).orderBy(F.desc("churned"), F.asc("country"))


def churn_by_channel(base: DataFrame, period: Period) -> DataFrame:
    """Churned customers per acquisition channel."""
    return _churned_in(base, period).groupBy("channel").agg(F.count(F.lit(1)).alias("churned")).orderBy(
        F.desc("churned"), "channel"
    )


def _band_table(spark: SparkSession, bands) -> DataFrame:
    labels = [label for _, label in bands]
    return spark.range(len(labels)).select(
        (F.col("id") + 1).cast("int").alias("position"),
        F.element_at(F.array(*[F.lit(x) for x in labels]), (F.col("id") + 1).cast("int")).alias("band"),
    )


def _band_counts(spark: SparkSession, df: DataFrame, value, bands, name: str) -> DataFrame:
    pos, _ = rules.band(value, bands)
    counts = df.groupBy(pos.alias("position")).agg(F.count(F.lit(1)).alias(name))
    out = F.broadcast(_band_table(spark, bands)).join(counts, "position", "left")
    return out.select("position", "band", F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name)).orderBy("position")


def churn_tenure_histogram(spark: SparkSession, base: DataFrame, period: Period) -> DataFrame:
    """Churned customers in five tenure bands, empty bands included."""
    return _band_counts(spark, _churned_in(base, period), F.col("tenure_months"), rules.TENURE_BANDS, "churned")


# ---------------------------------------------------------------- win-back

def resubscription_summary(resubs: DataFrame, users: DataFrame) -> DataFrame:
    """Win-back events, customers, mean and median gap, and return rate."""
    median = exact_median(resubs, "gap_days").select("median").scalar()
    expired = users.agg(F.count_if("is_churned")).scalar()
    agg = resubs.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("email").alias("users"),
        F.avg("gap_days").alias("avg_gap"),
    )
    return agg.select(
        "events",
        "users",
        F.coalesce(F.col("avg_gap"), F.lit(0.0)).alias("avg_gap"),
        F.coalesce(median, F.lit(0.0)).alias("median_gap"),
        pct(F.col("users"), expired).alias("rate"),
    )


def resubscription_by_gap(spark: SparkSession, resubs: DataFrame) -> DataFrame:
    """Win-back events in six gap bands, empty bands included."""
    return _band_counts(spark, resubs, F.col("gap_days"), rules.GAP_BANDS, "events")


def resubscription_by_plan(resubs: DataFrame, users: DataFrame, top: int = 8) -> DataFrame:
    """Win-back events by the customer's current plan, top named plans."""
    j = resubs.select("email").join(users.select("email", "plan"), "email", "left")
    counts = j.groupBy(F.coalesce(F.col("plan"), F.lit(rules.UNKNOWN)).alias("plan")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.filter(F.col("plan") != rules.UNKNOWN).orderBy(F.desc("events"), F.asc("plan")).limit(top)


def approx_resubscription_gaps(resubs: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Event count and approximate gap quartiles (rank error within 1/accuracy)."""
    agg = resubs.agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("gap_days", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "events",
        F.col("q")[0].cast("bigint").alias("p25"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.customers import with_customers
    from subpulse.plans.periods import sql_bounds

    b = sql_bounds(Period.of())
    periods = f"""
periods(period, ps, pe, ord) AS (VALUES ('current', {b['S']}, {b['E']}, 0), ('previous', {b['PS']}, {b['PE']}, 1)),
churned_now AS (SELECT * FROM churn_base WHERE last_validity_end BETWEEN {b['S']} AND {b['E']}),
resub AS (
  SELECT row_id, email, gap_days FROM (
    SELECT row_id, coalesce(email, '') AS email,
           CAST(trunc((epoch(ordered_at) - epoch(CAST(lag(valid_to) OVER w AS TIMESTAMP))) / 86400) AS BIGINT) AS gap_days
    FROM billing_clean
    WHERE tier IS DISTINCT FROM 'VPN' AND ordered_at IS NOT NULL AND valid_to IS NOT NULL
    WINDOW w AS (PARTITION BY coalesce(email, '') ORDER BY ordered_at, row_id)) x
  WHERE gap_days > 1
)
"""
    tenure_case = " ".join(
        f"WHEN tenure_months <= {u} THEN {i}" for i, (u, _) in enumerate(rules.TENURE_BANDS, start=1) if u is not None
    )
    gap_case = " ".join(
        f"WHEN gap_days <= {u} THEN {i}" for i, (u, _) in enumerate(rules.GAP_BANDS, start=1) if u is not None
    )
    tenure_labels = ", ".join(f"({i}, '{lab}')" for i, (_, lab) in enumerate(rules.TENURE_BANDS, start=1))
    gap_labels = ", ".join(f"({i}, '{lab}')" for i, (_, lab) in enumerate(rules.GAP_BANDS, start=1))
    plan_pos = " ".join(f"WHEN '{p}' THEN {i}" for i, p in enumerate(rules.NAMED_PLANS, start=1))
    short_pos = " ".join(f"WHEN '{p}' THEN {i}" for i, p in enumerate(rules.SHORT_PLAN_LABELS, start=1))
    plan_cmp = f"""
SELECT CAST(CASE plan {plan_pos} END AS INTEGER) AS position, plan, count(*) AS users,
       round_even(CAST(sum(ltv) AS DOUBLE) / count(*) * 10, 0) / 10 AS avg_ltv,
       round_even(CAST(sum(order_count) AS DOUBLE) / count(*) * 10, 0) / 10 AS avg_orders,
       round_even(100.0 * count_if(is_repeater) / count(*) * 10, 0) / 10 AS repeat_pct,
       round_even(coalesce(avg(tenure_months) FILTER (is_repeater), 0.0) * 10, 0) / 10 AS avg_repeater_tenure
FROM plan_user_stats GROUP BY plan"""
    from subpulse.operators.customers import _as_of_sql

    return {
        "ltv_summary": with_customers("""
SELECT count(*) AS users,
       CASE WHEN count(*) > 0 THEN CAST(sum(ltv) AS DOUBLE) / count(*) ELSE 0.0 END AS avg_ltv,
       coalesce(median(CAST(ltv AS DOUBLE)), 0.0) AS median_ltv,
       CASE WHEN count(*) > 0 THEN CAST(sum(order_count) AS DOUBLE) / count(*) ELSE 0.0 END AS avg_orders,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(is_repeater) / count(*) ELSE 0.0 END AS repeater_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(is_churned) / count(*) ELSE 0.0 END AS churned_pct,
       coalesce(avg(tenure_months) FILTER (is_repeater), 0.0) AS avg_repeater_tenure
FROM user_ltv""", periods),
        "active_user_count": with_customers(f"""
SELECT count(*) AS users FROM (
  SELECT coalesce(email, '') AS email, max(valid_to) AS last_end FROM billing_clean
  WHERE tier IS DISTINCT FROM 'VPN' GROUP BY 1) x WHERE last_end >= {b['S']}""", periods),
        "active_users_by_plan": with_customers(f"""
SELECT CAST(CASE label {short_pos} END AS INTEGER) AS position, label, count(*) AS users FROM (
  SELECT c.category || '・' || CASE WHEN a.tier IN ('ベーシック', 'プレミアム') THEN a.tier ELSE '不明' END AS label
  FROM (SELECT coalesce(email, '') AS email, arg_max(tier, row_id) AS tier FROM billing_clean
        WHERE CAST(valid_to AS TIMESTAMP) >= {_as_of_sql()} AND tier IS NOT NULL AND tier <> 'VPN' GROUP BY 1) a
  JOIN cat c USING (email) WHERE c.category <> 'その他') x
GROUP BY label""", periods),
        "plan_ltv_comparison": with_customers(plan_cmp, periods),
        "plan_retention_summary": with_customers(
            f"SELECT plan, users, avg_ltv, repeat_pct, avg_repeater_tenure FROM ({plan_cmp}) x", periods
        ),
        "order_count_histogram": with_customers("""
SELECT CASE WHEN order_count >= 11 THEN '11+' ELSE CAST(order_count AS VARCHAR) END AS bucket,
       CAST(least(order_count, 11) AS INTEGER) AS sort, count(*) AS users
FROM user_ltv GROUP BY 1, 2""", periods),
        "plan_order_count_histogram": with_customers("""
SELECT plan, CASE WHEN order_count >= 11 THEN '11+' ELSE CAST(order_count AS VARCHAR) END AS bucket,
       CAST(least(order_count, 11) AS INTEGER) AS sort, count(*) AS users
FROM plan_user_stats GROUP BY 1, 2, 3""", periods),
        "period_churn": with_customers("""
SELECT p.period,
       count(*) FILTER (c.last_validity_end BETWEEN p.ps AND p.pe) AS churned,
       coalesce(avg(c.tenure_months) FILTER (c.last_validity_end BETWEEN p.ps AND p.pe), 0.0) AS avg_tenure,
       CASE WHEN count(*) FILTER (c.last_validity_end BETWEEN p.ps AND p.pe) > 0
            THEN CAST(sum(c.ltv) FILTER (c.last_validity_end BETWEEN p.ps AND p.pe) AS DOUBLE)
                 / count(*) FILTER (c.last_validity_end BETWEEN p.ps AND p.pe) ELSE 0.0 END AS avg_ltv,
       count(*) FILTER (c.last_validity_end >= p.ps) AS base,
       CASE WHEN count(*) FILTER (c.last_validity_end >= p.ps) > 0
            THEN 100.0 * count(*) FILTER (c.last_validity_end BETWEEN p.ps AND p.pe) / count(*) FILTER (c.last_validity_end >= p.ps)
            ELSE 0.0 END AS churn_rate
FROM periods p LEFT JOIN churn_base c ON true GROUP BY p.period""", periods),
        "churn_by_plan": with_customers("""
SELECT plan, count(*) AS churned FROM churned_now WHERE plan <> '不明' GROUP BY plan ORDER BY churned DESC, plan LIMIT 8""", periods),
        "churn_by_country": with_customers("""
SELECT country, churned FROM (
  SELECT country, count(*) AS churned FROM churned_now GROUP BY country ORDER BY churned DESC, country LIMIT 10) x
WHERE country <> '不明'""", periods),
        "churn_by_channel": with_customers("SELECT channel, count(*) AS churned FROM churned_now GROUP BY channel", periods),
        "churn_tenure_histogram": with_customers(f"""
SELECT CAST(l.position AS INTEGER) AS position, l.band, coalesce(c.churned, 0) AS churned
FROM (VALUES {tenure_labels}) l(position, band)
LEFT JOIN (SELECT CASE {tenure_case} ELSE {len(rules.TENURE_BANDS)} END AS position, count(*) AS churned
           FROM churned_now GROUP BY 1) c USING (position)""", periods),
        "resubscription_summary": with_customers("""
SELECT count(*) AS events, count(DISTINCT email) AS users, coalesce(avg(gap_days), 0.0) AS avg_gap,
       coalesce(median(CAST(gap_days AS DOUBLE)), 0.0) AS median_gap,
       CASE WHEN (SELECT count_if(is_churned) FROM user_ltv) > 0
            THEN 100.0 * count(DISTINCT email) / (SELECT count_if(is_churned) FROM user_ltv) ELSE 0.0 END AS rate
FROM resub""", periods),
        "resubscription_by_gap": with_customers(f"""
SELECT CAST(l.position AS INTEGER) AS position, l.band, coalesce(c.events, 0) AS events
FROM (VALUES {gap_labels}) l(position, band)
LEFT JOIN (SELECT CASE {gap_case} ELSE {len(rules.GAP_BANDS)} END AS position, count(*) AS events
           FROM resub GROUP BY 1) c USING (position)""", periods),
        "resubscription_by_plan": with_customers("""
SELECT plan, count(*) AS events FROM (
  SELECT coalesce(u.plan, '不明') AS plan FROM resub r LEFT JOIN user_ltv u USING (email)) x
WHERE plan <> '不明' GROUP BY plan ORDER BY events DESC, plan LIMIT 8""", periods),
        "net_user_change": None,
    }


RETENTION_SQL = {k: v for k, v in _reference_sql().items() if v is not None}
