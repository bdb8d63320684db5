"""Country reports: ordering customers and trials per country, US coasts, map codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.operators.cleaning import user_key
from subpulse.operators.customers import active_orders
from subpulse.plans.periods import Period
from subpulse.settings import DEFAULTS

DROPPED_COUNTRY = "0"


def country_summary(billing: DataFrame, trials: DataFrame, period: Period, keep_trial_only: bool = False) -> DataFrame:
    """Distinct ordering customers and trial rows per country in the period.

    By default countries come from the order side (a left join), so
    countries with trials only are absent; keep_trial_only keeps them.
    """
    users = (
        period.rows(billing, "valid_from")
        .groupBy("country")
        .agg(F.count_distinct(user_key(F.col("email"))).alias("users"))
    )
    t = trials.filter(period.has_time(F.col("created_at"))).groupBy("country").agg(F.count(F.lit(1)).alias("trials"))
    joined = users.join(t, "country", "full" if keep_trial_only else "left")
    return joined.select(
        "country",
        F.coalesce(F.col("users"), F.lit(0).cast("bigint")).alias("users"),
        F.coalesce(F.col("trials"), F.lit(0).cast("bigint")).alias("trials"),
    ).filter(F.col("country") != DROPPED_COUNTRY).orderBy(F.desc("users"), F.asc("country"))


def us_region_breakdown(billing: DataFrame, period: Period) -> DataFrame:
    """Distinct US customers ordering in the period per coast region."""
    us = period.rows(billing, "valid_from").filter(F.col("country") == rules.USA)
    return us.groupBy("us_region").agg(F.count_distinct(user_key(F.col("email"))).alias("users")).orderBy(
        F.desc("users"), "us_region"
    )


def active_users_by_country(billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Customers with a running subscription at as_of per order country."""
    return (
        active_orders(billing, as_of)
        .groupBy("country")
        .agg(F.count_distinct(user_key(F.col("email"))).alias("users"))
        .filter(F.col("country") != DROPPED_COUNTRY)
        .orderBy(F.desc("users"), "country")
    )


def iso_codes(spark: SparkSession) -> DataFrame:
    """The constant country -> ISO alpha-3 table."""
    items = list(rules.ISO3_CODES.items())
    pairs = F.array(*[F.struct(F.lit(c).alias("country"), F.lit(i).alias("iso3")) for c, i in items])
    return spark.range(1).select(F.inline(pairs))


def active_country_iso(spark: SparkSession, billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Active customers per country with its ISO code; countries without one are dropped."""
    return (
        active_users_by_country(billing, as_of)
        .join(F.broadcast(iso_codes(spark)), "country", "inner")
        .select("country", "iso3", "users")
        .orderBy(F.desc("users"), "country")
    )


def approx_country_users(billing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per country over all time (HyperLogLog++)."""
    return (
        billing.groupBy("country")
        .agg(F.approx_count_distinct(user_key(F.col("email")), rsd).alias("users"))
        .filter(F.col("country") != DROPPED_COUNTRY)
    )


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.customers import _as_of_sql, with_customers
    from subpulse.plans.periods import sql_bounds

    b = sql_bounds(Period.of())
    iso = ", ".join(f"('{c}', '{i}')" for c, i in rules.ISO3_CODES.items())
    ctes = f"""
users_c AS (SELECT country, count(DISTINCT coalesce(email, '')) AS users FROM billing_clean
            WHERE valid_from BETWEEN {b['S']} AND {b['E']} GROUP BY country),
trials_c AS (SELECT country, count(*) AS trials FROM trials_clean
             WHERE created_at >= {b['S']} AND created_at < {b['E1']} GROUP BY country),
active_c AS (SELECT country, count(DISTINCT coalesce(email, '')) AS users FROM billing_clean
             WHERE CAST(valid_to AS TIMESTAMP) >= {_as_of_sql()} AND tier IS NOT NULL AND tier <> 'VPN'
             GROUP BY country HAVING country <> '0'),
iso(country, iso3) AS (VALUES {iso})
"""
    return {
        "country_summary": with_customers("""
SELECT u.country, u.users, coalesce(t.trials, 0) AS trials FROM users_c u LEFT JOIN trials_c t USING (country)
WHERE u.country <> '0'""", ctes),
        "country_summary_with_trial_only": with_customers("""
SELECT country, coalesce(u.users, 0) AS users, coalesce(t.trials, 0) AS trials FROM users_c u FULL JOIN trials_c t USING (country)
WHERE country <> '0'""", ctes),
        "us_region_breakdown": with_customers(f"""
SELECT us_region, count(DISTINCT coalesce(email, '')) AS users FROM billing_clean
WHERE valid_from BETWEEN {b['S']} AND {b['E']} AND country = 'アメリカ' GROUP BY us_region""", ctes),
        "active_users_by_country": with_customers("SELECT country, users FROM active_c", ctes),
        "active_country_iso": with_customers("SELECT country, iso3, users FROM active_c JOIN iso USING (country)", ctes),
    }


GEOGRAPHY_SQL = _reference_sql()
