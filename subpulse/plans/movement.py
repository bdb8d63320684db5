"""How revenue and customers move from month to month.

Orders are first summed per customer and month, which combines map-side, so
a customer with very many orders weighs no more than one row per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.operators.customers import is_paid, paid_orders, user_category
from subpulse.operators.revenue import mrr_shares, mrr_shares_sql
from subpulse.plans.periods import CURRENT, PREVIOUS, Period
from subpulse.settings import DEFAULTS, as_date


def months_between(first: Column, last: Column) -> Column:
    """All first days of months from first to last."""
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def revenue_movement(billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Recurring revenue of new, returned, kept and lost customers, per month up to as_of's.

    `mrr` adds up to the month's recurring revenue and `previous_mrr` to that of the month before.
    """
    shares = mrr_shares(billing, keep=("email",)).groupBy("email", "month").agg(F.sum("share").alias("mrr"))
    own = Window.partitionBy("email").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    steps = shares.select(
        "month", "mrr", F.lag("mrr").over(own).alias("mrr_before"), before.alias("before"), after.alias("after"),
        F.add_months("month", 1).alias("next_month"),
    )
    kept = F.col("before") == F.add_months("month", -1)
    none = F.lit(0).cast("decimal(38,12)")
    here = F.struct(
        F.col("month"),
        F.when(F.col("before").isNull(), "new").when(kept, "kept").otherwise("returned").alias("movement"),
        F.col("mrr"),
        F.when(kept, F.col("mrr_before")).otherwise(none).alias("previous_mrr"),
    )
    gone = F.struct(
        F.col("next_month").alias("month"), F.lit("lost").alias("movement"), none.alias("mrr"), F.col("mrr").alias("previous_mrr")
    )
    stays = F.coalesce(F.col("after") == F.col("next_month"), F.lit(False))
    moves = steps.select(F.inline(F.when(stays, F.array(here)).otherwise(F.array(here, gone))))
    return (
        moves.filter(F.col("month") <= F.lit(as_date(as_of)))
        .groupBy("month", "movement")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("mrr").cast("double").alias("mrr"),
            F.sum("previous_mrr").cast("double").alias("previous_mrr"),
        )
        .orderBy("month", "movement")
    )


def mrr_by_plan_month(billing: DataFrame) -> DataFrame:
    """Recurring revenue per named plan and month beside the month before; all other orders count as unknown plan."""
    shares = mrr_shares(billing, keep=("email", "tier", "term"))
    per_customer = shares.groupBy("email", "tier", "term", "month").agg(F.sum("share").alias("share"))
    plan = rules.full_plan(F.col("category"), F.col("tier"), F.col("term"))
    monthly = (
        per_customer.join(user_category(billing), "email", "left")
        .groupBy(plan.alias("plan"), "month")
        .agg(F.sum("share").cast("double").alias("mrr"))
    )
    # From here on there is one row per plan, nine at most.
    plans = monthly.groupBy("plan").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "mrr"))).alias("known"),
        F.min("month").alias("first"), F.max("month").alias("last"),
    )
    everything = Window.partitionBy(F.lit(0))
    spans = plans.select("plan", "known", F.min("first").over(everything).alias("first"), F.max("last").over(everything).alias("last"))
    months = spans.select("*", F.explode(months_between(F.col("first"), F.col("last"))).alias("month"))

    def mrr_in(month):
        return F.coalesce(F.try_element_at("known", month), F.lit(0.0))

    return months.select(
        "month", "plan", mrr_in(F.col("month")).alias("mrr"),
        F.when(F.col("month") > F.col("first"), mrr_in(F.add_months("month", -1))).alias("previous_mrr"),
    ).orderBy("month", "plan")


def cohort_retention(billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Share of the customers of each first-order month with a running subscription N months later.

    A subscription counts for a month if it runs on the month's last day.  Only months that ended by as_of are shown.
    """
    today = as_date(as_of)
    last = Period.month(today + dt.timedelta(days=1), -1).start
    start, end = F.trunc("valid_from", "month"), F.trunc(F.least(F.col("valid_to"), F.lit(today)), "month")
    running = F.filter(months_between(start, end), lambda m: F.last_day(m) <= F.col("valid_to"))
    months = F.when((F.col("valid_from") <= F.col("valid_to")) & (start <= end), running)
    customers = (
        paid_orders(billing)
        .select("email", "ordered_at", F.explode_outer(months).alias("running"))
        .groupBy("email")
        .agg(F.trunc(F.min("ordered_at"), "month").alias("cohort"), F.collect_set("running").alias("running"))
        .filter(F.col("cohort") <= F.lit(last))
    )
    later = customers.select("cohort", "running", F.posexplode(months_between(F.col("cohort"), F.lit(last))).alias("months_later", "month"))
    return (
        later.groupBy("cohort", "months_later")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.array_contains("running", F.col("month"))).alias("active"))
        .withColumn("retention", F.col("active") * 100.0 / F.col("customers"))
        .orderBy("cohort", "months_later")
    )


def month_progress(
    spark: SparkSession, ads: DataFrame, trials: DataFrame, billing: DataFrame, as_of=DEFAULTS.as_of, offset: int = 0
) -> DataFrame:
    """Running totals per day of a month, cut at as_of, and of the whole month before it."""
    current = Period.month(as_of, offset)
    previous = Period(Period.month(current.start, -1).start, current.start - dt.timedelta(days=1))
    both = Period(previous.start, max(current.end, previous.end))
    measures = {"cost": "decimal(28,2)", "trials": "bigint", "order_rows": "bigint", "revenue": "decimal(28,2)"}

    def daily(table, day, **values):
        totals = [F.sum(values.get(m, F.lit(None))).cast(kind).alias(m) for m, kind in measures.items()]
        return table.select("*", day.alias("on_day")).filter(both.has_day(F.col("on_day"))).groupBy("on_day").agg(*totals)

    paid = F.when(is_paid(F.col("tier"), F.col("amount")), F.col("amount"))
    known = (
        daily(ads, F.col("date"), cost=F.col("cost"))
        .unionByName(daily(trials, F.to_date("created_at"), trials=F.lit(1)))
        .unionByName(daily(billing, F.col("valid_from"), order_rows=F.lit(1), revenue=paid))
    )

    def days(name, period):
        day = F.col("id").cast("int")
        return spark.range(period.days).select(
            F.lit(name).alias("period"), (day + 1).alias("day"), F.date_add(F.lit(period.start), day).alias("on_day")
        )

    calendar = days(CURRENT, current).unionByName(days(PREVIOUS, previous))
    per_day = calendar.join(known, "on_day", "left").groupBy("period", "day").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.partitionBy("period").orderBy("day")
    running = [F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast(kind).alias(m) for m, kind in measures.items()]
    return per_day.select("period", "day", *running).orderBy("period", "day")


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.customers import with_customers

    day = f"DATE '{as_date(DEFAULTS.as_of)}'"
    month = f"date_trunc('month', {day})"
    shares = f"shares AS ({mrr_shares_sql()})"
    return {
        "revenue_movement": with_customers(f"""
SELECT month, movement, count(*) AS customers, CAST(sum(mrr) AS DOUBLE) AS mrr, CAST(sum(previous_mrr) AS DOUBLE) AS previous_mrr
FROM (
  SELECT coalesce(n.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month, coalesce(n.mrr, 0) AS mrr, coalesce(p.mrr, 0) AS previous_mrr,
         CASE WHEN n.month IS NULL THEN 'lost' WHEN p.month IS NOT NULL THEN 'kept'
              WHEN n.month = (SELECT min(month) FROM sums f WHERE f.email = n.email) THEN 'new' ELSE 'returned' END AS movement
  FROM sums n FULL JOIN sums p ON n.email = p.email AND n.month = p.month + INTERVAL 1 MONTH)
WHERE month <= {day} GROUP BY ALL""", f"{shares}, sums AS (SELECT email, month, sum(share) AS mrr FROM shares GROUP BY ALL)"),
        "mrr_by_plan_month": with_customers("""
SELECT CAST(g.month AS DATE) AS month, g.plan, coalesce(CAST(s.mrr AS DOUBLE), 0) AS mrr,
       lag(coalesce(CAST(s.mrr AS DOUBLE), 0)) OVER (PARTITION BY g.plan ORDER BY g.month) AS previous_mrr
FROM (SELECT plan, month FROM (SELECT DISTINCT plan FROM sums),
      (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM sums)) g
LEFT JOIN sums s ON s.plan = g.plan AND s.month = g.month""", f"""{shares}, sums AS (
  SELECT CASE WHEN category IN ('モバイル', 'コンボ') AND tier IN ('ベーシック', 'プレミアム') AND term IN ('1ヶ月', '12ヶ月')
              THEN category || '・' || tier || '（' || term || '）' ELSE '不明' END AS plan, month, sum(share) AS mrr
  FROM shares LEFT JOIN cat USING (email) GROUP BY ALL)"""),
        "cohort_retention": with_customers(f"""
SELECT cohort, CAST(n AS INTEGER) AS months_later, count(*) AS customers, CAST(count_if(active) AS BIGINT) AS active,
       100.0 * count_if(active) / count(*) AS retention
FROM (SELECT c.cohort, n, EXISTS (SELECT 1 FROM paid p WHERE p.email = c.email
                                  AND last_day(c.cohort + to_months(CAST(n AS INTEGER))) BETWEEN p.valid_from AND p.valid_to) AS active
      FROM (SELECT email, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS cohort FROM paid GROUP BY email) c, range(600) r(n)
      WHERE last_day(c.cohort + to_months(CAST(n AS INTEGER))) <= {day}) GROUP BY cohort, n"""),
        "month_progress": with_customers(f"""
SELECT CASE WHEN d >= {month} THEN 'current' ELSE 'previous' END AS period, CAST(day(d) AS INTEGER) AS day,
  CAST(coalesce((SELECT sum(cost) FROM ads_clean WHERE date BETWEEN date_trunc('month', d) AND d), 0) AS DECIMAL(28,2)) AS cost,
  (SELECT count(*) FROM trials_clean WHERE CAST(created_at AS DATE) BETWEEN date_trunc('month', d) AND d) AS trials,
  (SELECT count(*) FROM billing_clean WHERE valid_from BETWEEN date_trunc('month', d) AND d) AS order_rows,
  CAST(coalesce((SELECT sum(amount) FROM paid WHERE valid_from BETWEEN date_trunc('month', d) AND d), 0) AS DECIMAL(28,2)) AS revenue
FROM (SELECT unnest(generate_series({month} - INTERVAL 1 MONTH, {day}, INTERVAL 1 DAY)) AS d)"""),
    }


MOVEMENT_SQL = _reference_sql()
