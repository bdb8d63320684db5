"""Looking ahead and watching the daily figures: payback of ad spend, expected revenue, and unusual days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.operators.customers import paid_orders
from subpulse.operators.revenue import mrr_shares
from subpulse.plans.periods import Period
from subpulse.settings import DEFAULTS, as_date, as_datetime

#: Past months whose growth after the same day of the month a forecast learns from: as a factor, and as an amount.
FACTOR_MONTHS = 12
AMOUNT_MONTHS = 2
#: Weeks of the same weekday that a day is compared with.
WEEKS = 8


def acquisition_payback(ads: DataFrame, billing: DataFrame, as_of=DEFAULTS.as_of, fx: float = DEFAULTS.fx) -> DataFrame:
    """Revenue of each month's new customers, month by month, against what ads cost in their first month.

    New customers are those whose first paid order falls in the month, whatever channel they came through.  fx is the
    JPY per USD rate.  Only months that ended by as_of are shown.
    """
    last = Period.month(as_date(as_of) + dt.timedelta(days=1), -1).start
    # A customer has one row per month here, however many orders.
    months = (
        paid_orders(billing).filter(F.col("ordered_at").isNotNull())
        .groupBy("email", F.trunc("ordered_at", "month").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("email")))
    )
    earned = months.groupBy("cohort", "month").agg(F.sum("revenue").alias("revenue"), F.count_if(F.col("month") == F.col("cohort")).alias("new"))
    spent = ads.groupBy(F.trunc("date", "month").alias("cohort")).agg((F.coalesce(F.sum("cost"), F.lit(0)).cast("double") / fx).alias("cost_usd"))
    # From here on there is one row per pair of months.
    sizes = earned.groupBy("cohort").agg(F.sum("new").alias("customers"))
    cohorts = sizes.join(spent, "cohort", "full").filter(F.col("cohort") <= F.lit(last)).select(
        "cohort", F.coalesce("customers", F.lit(0)).alias("customers"), F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"),
        F.posexplode(F.sequence("cohort", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("months_later", "month"),
    )
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    recovered = F.when(F.col("cost_usd") > 0, 100 * F.col("revenue").cast("double") / F.col("cost_usd")).otherwise(F.lit(0.0))
    return (
        cohorts.join(earned.select("cohort", "month", "revenue"), ["cohort", "month"], "left")
        .withColumn("revenue", F.coalesce(so_far, F.lit(0)).cast("decimal(28,2)"))
        .select("cohort", "months_later", "customers", "cost_usd", "revenue", recovered.alias("recovered"))
        .orderBy("cohort", "months_later")
    )


def revenue_forecast(spark: SparkSession, billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Recurring revenue of the month of as_of and the two after it: what known orders secure, and what to expect.

    Past months show how revenue grows between the same day of the month and its end, once one or two months ahead.
    That growth is taken as a factor over a year, which runs high when the shop's growth slows down, and as an amount
    over the last two months, which runs low while the shop grows; the forecast is the mean of both.  Only orders placed
    before as_of are read, and without any history the forecast is what is secured.
    """
    now = as_datetime(as_of)
    this_month = F.lit(now.date().replace(day=1))
    known = billing.filter(F.col("ordered_at") < F.lit(now).cast("timestamp_ntz"))
    # ahead: how far a month lay ahead when it was judged; back: how many months ago that was.
    back = (F.months_between(this_month, F.col("month")) + F.col("ahead")).cast("int")
    judged_at = F.lit(now).cast("timestamp_ntz") - F.make_ym_interval(F.lit(0), F.col("back"))
    growth = (
        mrr_shares(known, keep=("ordered_at",))
        .select("share", "ordered_at", "month", F.explode(F.array(*map(F.lit, range(3)))).alias("ahead"))
        .withColumn("back", back)
        .filter((F.col("back") == 0) | F.col("back").between(F.col("ahead") + 1, F.col("ahead") + FACTOR_MONTHS))
        .groupBy("ahead", "back")
        .agg(F.sum("share").cast("double").alias("final"), F.coalesce(F.sum(F.when(F.col("ordered_at") < judged_at, F.col("share"))).cast("double"), F.lit(0.0)).alias("early"))
    )
    past, recent = F.col("back") > 0, F.col("back").between(F.col("ahead") + 1, F.col("ahead") + AMOUNT_MONTHS)
    learned = growth.groupBy("ahead").agg(
        F.sum(F.when(~past, F.col("early"))).alias("secured"),
        F.try_divide(F.sum(F.when(past, F.col("final"))), F.sum(F.when(past, F.col("early")))).alias("factor"),
        (F.sum(F.when(recent, F.col("final") - F.col("early"))) / AMOUNT_MONTHS).alias("amount"),
    )
    secured = F.coalesce("secured", F.lit(0.0))
    expected = (secured * F.coalesce("factor", F.lit(1.0)) + secured + F.coalesce("amount", F.lit(0.0))) / 2
    return (
        spark.range(3).select(F.col("id").cast("int").alias("ahead"))
        .join(learned, "ahead", "left")
        .select(F.add_months(this_month, F.col("ahead")).alias("month"), secured.alias("secured"), F.greatest(secured, expected).alias("forecast"))
        .orderBy("month")
    )


def kpi_anomalies(ads: DataFrame, web: DataFrame, trials: DataFrame, billing: DataFrame) -> DataFrame:
    """Days on which a daily figure leaves the range that the same weekday kept in the eight weeks before.

    The range reaches from the second smallest to the second greatest of the eight values, moved outwards by twice their
    distance, so one odd day among them neither hides nor causes a report.
    """
    money = "decimal(28,2)"

    def daily(table, day, **values):
        sums = table.filter(day.isNotNull()).groupBy(day.alias("date")).agg(*[F.coalesce(F.sum(v), F.lit(0)).cast(money).alias(m) for m, v in values.items()])
        return sums.select("date", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in values])))

    known = (
        daily(ads, F.col("date"), impressions=F.col("impressions"), clicks=F.col("clicks"), cost=F.col("cost"))
        .unionByName(daily(web, F.col("date"), sessions=F.col("sessions")))
        .unionByName(daily(trials, F.to_date("created_at"), trials=F.lit(1)))
        .unionByName(daily(billing, F.to_date("ordered_at"), order_rows=F.lit(1)))
    )
    # From here on there is one row per metric and day.
    calendar = known.groupBy("metric").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "metric", F.explode(F.sequence("first", "last")).alias("date")
    )
    days = calendar.join(known, ["metric", "date"], "left").withColumn("value", F.coalesce("value", F.lit(0).cast(money)))
    same_weekday = Window.partitionBy("metric", F.dayofweek("date")).orderBy("date").rowsBetween(-WEEKS, -1)
    ranked = [F.get("before", i) for i in range(WEEKS)]
    second, last_but_one = ranked[1], ranked[-2]
    reach = 2 * (last_but_one - second)
    return (
        days.withColumn("before", F.array_sort(F.collect_list("value").over(same_weekday)))
        .filter(F.size("before") == WEEKS)
        .select(
            "metric", "date", "value", ((ranked[WEEKS // 2 - 1] + ranked[WEEKS // 2]) / 2).alias("expected"),
            (second - reach).alias("low"), (last_but_one + reach).alias("high"),
        )
        .filter((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
        .select("metric", "date", *[F.col(c).cast("double").alias(c) for c in ("value", "expected", "low", "high")])
        .orderBy("metric", "date")
    )


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.customers import with_customers

    day = f"DATE '{as_date(DEFAULTS.as_of)}'"
    return {
        "acquisition_payback": with_customers(f"""
SELECT cohort, months_later, customers, cost_usd, revenue, CASE WHEN cost_usd > 0 THEN 100 * CAST(revenue AS DOUBLE) / cost_usd ELSE 0 END AS recovered
FROM (SELECT cohort, CAST(n AS INTEGER) AS months_later, (SELECT count(*) FROM firsts f WHERE f.cohort = c.cohort) AS customers,
             coalesce((SELECT CAST(sum(cost) AS DOUBLE) FROM ads_clean WHERE date_trunc('month', date) = c.cohort), 0) / {DEFAULTS.fx} AS cost_usd,
             CAST(coalesce((SELECT sum(amount) FROM timed t WHERE t.cohort = c.cohort AND month <= c.cohort + to_months(CAST(n AS INTEGER))), 0)
                  AS DECIMAL(28,2)) AS revenue
      FROM (SELECT cohort FROM firsts UNION SELECT CAST(date_trunc('month', date) AS DATE) FROM ads_clean) c, range(600) r(n)
      WHERE last_day(c.cohort + to_months(CAST(n AS INTEGER))) <= {day})""", """
firsts AS (SELECT email, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS cohort FROM paid WHERE ordered_at IS NOT NULL GROUP BY email),
timed AS (SELECT cohort, date_trunc('month', ordered_at) AS month, sum(amount) AS amount
          FROM paid JOIN firsts USING (email) WHERE ordered_at IS NOT NULL GROUP BY ALL)"""),
        "kpi_anomalies": with_customers("""
SELECT metric, date, value, (v[4] + v[5]) / 2 AS expected, 3 * v[2] - 2 * v[7] AS low, 3 * v[7] - 2 * v[2] AS high
FROM (SELECT metric, date, value, (SELECT list_sort(list(b.value)) FROM days b WHERE b.metric = d.metric AND b.date < d.date
                                   AND d.date - b.date <= 56 AND (d.date - b.date) % 7 = 0) AS v FROM days d)
WHERE len(v) = 8 AND (value < 3 * v[2] - 2 * v[7] OR value > 3 * v[7] - 2 * v[2])""", """
known AS (
  SELECT unnest(['impressions', 'clicks', 'cost']) AS metric, date,
         unnest([CAST(sum(impressions) AS DOUBLE), CAST(sum(clicks) AS DOUBLE), CAST(sum(cost) AS DOUBLE)]) AS value FROM ads_clean GROUP BY date
  UNION ALL SELECT 'sessions', date, CAST(sum(sessions) AS DOUBLE) FROM web_clean GROUP BY date
  UNION ALL SELECT 'trials', CAST(created_at AS DATE), CAST(count(*) AS DOUBLE) FROM trials_clean GROUP BY ALL
  UNION ALL SELECT 'order_rows', CAST(ordered_at AS DATE), CAST(count(*) AS DOUBLE) FROM billing_clean WHERE ordered_at IS NOT NULL GROUP BY ALL),
days AS (SELECT s.metric, s.date, coalesce(value, 0) AS value
         FROM (SELECT metric, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM known GROUP BY metric) s
         LEFT JOIN known k ON k.metric = s.metric AND k.date = s.date)"""),
    }


OUTLOOK_SQL = _reference_sql()
