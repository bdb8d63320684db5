"""How long subscriptions really run: spells without a break, survival of customers, and what runs on each day.

Orders of a customer overlap and follow each other, so their days cannot be added up.  Orders are first merged per
customer and start day.  What is left to put in order is one row per day on which a customer's orders start, however
many orders a reseller places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.operators.customers import paid_orders
from subpulse.settings import DEFAULTS, as_date


def spells(orders: DataFrame) -> DataFrame:
    """Each customer's unbroken stretches of days covered by orders, numbered from the earliest.

    An order covers valid_from to valid_to, both included; orders without a valid_to on or after valid_from are left
    out.  An order that starts the day after all earlier cover ends continues a spell.
    """
    starts = (
        orders.filter(F.col("valid_to") >= F.col("valid_from"))
        .groupBy("email", "valid_from")
        .agg(F.max("valid_to").alias("valid_to"), F.count(F.lit(1)).alias("order_rows"), F.sum("amount").alias("revenue"))
    )
    in_order = Window.partitionBy("email").orderBy("valid_from")
    covered_to = F.max("valid_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("valid_from") > F.date_add(covered_to, 1), F.lit(True)).cast("int")
    return (
        starts.withColumn("opens", opens)
        .withColumn("spell", F.sum("opens").over(in_order).cast("int"))
        .groupBy("email", "spell")
        .agg(
            F.min("valid_from").alias("first_day"), F.max("valid_to").alias("last_day"),
            F.sum("order_rows").alias("order_rows"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
        .select("email", "spell", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"), "order_rows", "revenue")
    )


def subscription_spells(billing: DataFrame) -> DataFrame:
    """Spells of paid subscription: true subscribed time, and real breaks between them."""
    return spells(paid_orders(billing))


def survival_curve(facts: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Kaplan-Meier estimate, per plan, of the share of customers subscribed for longer than any number of days.

    facts is customer_facts for the same as_of.  Customers whose subscription still runs at as_of count as at risk for
    the days they have lasted, and never as ended.
    """
    today = F.lit(as_date(as_of))
    first, last = F.col("first_day"), F.col("last_validity_end")
    customers = facts.filter((F.col("order_count") > 0) & (last >= first) & (first <= today))
    lasted = customers.groupBy("plan", (F.datediff(F.least(last, today), first) + 1).alias("days")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("is_churned").alias("ended")
    )
    # From here on there is one row per plan and day.
    longest_first = Window.partitionBy("plan").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("plan").orderBy("days")
    return (
        lasted.withColumn("at_risk", F.sum("customers").over(longest_first))
        .filter(F.col("ended") > 0)
        .withColumn("survival", 100 * F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first))
        .select("plan", "days", "at_risk", "ended", "survival")
        .orderBy("plan", "days")
    )


def daily_running_orders(billing: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Orders and customers running on every day up to as_of, with daily gains and losses and the peak so far.

    Test and VPN orders are left out, free ones count.  Only starts and ends are added up, never the days between them.
    """
    today = F.lit(as_date(as_of))
    orders = billing.filter(F.col("tier").isNotNull() & (F.col("tier") != rules.VPN) & (F.col("valid_to") >= F.col("valid_from")))

    def turns(rows, first, last, started, ended):
        """Per day, how many of the rows start on it, and how many ended the day before."""
        begin = F.struct(F.col(first).alias("date"), F.lit(1).alias(started), F.lit(0).alias(ended))
        end = F.struct(F.date_add(last, 1).alias("date"), F.lit(0).alias(started), F.lit(1).alias(ended))
        each = rows.select(F.inline(F.array(begin, end))).filter(F.col("date") <= today)
        return each.groupBy("date").agg(F.sum(started).alias(started), F.sum(ended).alias(ended))

    by_order = turns(orders, "valid_from", "valid_to", "started", "ended")
    by_customer = turns(spells(orders), "first_day", "last_day", "gained", "lost")
    known = by_order.join(by_customer, "date", "left")
    calendar = by_order.agg(F.min("date").alias("first")).filter(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", today)).alias("date")
    )
    so_far = Window.orderBy("date")
    days = calendar.join(known, "date", "left").select("date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("started", "ended", "gained", "lost")])
    return (
        days.withColumn("running_orders", F.sum(F.col("started") - F.col("ended")).over(so_far))
        .withColumn("customers", F.sum(F.col("gained") - F.col("lost")).over(so_far))
        .select("date", "running_orders", "customers", "gained", "lost", F.max("customers").over(so_far).alias("peak"))
        .orderBy("date")
    )


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.customers import with_customers

    day = f"DATE '{as_date(DEFAULTS.as_of)}'"
    return {
        # Every covered day on its own; days of a spell share their distance from their rank.
        "subscription_spells": with_customers("""
SELECT s.email, CAST(row_number() OVER (PARTITION BY s.email ORDER BY first_day) AS INTEGER) AS spell, first_day, last_day, days,
       count(*) AS order_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM (SELECT email, min(day) AS first_day, max(day) AS last_day, count(*) AS days
      FROM (SELECT email, day, day - CAST(row_number() OVER (PARTITION BY email ORDER BY day) AS INTEGER) AS island
            FROM (SELECT DISTINCT email, CAST(unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS DATE) AS day
                  FROM paid WHERE valid_to >= valid_from))
      GROUP BY email, island) s
JOIN paid p ON p.email = s.email AND p.valid_to >= p.valid_from AND p.valid_from BETWEEN first_day AND last_day
GROUP BY s.email, first_day, last_day, days"""),
        "survival_curve": with_customers("""
SELECT plan, days, at_risk, ended, 100 * product(1 - ended / at_risk) OVER (PARTITION BY plan ORDER BY days) AS survival
FROM (SELECT plan, CAST(days AS INTEGER) AS days, CAST(count_if(is_churned) AS BIGINT) AS ended,
             (SELECT count(*) FROM lasted l WHERE l.plan = e.plan AND l.days >= e.days) AS at_risk
      FROM lasted e GROUP BY plan, days HAVING count_if(is_churned) > 0)""", f"""lasted AS (
  SELECT plan, is_churned, date_diff('day', first_day, least(last_validity_end, {day})) + 1 AS days
  FROM user_ltv JOIN (SELECT email, min(valid_from) AS first_day FROM paid GROUP BY email) USING (email)
  WHERE last_validity_end >= first_day AND first_day <= {day})"""),
        "daily_running_orders": with_customers("""
SELECT date, running_orders, customers,
       (SELECT count(*) FROM daily d WHERE d.date = t.date AND NOT EXISTS (FROM daily b WHERE b.email = d.email AND b.date = t.date - 1)) AS gained,
       (SELECT count(*) FROM daily d WHERE d.date = t.date - 1 AND NOT EXISTS (FROM daily b WHERE b.email = d.email AND b.date = t.date)) AS lost,
       max(customers) OVER (ORDER BY date) AS peak
FROM (SELECT CAST(c.date AS DATE) AS date, CAST(coalesce(sum(n), 0) AS BIGINT) AS running_orders, count(n) AS customers
      FROM calendar c LEFT JOIN daily d ON d.date = c.date GROUP BY c.date) t""", f"""daily AS (
  SELECT email, date, count(*) AS n
  FROM (SELECT email, CAST(unnest(generate_series(valid_from, least(valid_to, {day}), INTERVAL 1 DAY)) AS DATE) AS date
        FROM billing_clean WHERE tier <> 'VPN' AND valid_to >= valid_from) GROUP BY ALL),
calendar AS (SELECT unnest(generate_series((SELECT min(date) FROM daily), {day}, INTERVAL 1 DAY)) AS date)"""),
    }


SUBSCRIPTION_SQL = _reference_sql()
