"""The work list for the staff who keep the sheets: raw rows with a fault that they can correct."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subpulse.functions import rules
from subpulse.functions.text import ustrip
from subpulse.functions.timeparse import validity_start
from subpulse.operators import cleaning
from subpulse.operators.customers import is_paid
from subpulse.sources.raw import ADS, BILLING, TRIALS, WEB

# A paid amount above this many times the median of its kind of plan is taken for a typing error.
AMOUNT_FACTOR = 10


def rejected_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows that cleaning leaves out, with the cell that it could not read."""
    checks = [
        (BILLING, cleaning.billing_quarantine, "validity"), (TRIALS, cleaning.trials_quarantine, "created_at"),
        (ADS, cleaning.ads_quarantine, "date"), (WEB, cleaning.web_quarantine, "date"),
    ]
    return _union([_faults(reject(raw[t]), t, "rejected", F.col(cell)) for t, reject, cell in checks])


def repeated_rows(rows: DataFrame, table: str) -> DataFrame:
    """Rows that equal an earlier row in every column but row_id, with the first such row_id.

    Only rows whose hash occurs again are compared cell by cell.  Copies are counted map-side and joined back, so
    adaptive execution can split a row that is repeated very often.
    """
    content = [c for c in rows.columns if c != "row_id"]
    hashed = rows.withColumn("content_hash", F.xxhash64(*content))
    again = hashed.groupBy("content_hash").agg(F.count(F.lit(1)).alias("alike")).filter("alike > 1").select("content_hash")
    rows = hashed.join(again, "content_hash", "left_semi")
    first = rows.groupBy("content_hash", *content).agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    first = first.select("first_id", F.col("content_hash").alias("first_hash"), *[F.col(c).alias(f"first_{i}") for i, c in enumerate(content)])
    same = [rows["content_hash"] == F.col("first_hash"), *[rows[c].eqNullSafe(F.col(f"first_{i}")) for i, c in enumerate(content)]]
    later = rows.join(first, same).filter(F.col("row_id") > F.col("first_id"))
    return _faults(later, table, "repeated", F.col("first_id").cast("string"))


def outlying_amounts(billing_raw: DataFrame) -> DataFrame:
    """Paid orders that cost over AMOUNT_FACTOR times the exact median of their tier, term and category.

    Plan names and amounts repeat very often, so they are classified and read once per distinct cell.
    """
    package, business = F.col("package_name"), F.col("business_name")
    started = validity_start(F.col("validity")).isNotNull()
    cells = billing_raw.filter(started).groupBy("package_name", "business_name", "amount").agg(F.count(F.lit(1)).alias("orders"))
    prices = cells.select(
        F.struct(package.alias("package"), business.alias("business")).alias("plan"), cleaning.parse_amount(F.col("amount")).alias("amount"),
        rules.tier(package, business).alias("tier"), rules.term(package).alias("term"),
        rules.order_category(package, business).alias("order_category"), "orders",
    ).filter(is_paid(F.col("tier"), F.col("amount")))
    # The middle of two prices in cents has three decimals at most.
    median = F.percentile(F.col("amount").cast("double"), F.lit(0.5), F.col("orders")).cast("decimal(20,3)")
    medians = prices.groupBy("tier", "term", "order_category").agg(median.alias("median"), F.collect_set("plan").alias("plans"))
    # One row per plan and business name that the shop sells.
    limits = F.broadcast(medians.select((F.col("median") * AMOUNT_FACTOR).alias("limit"), F.inline("plans")))
    same = package.eqNullSafe(F.col("package")) & business.eqNullSafe(F.col("business"))
    odd = billing_raw.join(limits, same).filter(F.when(cleaning.parse_amount(F.col("amount")) > F.col("limit"), started))
    return _faults(odd, BILLING, "amount", F.col("amount"))


def email_variants(billing_raw: DataFrame, trials_raw: DataFrame) -> DataFrame:
    """Emails not in plain form (lower case, no outer white space) where both sheets hold several spellings of it."""
    plain = F.lower(ustrip(F.col("email")))
    cells = _union([
        t.select(F.lit(name).alias("table"), "row_id", "email", plain.alias("plain")).filter(F.col("plain") != "")
        for name, t in ((BILLING, billing_raw), (TRIALS, trials_raw))
    ])
    spellings = cells.select("plain", "email").distinct().groupBy("plain").agg(F.count(F.lit(1)).alias("spellings"))
    several = spellings.filter("spellings > 1").select("plain")
    odd = cells.filter(F.col("email") != F.col("plain")).join(several, "plain", "left_semi")
    return odd.select("table", "row_id", F.lit("email").alias("fault"), F.col("plain").alias("detail"))


def sheet_corrections(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row and fault: rejected, repeated, amount or email."""
    repeated = [repeated_rows(raw[t], t) for t in (BILLING, TRIALS, ADS, WEB)]
    return _union([rejected_rows(raw), *repeated, outlying_amounts(raw[BILLING]), email_variants(raw[BILLING], raw[TRIALS])])


def _faults(rows: DataFrame, table: str, fault: str, detail) -> DataFrame:
    return rows.select(F.lit(table).alias("table"), "row_id", F.lit(fault).alias("fault"), detail.alias("detail"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL

def _reference_sql() -> str:
    from subpulse.functions.text import WHITE_SPACE_CHARS
    from subpulse.operators.customers import with_customers

    content = {
        BILLING: "email, package_name, business_name, validity, ordered_at, amount, order_type, city",
        TRIALS: "email, created_at, agent, city",
        ADS: "date, campaign, impressions, clicks, cost",
        WEB: "date, page_type, device, landing_page, sessions, engaged_sessions, engagement_rate, avg_session_duration, form_cta_clicks",
    }
    cleaned = {BILLING: ("billing_clean", "validity"), TRIALS: ("trials_clean", "created_at"), ADS: ("ads_clean", "date"), WEB: ("web_clean", "date")}
    parts = [
        f"SELECT '{t}' AS \"table\", row_id, 'rejected' AS fault, {cell} AS detail FROM {t} WHERE row_id NOT IN (SELECT row_id FROM {clean})"
        for t, (clean, cell) in cleaned.items()
    ] + [
        f"SELECT '{t}', row_id, 'repeated', CAST(f AS VARCHAR) FROM (SELECT row_id, min(row_id) OVER (PARTITION BY {columns}) AS f FROM {t}) WHERE row_id > f"
        for t, columns in content.items()
    ] + [
        """SELECT 'billing_orders', row_id, 'amount', b.amount FROM billing_orders b JOIN (
  SELECT row_id, amount > 10 * median(CAST(amount AS DECIMAL(20,3))) OVER (PARTITION BY tier, term, order_category) AS odd FROM paid) USING (row_id)
WHERE odd""",
        """SELECT t, row_id, 'email', plain FROM spelled s WHERE email <> plain AND plain <> ''
  AND (SELECT count(DISTINCT email) FROM spelled o WHERE o.plain = s.plain) > 1""",
    ]
    plain = "lower(trim(email, '" + WHITE_SPACE_CHARS + "')) AS plain"
    return with_customers(" UNION ALL ".join(parts), f"""spelled AS (
  SELECT 'billing_orders' AS t, row_id, email, {plain} FROM billing_orders
  UNION ALL SELECT 'trial_signups', row_id, email, {plain} FROM trial_signups)""")


SHEET_CORRECTIONS_SQL = _reference_sql()
