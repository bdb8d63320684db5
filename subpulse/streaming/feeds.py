"""Streaming ingest and incrementally maintained reports.

Exports arrive as new files in a folder.  Each job reads them with
readStream, keeps its progress and aggregation state in a checkpoint, and
either appends cleaned rows through the exactly-once file sink or appends
the keys a micro-batch changed to a result table.  No watermark is set:
late rows update their own day, month or customer whenever they arrive, so
nothing bearing on a result is dropped.

A result table is plain Parquet that only grows: each row carries the
number of the micro-batch that wrote it, and readers take the newest row of
every key.  So a micro-batch costs what it changes, and a replayed
micro-batch repeats rows of its own number: restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subpulse.operators import cleaning
from subpulse.operators.customers import paid_orders
from subpulse.operators.revenue import mrr_shares
from subpulse.plans.periods import Period
from subpulse.settings import DEFAULTS, as_datetime
from subpulse.sources.raw import ADS, BILLING, RAW_SCHEMAS, TRIALS, WEB, conform_schema
from subpulse.sources.storage import matches, path_exists


def raw_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T._parse_datatype_string(t), True) for c, t in RAW_SCHEMAS[table].items()])


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream an export from a folder: <table>*.parquet, each a file or a folder of part files."""
    exports = f"{folder.rstrip('/')}/{table}*"
    if not matches(spark, exports):
        raise FileNotFoundError(f"no export matches {exports}")
    reader = spark.readStream.schema(raw_schema(table)).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform_schema(reader.parquet(exports), table)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_files(df: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start an exactly-once append of a stream into Parquet files."""
    writer = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


BATCH = "batch"


def append_changes(table: str, finish=None):
    """foreachBatch function that appends a micro-batch's changed rows to a table, with the batch's number."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        changed = finish(batch) if finish else batch
        changed.withColumn(BATCH, F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(table)

    return apply


def keep_current(df: DataFrame, table: str, checkpoint: str, finish=None, available_now: bool = True):
    """Start a stream that keeps a result table current.

    Batches are numbered by the checkpoint, so a table and its checkpoint belong together.
    """
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append_changes(table, finish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row of every key of a result table."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(BATCH)))
    rows = spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(table)
    return rows.withColumn("age", newest).filter(F.col("age") == 1).drop("age", BATCH)


def _read_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- ingest

TRIAL_INGEST_COLUMNS = ["row_id", "email", "created_at", "agent", "channel", "is_own", "country"]
BILLING_INGEST_COLUMNS = [
    "row_id", "email", "valid_from", "valid_to", "ordered_at", "amount", "tier", "term", "order_category", "country",
]


def stream_trial_ingest(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Clean arriving trial rows into files; unreadable times go to quarantine."""
    raw = read_stream(spark, source, TRIALS)
    clean = cleaning.trials_clean(raw).select(*TRIAL_INGEST_COLUMNS)
    bad = cleaning.trials_quarantine(raw)
    q1 = append_files(clean, f"{work}/trials_clean", f"{work}/_checkpoints/trials_clean")
    q2 = append_files(bad, f"{work}/trials_quarantine", f"{work}/_checkpoints/trials_quarantine")
    _run(q1)
    _run(q2)
    return _read_files(spark, f"{work}/trials_clean", clean.schema)


def stream_billing_ingest(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Clean arriving order rows into files; rows without a validity start go to quarantine.

    The trial channel is not attached here, because sign-ups may arrive
    after the order; the snapshot job attributes channels over all rows.
    """
    raw = read_stream(spark, source, BILLING)
    clean = cleaning.billing_typed(raw).select(*BILLING_INGEST_COLUMNS)
    bad = cleaning.billing_quarantine(raw)
    q1 = append_files(clean, f"{work}/billing_clean", f"{work}/_checkpoints/billing_clean")
    q2 = append_files(bad, f"{work}/billing_quarantine", f"{work}/_checkpoints/billing_quarantine")
    _run(q1)
    _run(q2)
    return _read_files(spark, f"{work}/billing_clean", clean.schema)


# ---------------------------------------------------------------- incremental reports

DAILY_SCHEMA = "date DATE, impressions BIGINT, clicks BIGINT, cost DECIMAL(28,2), sessions BIGINT, lp_sessions BIGINT"


def stream_daily_feeds(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Per-day ad and traffic totals kept current as rows arrive."""
    ads_raw = read_stream(spark, source, ADS)
    web_raw = read_stream(spark, source, WEB)
    nb, nd = F.lit(None).cast("bigint"), F.lit(None).cast("decimal(18,2)")
    ads = cleaning.ads_clean(ads_raw).select(
        "date", "impressions", "clicks", "cost", nb.alias("sessions"), nb.alias("lp_sessions")
    )
    web = cleaning.web_clean(web_raw).select(
        "date", nb.alias("impressions"), nb.alias("clicks"), nd.alias("cost"), "sessions",
        F.when(F.col("page_type") == "LP", F.col("sessions")).otherwise(F.lit(0).cast("bigint")).alias("lp_sessions"),
    )
    daily = ads.unionByName(web).groupBy("date").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("cost"),
        F.sum("sessions").alias("sessions"),
        F.sum("lp_sessions").alias("lp_sessions"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "date",
            *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in
              [("impressions", "bigint"), ("clicks", "bigint"), ("cost", "decimal(28,2)"), ("sessions", "bigint"), ("lp_sessions", "bigint")]],
        )

    queries = [
        keep_current(daily, f"{work}/daily", f"{work}/_checkpoints/daily", finish),
        append_files(cleaning.ads_quarantine(ads_raw), f"{work}/ads_quarantine", f"{work}/_checkpoints/ads_quarantine"),
        append_files(cleaning.web_quarantine(web_raw), f"{work}/web_quarantine", f"{work}/_checkpoints/web_quarantine"),
    ]
    for q in queries:
        _run(q)
    return current_rows(spark, f"{work}/daily", ["date"], DAILY_SCHEMA)


def stream_monthly_trials(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Monthly trial counts kept current; late sign-ups update their own month."""
    trials = cleaning.trials_clean(read_stream(spark, source, TRIALS))
    monthly = trials.groupBy(F.trunc("created_at", "month").alias("month")).agg(F.count(F.lit(1)).alias("trials"))
    _run(keep_current(monthly, f"{work}/monthly_trials", f"{work}/_checkpoints/monthly_trials"))
    return current_rows(spark, f"{work}/monthly_trials", ["month"], "month DATE, trials BIGINT")


def stream_mrr_by_month(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Monthly recurring revenue kept current; each new order updates every month it covers."""
    billing = cleaning.billing_typed(read_stream(spark, source, BILLING))
    monthly = mrr_shares(billing).groupBy("month").agg(F.sum("share").alias("share_sum"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("month", F.col("share_sum").cast("double").alias("mrr"))

    _run(keep_current(monthly, f"{work}/mrr_by_month", f"{work}/_checkpoints/mrr_by_month", finish))
    return current_rows(spark, f"{work}/mrr_by_month", ["month"], "month DATE, mrr DOUBLE")


CONVERSION_SCHEMA = (
    "email STRING, row_id BIGINT, created_at TIMESTAMP_NTZ, channel STRING, first_paid_order TIMESTAMP_NTZ, converted BOOLEAN"
)


def trials_and_payments(trials: DataFrame, paid: DataFrame) -> DataFrame:
    """Per email, the trial with the smallest row_id and the time of the earliest paid order, from both streams.

    A late order or a late trial row updates its own customer, in whatever order both arrive.
    """
    email = cleaning.user_key(F.col("email")).alias("email")
    trial = F.struct("row_id", "created_at", "channel")
    t = trials.select(email, F.col("row_id").alias("trial_row_id"), trial.alias("trial"), F.lit(None).cast("timestamp_ntz").alias("paid_at"))
    p = paid.select(
        email, F.lit(None).cast("bigint").alias("trial_row_id"), F.lit(None).cast(t.schema["trial"].dataType).alias("trial"),
        F.col("ordered_at").alias("paid_at"),
    )
    return t.unionByName(p).groupBy("email").agg(F.min_by("trial", "trial_row_id").alias("trial"), F.min("paid_at").alias("first_paid_order"))


def stream_trial_conversions(
    spark: SparkSession, source: str, work: str, period: Period, window_days: int = 30
) -> DataFrame:
    """Forward conversion flags for a fixed period, kept current as both sheets arrive."""
    trials = cleaning.trials_clean(read_stream(spark, source, TRIALS)).filter(period.has_time(F.col("created_at")))
    paid = paid_orders(cleaning.billing_typed(read_stream(spark, source, BILLING))).filter(period.has_time(F.col("ordered_at")))

    def finish(batch: DataFrame) -> DataFrame:
        created, paid_at = F.col("created_at"), F.col("first_paid_order")
        converted = (paid_at >= created) & (paid_at <= created + F.expr(f"INTERVAL {int(window_days)} DAYS"))
        found = batch.filter(F.col("trial").isNotNull()).select("email", "trial.*", "first_paid_order")
        return found.withColumn("converted", F.coalesce(converted, F.lit(False)))

    _run(keep_current(trials_and_payments(trials, paid), f"{work}/trial_conversions", f"{work}/_checkpoints/trial_conversions", finish))
    return current_rows(spark, f"{work}/trial_conversions", ["email"], CONVERSION_SCHEMA)


FOLLOW_UP_SCHEMA = "email STRING, row_id BIGINT, created_at TIMESTAMP_NTZ, channel STRING, first_paid_order TIMESTAMP_NTZ"


def trial_expiry_alerts(spark: SparkSession, source: str, work: str, as_of=DEFAULTS.as_of, window_days: int = 30) -> DataFrame:
    """Customers without a paid order `window_days` after their trial sign-up, as of a moment.

    The stream keeps each customer's trial and first paid order current; the alerts are read from that.  So an alert
    appears when its time has come, even if no row arrives, and a late order or an earlier trial row withdraws or
    corrects it.  An order before the trial counts as one; an order without a readable time does not.
    """
    trials = cleaning.trials_clean(read_stream(spark, source, TRIALS))
    paid = paid_orders(cleaning.billing_typed(read_stream(spark, source, BILLING))).filter(F.col("ordered_at").isNotNull())

    def finish(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("trial").isNotNull()).select("email", "trial.*", "first_paid_order")

    _run(keep_current(trials_and_payments(trials, paid), f"{work}/follow_up", f"{work}/_checkpoints/follow_up", finish))
    customers = current_rows(spark, f"{work}/follow_up", ["email"], FOLLOW_UP_SCHEMA)
    due = customers.withColumn("due_at", F.col("created_at") + F.expr(f"INTERVAL {int(window_days)} DAYS"))
    unpaid = F.col("first_paid_order").isNull() | (F.col("first_paid_order") > F.col("due_at"))
    return due.filter(unpaid & (F.col("due_at") < F.lit(as_datetime(as_of)).cast("timestamp_ntz"))).select(
        "email", "row_id", "created_at", "due_at", "channel"
    )


# ---------------------------------------------------------------- reference SQL
# Once every row has arrived, each stream equals a batch statement.

def _reference_sql() -> dict[str, str]:
    from subpulse.operators.cleaning import with_clean
    from subpulse.operators.customers import with_customers
    from subpulse.operators.revenue import MRR_BY_MONTH_SQL
    from subpulse.plans.acquisition import ACQUISITION_SQL

    return {
        "stream_trial_ingest": with_clean(f"SELECT {', '.join(TRIAL_INGEST_COLUMNS)} FROM trials_clean_own"),
        "stream_billing_ingest": with_clean(
            f"SELECT {', '.join(BILLING_INGEST_COLUMNS)} FROM billing_typed WHERE valid_from IS NOT NULL"
        ),
        "stream_monthly_trials": with_clean(
            "SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS trials FROM trials_clean GROUP BY 1"
        ),
        "stream_mrr_by_month": MRR_BY_MONTH_SQL,
        "stream_trial_conversions": ACQUISITION_SQL["trial_conversions"],
        "trial_expiry_alerts": with_customers(f"""
SELECT email, row_id, created_at, created_at + INTERVAL 30 DAY AS due_at, channel
FROM (SELECT coalesce(email, '') AS email, arg_min(struct_pack(row_id, created_at, channel), row_id) AS t FROM trials_clean GROUP BY 1) c,
     LATERAL (SELECT t.row_id, t.created_at, t.channel)
WHERE created_at + INTERVAL 30 DAY < TIMESTAMP '{DEFAULTS.as_of}'
  AND NOT EXISTS (FROM paid p WHERE p.email = c.email AND p.ordered_at <= created_at + INTERVAL 30 DAY)"""),
        "stream_daily_feeds": with_clean("""
SELECT date, CAST(coalesce(a.impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(a.cost, 0) AS DECIMAL(28,2)) AS cost, CAST(coalesce(w.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(w.lp_sessions, 0) AS BIGINT) AS lp_sessions
FROM (SELECT date, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost FROM ads_clean GROUP BY date) a
FULL JOIN (SELECT date, sum(sessions) AS sessions, sum(sessions) FILTER (page_type = 'LP') AS lp_sessions
           FROM web_clean GROUP BY date) w USING (date)"""),
    }


STREAM_SQL = _reference_sql()
