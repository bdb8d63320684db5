"""Exports land complete and unchanged, and cleaning keeps or quarantines every raw row."""

import os

import pytest
from pyspark.sql import functions as F

from subpulse import jobs
from subpulse.operators import customers
from subpulse.sources import raw
from subpulse.sources.storage import work_folder
from subpulse.streaming import feeds
from subpulse.workspace import Workspace
from tests.compare import rows
from tests.conftest import data_root


def test_csv_cells_stay_as_typed(spark, scratch_dir):
    # Cells made up for the test.
    with open(f"{scratch_dir}/trials.csv", "w", encoding="utf-8") as f:
        f.write('row_id,email,created_at,agent,city\n1,a,2024-01-01,,"He said ""hi"", x"\n2,b,, 110 ,"two\nlines"\n')
    got = raw.read_export(spark, f"{scratch_dir}/trials.csv", raw.TRIALS, "csv").collect()
    assert [tuple(r) for r in got] == [(1, "a", "2024-01-01", "", 'He said "hi", x'), (2, "b", "", " 110 ", "two\nlines")]


def test_missing_columns(spark):
    trials = spark.createDataFrame([(1, "a", "2024-01-01", "USA")], "row_id bigint, email string, created_at string, city string")
    assert raw.conform_schema(trials, raw.TRIALS).first().agent is None
    with pytest.raises(raw.MissingColumnError):
        raw.conform_schema(trials.drop("email"), raw.TRIALS)


def test_streams_read_folders_of_part_files(spark, scratch_dir):
    source = os.path.join(data_root(), "sf0.001")
    trials = spark.read.parquet(f"{source}/trial_signups.parquet")
    trials.repartition(3).write.parquet(f"{scratch_dir}/in/trial_signups.parquet")
    got = feeds.stream_trial_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert rows(got.collect()) == rows(jobs.trials_clean(spark, source).select(*feeds.TRIAL_INGEST_COLUMNS).collect())
    with pytest.raises(FileNotFoundError):
        feeds.read_stream(spark, f"{scratch_dir}/in", raw.BILLING)


@pytest.mark.parametrize("job, table", [
    ("billing_clean", raw.BILLING), ("trials_clean", raw.TRIALS), ("ads_clean", raw.ADS), ("web_clean", raw.WEB),
])
def test_cleaned_and_quarantined_rows_add_up(spark, job, table):
    folder = os.path.join(data_root(), "odd")
    for _ in range(2):  # a rerun doubles nothing
        clean = getattr(jobs, job)(spark, folder)
    written = clean.inputFiles()[0]
    if "/part=clean/" in written:
        rejected = spark.read.parquet(written.split("/part=clean/")[0] + "/part=quarantine").select("rejected.*")
    else:
        rejected = spark.read.parquet(written.split("/clean/")[0] + "/quarantine")
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    both = clean.select("row_id").unionAll(rejected.select("row_id"))
    assert rows(both.collect()) == rows(Workspace(spark, folder).raw[table].select("row_id").collect())


def test_plan_statistics_of_one_dominant_customer(spark):
    # 3,000 of 3,001 orders belong to one customer: two plans, ten days.
    orders = spark.range(3001).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") == 3000, "small").otherwise("large").alias("email"),
        F.lit("モバイル専用").alias("business_name"),
        F.when(F.col("id") % 2 == 0, "ベーシック").otherwise("プレミアム").alias("tier"),
        F.lit("1ヶ月").alias("term"),
        F.lit(2).cast("decimal(18,2)").alias("amount"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id % 10 as int))").alias("ordered_at"),
    )
    got = {(r.plan, r.email): (r.order_count, int(r.ltv)) for r in customers.plan_user_stats(orders).collect()}
    basic, premium = "モバイル・ベーシック（1ヶ月）", "モバイル・プレミアム（1ヶ月）"
    assert got == {(basic, "large"): (5, 3000), (premium, "large"): (5, 3000), (basic, "small"): (1, 2)}


def test_work_folder_lies_under_the_shared_folder(spark):
    assert work_folder(spark, "a").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_latest_order_has_the_greatest_time_then_row(spark):
    orders = [
        ("a", 1, "2024-03-31 02:30:00", "1ヶ月"), ("a", 2, "2024-03-31 03:15:00", "12ヶ月"), ("b", 5, "2024-01-01", "3ヶ月"), ("b", 9, "2024-01-01", "1ヶ月"),
        ("c", 3, None, "その他"), ("c", 2**62, "9999-12-31 23:59:59", "1ヶ月"), ("d", 7, "0001-01-01", "1ヶ月"), ("d", 2**63 - 1, "0001-01-01", "12ヶ月"),
    ]
    billing = spark.createDataFrame(orders, "email string, row_id long, t string, term string").select(
        "email", "row_id", "term", F.col("t").cast("timestamp_ntz").alias("ordered_at"), F.lit("不明").alias("tier"), F.lit(1).cast("decimal(18,2)").alias("amount")
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # where 02:30 did not exist that day
        got = {r.email: (r.row_id, r.tier, r.term) for r in customers.latest_user_plan(billing).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"a": (2, "不明", "12ヶ月"), "b": (9, "不明", "1ヶ月"), "c": (3, "不明", "その他"), "d": (2**63 - 1, "不明", "12ヶ月")}
