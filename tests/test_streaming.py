"""Streams restart without losing or doubling rows and end equal to the batch reports."""

import os

import pyarrow.parquet as pq
import pytest

from subpulse import jobs
from subpulse.plans.periods import Period
from subpulse.sources.raw import RAW_SCHEMAS
from subpulse.streaming import feeds
from tests.compare import rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def arriving(tmp_path_factory):
    """A source folder that receives each export in two files, the second later."""
    src = os.path.join(data_root(), "sf0.001")
    folder = str(tmp_path_factory.mktemp("arriving"))
    later = {}
    for t in ["billing_orders", "trial_signups", "ad_daily", "site_traffic"]:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(folder, f"{t}-part1.parquet"))
        later[t] = table.slice(half)
    return src, folder, later


def test_streams_restart_and_match_batch(spark, arriving, scratch_dir):
    src, folder, later = arriving
    period = Period.of()
    runs = {
        "trials": lambda: feeds.stream_trial_ingest(spark, folder, f"{scratch_dir}/trials"),
        "billing": lambda: feeds.stream_billing_ingest(spark, folder, f"{scratch_dir}/billing"),
        "monthly": lambda: feeds.stream_monthly_trials(spark, folder, f"{scratch_dir}/monthly"),
        "mrr": lambda: feeds.stream_mrr_by_month(spark, folder, f"{scratch_dir}/mrr"),
        "daily": lambda: feeds.stream_daily_feeds(spark, folder, f"{scratch_dir}/daily"),
        "conv": lambda: feeds.stream_trial_conversions(spark, folder, f"{scratch_dir}/conv", period),
    }
    for run in runs.values():
        run()
    for t, part in later.items():
        pq.write_table(part, os.path.join(folder, f"{t}-part2.parquet"))
    results = {k: run() for k, run in runs.items()}
    again = {k: run() for k, run in runs.items()}
    for k in runs:
        assert rows(results[k].collect()) == rows(again[k].collect()), k

    assert rows(results["trials"].collect()) == rows(
        jobs.trials_clean(spark, src).select(*feeds.TRIAL_INGEST_COLUMNS).collect()
    )
    assert rows(results["billing"].collect()) == rows(
        jobs.billing_clean(spark, src).select(*feeds.BILLING_INGEST_COLUMNS).collect()
    )
    assert rows(results["mrr"].collect()) == rows(jobs.mrr_by_month(spark, src).collect())
    assert rows(results["conv"].collect()) == rows(jobs.trial_conversions(spark, src).collect())
    ws_trials = jobs.trials_clean(spark, src)
    from pyspark.sql import functions as F

    monthly = ws_trials.groupBy(F.trunc("created_at", "month").alias("month")).agg(F.count(F.lit(1)).alias("trials"))
    assert rows(results["monthly"].collect()) == rows(monthly.collect())
    assert results["daily"].count() > 0


def test_newest_row_of_every_key(spark, scratch_dir):
    table, schema = f"{scratch_dir}/kept", "k string, v int"
    assert feeds.current_rows(spark, table, ["k"], schema).collect() == []
    apply = feeds.append_changes(table)
    apply(spark.createDataFrame([(f"key{i}", i) for i in range(50)] + [(None, -1)], schema), 0)
    change = spark.createDataFrame([("key7", 700), ("new", 1), (None, -2)], schema)
    apply(change, 1)
    apply(change, 1)  # a replayed micro-batch
    apply(change.limit(0), 2)
    got = [tuple(r) for r in feeds.current_rows(spark, table, ["k"], schema).collect()]
    assert sorted(got, key=str) == sorted([(f"key{i}", i) for i in range(50) if i != 7] + [("key7", 700), ("new", 1), (None, -2)], key=str)


def test_late_rows_correct_and_withdraw_alerts(spark, tmp_path):
    """Made-up sign-ups and orders that arrive in two parts."""
    order = {"package_name": "モバイル・ベーシック 1ヶ月", "business_name": "モバイル専用", "validity": "2024-01-05-2024-02-05", "order_type": "", "city": ""}

    def arrive(part, trials, orders):
        tables = {
            "trial_signups": [{"row_id": i, "email": e, "created_at": t, "agent": "110", "city": ""} for i, e, t in trials],
            "billing_orders": [{"row_id": i, "email": e, "ordered_at": t, "amount": a, **order} for i, e, t, a in orders],
        }
        for name, rows in tables.items():
            columns = [f"{c} {t}" for c, t in RAW_SCHEMAS[name].items()]
            frame = spark.createDataFrame([tuple(r[c.split()[0]] for c in columns) for r in rows], ", ".join(columns))
            frame.coalesce(1).write.parquet(str(tmp_path / "in" / f"{name}-{part}.parquet"))

    def alerts():
        got = feeds.trial_expiry_alerts(spark, str(tmp_path / "in"), str(tmp_path / "work"), "2024-03-01").collect()
        return {r.email: (r.row_id, str(r.due_at)) for r in got}

    arrive(
        1, [(5, "never", "2024-01-10 08:00"), (6, "late order", "2024-01-10"), (7, "early row", "2024-01-20"), (8, "soon", "2024-02-20"), (9, None, "2024-01-01")],
        [(1, "never", "2024-02-09 08:01", "5"), (2, "late order", "junk", "5"), (3, "early row", "2024-01-25", "0")],
    )
    first = {"never": (5, "2024-02-09 08:00:00"), "late order": (6, "2024-02-09 00:00:00"), "early row": (7, "2024-02-19 00:00:00"), "": (9, "2024-01-31 00:00:00")}
    assert alerts() == first
    arrive(2, [(2, "early row", "2024-01-02"), (10, "never", "2023-01-01")], [(4, "late order", "2023-12-01", "5"), (5, "", "2024-01-31", "5")])
    assert alerts() == {"never": first["never"], "early row": (2, "2024-02-01 00:00:00")}
    assert alerts() == {"never": first["never"], "early row": (2, "2024-02-01 00:00:00")}
