"""Scheduled jobs that write tables: the shared snapshot and the report bundle.

A snapshot is a folder of tables written under a new version stamp and
marked complete only after every table is written, together with its
parameters.  Readers take the newest complete version, so they see the old
snapshot or the new one, never a mix, and a stopped run leaves an
unmarked folder that nobody reads.  The cleaned order and trial tables are
written first and the per-customer tables are built from the written
files, which cuts the lineage instead of recomputing the parsing.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.operators import cleaning, customers, revenue
from subpulse.plans.periods import Period
from subpulse.settings import DEFAULTS, as_datetime
from subpulse.sources.raw import BILLING
from subpulse.sources.storage import (
    COMPLETE, MONTH_PARTITION, latest_version, new_stamp, read_marker, write_marker, write_months,
    write_version,
)
from subpulse.workspace import Workspace

SNAPSHOT_TABLES = [
    "billing_clean", "trials_clean", "ads_clean", "web_clean", "user_ltv", "churn_base", "plan_user_stats", "mrr_by_month",
]


def _write(df: DataFrame, path: str, partition: str | None = None) -> None:
    if partition is not None:
        write_months(df, path, partition)
    else:
        df.write.mode("errorifexists").parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _counts(spark: SparkSession, root: str, names: list[str], label: str) -> DataFrame:
    parts = [_read(spark, f"{root}/{n}").select(F.lit(n).alias(label), F.count(F.lit(1)).alias("rows")) for n in names]
    return reduce(DataFrame.unionByName, parts)


def build_snapshot(spark: SparkSession, ws: Workspace, out_base: str, as_of=DEFAULTS.as_of) -> DataFrame:
    """Write the eight shared tables as one new snapshot version; return row counts."""
    root = f"{out_base.rstrip('/')}/{new_stamp()}"
    write_months(
        cleaning.billing_with_channel(ws.raw[BILLING], ws.trials), f"{root}/billing_clean", "valid_from",
        lambda orders: cleaning.classified(orders).select(*cleaning.BILLING_CLEAN_COLUMNS, MONTH_PARTITION),
    )
    _write(ws.trials, f"{root}/trials_clean")
    _write(ws.ads, f"{root}/ads_clean", "date")
    _write(ws.web, f"{root}/web_clean", "date")
    billing = _read(spark, f"{root}/billing_clean")
    _write(customers.customer_facts(billing, as_of), f"{root}/customer_facts")
    facts = _read(spark, f"{root}/customer_facts")
    _write(customers.user_ltv(billing, as_of, facts=facts), f"{root}/user_ltv")
    _write(customers.churn_base(facts, _read(spark, f"{root}/trials_clean")), f"{root}/churn_base")
    _write(customers.plan_user_stats(billing), f"{root}/plan_user_stats")
    _write(revenue.mrr_by_month(billing), f"{root}/mrr_by_month")
    write_marker(spark, f"{root}/{COMPLETE}", json.dumps({"as_of": as_datetime(as_of).isoformat()}))
    return _counts(spark, root, SNAPSHOT_TABLES, "table")


def snapshot_workspace(spark: SparkSession, out_base: str) -> Workspace:
    """A Workspace over the newest complete snapshot, for reports between refreshes.

    The cleaned tables and customer models are read from the written
    Parquet files instead of being rebuilt from the raw exports, with the
    as_of the snapshot was built for.  Period reports open only the month
    folders of their period, and the tables keep the month as an extra column for that.  The raw
    exports are not part of a snapshot, so the load checks and rule
    listings still run on a folder of exports.
    """
    root = latest_version(spark, out_base, COMPLETE)
    if root is None:
        raise FileNotFoundError(f"no complete snapshot under {out_base}")
    params = json.loads(read_marker(spark, f"{root}/{COMPLETE}"))
    ws = Workspace.from_tables(spark, {}, as_of=as_datetime(params["as_of"]))
    built = {
        "billing": "billing_clean", "trials": "trials_clean", "ads": "ads_clean", "web": "web_clean",
        "users": "user_ltv", "churn_base": "churn_base", "plan_users": "plan_user_stats", "mrr": "mrr_by_month",
    }
    for attr, table in built.items():
        ws.__dict__[attr] = _read(spark, f"{root}/{table}")
    return ws


def period_report_bundle(
    spark: SparkSession, ws: Workspace, out_base: str, period: Period, as_of=DEFAULTS.as_of, fx: float = DEFAULTS.fx
) -> DataFrame:
    """Write every period and all-time report of one period; return row counts.

    Reports land under a folder named by the parameters; each run is a new
    version with the parameters recorded in its completion marker, and
    readers take the newest complete one.
    """
    from subpulse.jobs import period_reports

    params = {"start": period.start.isoformat(), "end": period.end.isoformat(),
              "as_of": as_datetime(as_of).isoformat(), "fx": fx}
    folder = f"{out_base.rstrip('/')}/start={params['start']}_end={params['end']}_asof={params['as_of'].replace(':', '')}_fx={fx:g}"
    root = f"{folder}/{new_stamp()}"
    reports = period_reports(ws.written(f"{root}/shared", ("trials", "billing", "ads", "web", "facts")), period, fx)
    for name, df in reports.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
    write_marker(spark, f"{root}/{COMPLETE}", json.dumps(params))
    return _counts(spark, root, list(reports), "report")


def write_report(report: DataFrame, path: str, order: list[Column], fmt: str = "parquet") -> DataFrame:
    """Write a report in the given order as a new version under path, and return it as written, in that order.

    Sorting first looks at a sample of the rows.  They are gathered before that, so that they are computed only once.
    """
    written = write_version(report.sparkSession, report.hint("rebalance").orderBy(*order), path, fmt=fmt)
    return report.sparkSession.read.schema(report.schema).format(fmt).load(written).orderBy(*order)
