"""Reports over a written snapshot equal the same reports over the raw exports."""

import os
import re

from subpulse import jobs
from subpulse.plans import geography, retention, snapshot, trends
from subpulse.plans.periods import Period
from subpulse.workspace import Workspace
from tests.compare import rows
from tests.conftest import data_root


def test_reports_over_snapshot_match_raw(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    counts = jobs.build_snapshot(spark, folder)
    assert {r["table"] for r in counts.collect()} == set(snapshot.SNAPSHOT_TABLES)
    # A later run that stops before its completion marker is never read.
    out = f"{scratch_dir}/snapshots"
    snapshot.build_snapshot(spark, Workspace(spark, folder), out)
    os.makedirs(f"{out}/v=99999999999999999999-unfinished/billing_clean")
    assert snapshot.snapshot_workspace(spark, out).billing.count() == Workspace(spark, folder).billing.count()

    snap = jobs.snapshot_workspace(spark, folder)
    raw = Workspace(spark, folder)
    period = Period.of()
    got = jobs.period_reports(snap, period)
    want = jobs.period_reports(raw, period)
    for name in want:
        assert rows(got[name].collect()) == rows(want[name].collect()), name
    assert rows(retention.ltv_summary(spark, snap.users).collect()) == rows(retention.ltv_summary(spark, raw.users).collect())
    assert rows(trends.mrr_vs_lump_sum(snap.billing, period, snap.mrr).collect()) == rows(
        trends.mrr_vs_lump_sum(raw.billing, period, raw.mrr).collect()
    )
    assert rows(retention.resubscription_summary(snap.resubs, snap.users).collect()) == rows(
        retention.resubscription_summary(raw.resubs, raw.users).collect()
    )


def test_period_reports_read_only_their_months(spark):
    folder = os.path.join(data_root(), "odd")
    jobs.build_snapshot(spark, folder)
    snap = jobs.snapshot_workspace(spark, folder)
    period = Period.of("2024-04-10", "2024-05-20")
    quarter = geography.us_region_breakdown(snap.billing, period)
    plan = quarter._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)[1]
    assert "month_part" in filters and "2024-04-01" in filters and "2024-05-20" in filters
    months = period.rows(snap.billing, "valid_from").select("month_part").distinct().collect()
    assert sorted(str(r.month_part) for r in months) == ["2024-04-01", "2024-05-01"]
