"""The comparison board shows the same figures as the single reports."""

import os

import pytest

from subpulse import jobs
from subpulse.plans.periods import Period
from subpulse.workspace import Workspace
from tests.conftest import data_root

REPORTS = ["ad_efficiency", "site_performance", "conversion_kpis", "monetization_funnel", "period_churn", "net_user_change"]


@pytest.mark.parametrize("sample, start, end", [("odd", "2024-04-01", "2024-06-30"), ("sf0.001", "2022-01-01", "2022-12-31"), ("odd", "1999-01-01", "1999-01-31")])
def test_board_equals_the_reports(spark, sample, start, end):
    folder = os.path.join(data_root(), sample)
    reports = jobs.period_reports(Workspace(spark, folder), Period.of(start, end))
    want = {}
    for name in REPORTS:
        for row in reports[name].collect():
            want |= {(metric, row.period): value for metric, value in row.asDict().items() if metric != "period"}
    for row in reports["own_vs_agency"].collect():
        want |= {(f"{what}_{row.side}", row.period): row[what] for what in ("trials", "payers")}
    got = {(r.metric, p): r[p] for r in jobs.period_kpi_board(spark, folder, start, end).collect() for p in ("current", "previous")}
    assert len(got) == 68
    assert got == pytest.approx({k: float(v) for k, v in want.items()})
