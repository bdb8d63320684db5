"""The revenue forecast: close to what came, blind to the future, and defined without any history."""

import os

import pytest
from pyspark.sql import functions as F

from subpulse.operators.revenue import mrr_by_month
from subpulse.plans.outlook import revenue_forecast
from subpulse.workspace import Workspace
from tests.conftest import data_root


@pytest.fixture(scope="module")
def billing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("orders") / "t")
    Workspace(spark, os.path.join(data_root(), "sf0.1")).billing.write.parquet(folder)
    return spark.read.parquet(folder).filter(F.col("ordered_at").isNotNull())


@pytest.mark.parametrize("as_of", ["2023-04-01", "2023-09-17 15:30:00", "2024-02-29", "2024-07-01"])
def test_forecast_comes_within_15_percent(spark, billing, as_of):
    got = revenue_forecast(spark, billing, as_of).collect()
    came = {r.month: r.mrr for r in mrr_by_month(billing).collect()}
    assert len(got) == 3 and str(got[0].month) == as_of[:8] + "01"
    assert all(0 < r.secured <= r.forecast for r in got)
    assert sum(abs(r.forecast - came[r.month]) / came[r.month] for r in got) / 3 <= 0.15


def test_secured_revenue_and_blindness_to_the_future(spark, billing):
    known = billing.filter(F.col("ordered_at") < "2024-02-10 12:00:00")
    got = revenue_forecast(spark, billing, "2024-02-10 12:00:00").collect()
    assert got == revenue_forecast(spark, known, "2024-02-10 12:00:00").collect()
    secured = {r.month: r.mrr for r in mrr_by_month(known).collect()}
    assert [r.secured for r in got] == pytest.approx([secured[r.month] for r in got])


def test_no_orders(spark, billing):
    assert [tuple(r)[1:] for r in revenue_forecast(spark, billing.limit(0), "2024-01-31").collect()] == [(0, 0)] * 3
