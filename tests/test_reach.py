"""Distinct customers from stored daily sketches, against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from subpulse.operators.cleaning import user_key
from subpulse.plans.periods import Period
from subpulse.plans.reach import daily_sketches, distinct_users, store_sketches
from subpulse.workspace import Workspace
from tests.conftest import data_root

SCHEMA = "email string, valid_from date, country string"


def test_customers_of_several_days_count_once(spark, scratch_dir):
    may, june, july = dt.date(2024, 5, 31), dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    rows = [("a", june, "X"), ("a", june, "X"), ("a", dt.date(2024, 6, 30), "X"), ("b", dt.date(2024, 6, 9), "X"), ("b", may, "X"),
            (None, june, "X"), ("", june, "X"), ("c", may, "Y"), ("d", july, "Z"), ("e", None, "X"), ("f", june, "0"), ("g", june, None)]
    orders = spark.createDataFrame(rows, SCHEMA)
    stored = store_sketches(spark, daily_sketches(orders), scratch_dir)
    got = [tuple(r) for r in distinct_users(stored, Period.of("2024-06-01", "2024-06-30")).collect()]
    assert got == [("X", 3, 1), ("Y", 0, 1)]
    none = store_sketches(spark, daily_sketches(orders.limit(0)), scratch_dir)
    assert distinct_users(none, Period.of()).collect() == []


def test_close_to_exact_counts_and_reads_only_months_of_the_period(spark, scratch_dir, capsys):
    billing = Workspace(spark, f"{data_root()}/sf0.01").billing
    stored = store_sketches(spark, daily_sketches(billing), scratch_dir)
    for period in (Period.of(), Period.of("2023-11-17", "2024-02-03")):
        exact = period.rows(billing, "valid_from").filter("country <> '0'").groupBy("country").agg(F.count_distinct(user_key(F.col("email"))).alias("n"))
        want = {r.country: r.n for r in exact.collect()}
        got = {r.country: r.users for r in distinct_users(stored, period).collect() if r.users}
        assert got.keys() == want.keys() and want
        assert all(abs(got[c] - n) <= 0.04 * n for c, n in want.items())
    distinct_users(stored, Period.of()).explain("formatted")
    assert "PartitionFilters: [isnotnull(" in capsys.readouterr().out
