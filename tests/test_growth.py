"""Work and memory that must not grow faster than the exports: what is computed once, and what is moved or held per task."""

from __future__ import annotations

from pyspark.sql import functions as F

from subpulse.operators import cleaning
from subpulse.plans import corrections
from subpulse.plans.changes import changed_rows
from subpulse.plans.renewals import ending_subscriptions
from subpulse.plans.snapshot import write_report
from subpulse.settings import DEFAULTS
from subpulse.sources.raw import RAW_SCHEMAS

BILLING_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in RAW_SCHEMAS["billing_orders"].items())
TRIALS_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in RAW_SCHEMAS["trial_signups"].items())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _billing(spark):
    return spark.createDataFrame([], BILLING_SCHEMA)


def test_report_rows_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(n):
        computed.add(1)
        return n

    report = spark.range(0, 40, 1, 4).select(counted("id").alias("n"))
    assert [r.n for r in write_report(report, str(tmp_path / "report"), [F.col("n").desc()]).collect()] == list(range(39, -1, -1))
    assert computed.value == 40


def test_repeated_rows_are_found_by_hash_and_compared_by_cell(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", ""), (3, "a", None), (4, None, "a"), (5, "a", None)], "row_id bigint, x string, y string")
    found = corrections.repeated_rows(rows, "t")
    assert sorted((r.row_id, r.detail) for r in found.collect()) == [(3, "1"), (5, "1")]
    assert "xxhash64" in _plan(found)


def test_exports_are_not_counted_before_equal_rows_are_gathered(spark):
    below_shuffle = _plan(changed_rows(_billing(spark), _billing(spark))).rpartition("Exchange")[2]
    assert "HashAggregate" not in below_shuffle


def test_a_customer_has_one_row_for_all_dates_of_the_renewal_lists(spark):
    known = cleaning.billing_typed(_billing(spark))
    below_shuffle = _plan(ending_subscriptions(known, [DEFAULTS.as_of, DEFAULTS.as_of])).rpartition("Exchange")[2]
    assert "HashAggregate" in below_shuffle and "Generate" not in below_shuffle


def test_orders_are_joined_with_channels_unsorted(spark):
    trials = cleaning.trials_clean(spark.createDataFrame([], TRIALS_SCHEMA))
    plan = _plan(cleaning.billing_clean(_billing(spark), trials))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_orders_are_classified_after_they_are_shuffled(spark):
    trials = cleaning.trials_clean(spark.createDataFrame([], TRIALS_SCHEMA))
    above, join, below = _plan(cleaning.billing_clean(_billing(spark), trials)).partition("ShuffledHashJoin")
    assert join and "ベーシ" in above and "ベーシ" not in below
