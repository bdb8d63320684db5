"""Changes between two exports of a sheet, on small made-up rows."""

import collections

from subpulse.plans.changes import snapshot_changes
from subpulse.sources.raw import BILLING, RAW_SCHEMAS

SCHEMA = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[BILLING].items())


def sheet(spark, rows):
    """An order sheet of (email, validity, amount)."""
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, email string, validity string, amount string")
    missing = [f"CAST(NULL AS {t}) AS {c}" for c, t in RAW_SCHEMAS[BILLING].items() if c not in frame.columns]
    return frame.selectExpr("*", *missing).select(*RAW_SCHEMAS[BILLING])


def test_copies_nulls_and_order(spark, scratch_dir):
    may, june = "2024-05-03-2024-06-03", "2024-06-01-2024-07-01"
    before = [("a", may, "5")] * 3 + [(None, may, "1"), ("", may, "1"), ("b", june, "7"), ("c", june, "2"), ("d", "soon", "4")]
    after = [("c", june, "2"), ("b", june, "8"), (None, may, "1"), (None, may, "1"), *[("a", may, "5")] * 5, ("d", None, "-4"), ("e", "2024-07-01", "x")]
    got = snapshot_changes(spark, sheet(spark, before), sheet(spark, after), scratch_dir).collect()
    assert [(str(r.month), r.added, r.removed, float(r.revenue_before), float(r.revenue_after)) for r in got] == [
        ("None", 1, 1, 4, -4), ("2024-05-01", 3, 1, 17, 27), ("2024-06-01", 1, 1, 9, 10), ("2024-07-01", 1, 0, 0, 0),
    ]
    rows = collections.Counter((r.change, r.email, r.validity, r.amount) for r in spark.read.parquet(f"{scratch_dir}/v=*").collect())
    old, new = collections.Counter(before), collections.Counter(after)
    assert rows == {**{("added", *r): n for r, n in (new - old).items()}, **{("removed", *r): n for r, n in (old - new).items()}}


def test_equal_and_empty_sheets(spark, scratch_dir):
    one = sheet(spark, [("a", "2024-05-03-2024-06-03", "5")])
    assert snapshot_changes(spark, one, one, scratch_dir).collect() == []
    assert snapshot_changes(spark, one.limit(0), one.limit(0), scratch_dir).collect() == []
