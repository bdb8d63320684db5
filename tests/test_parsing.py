"""Time, date, validity and amount parsing, including the odd cells staff type."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from subpulse.functions import timeparse as tp
from subpulse.operators.cleaning import parse_amount


def parse(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-05 12:00:00", dt.datetime(2024, 3, 5, 12, 0, 0)),
        ("2024/3/5 12:00", dt.datetime(2024, 3, 5, 12, 0)),
        ("2024/3/5 9:03", dt.datetime(2024, 3, 5, 9, 3)),
        ("2024-03-05T23:35:22", dt.datetime(2024, 3, 5, 23, 35, 22)),
        ("2024-03-05", dt.datetime(2024, 3, 5)),
        (" 2024-03-05 ", dt.datetime(2024, 3, 5)),
        ("2024年3月5日 12:00", None),
        ("2024-02-30 10:00:00", None),
        ("2024-03-05 24:00", None),
        ("bad", None),
        ("未定", None),
        ("-", None),
        ("", None),
        (None, None),
    ],
)
def test_timestamps(spark, text, expected):
    assert parse(spark, tp.parse_timestamp, text) == expected


@pytest.mark.parametrize(
    "text, start, end",
    [
        ("2024-08-25-2024-09-25", dt.date(2024, 8, 25), dt.date(2024, 9, 25)),
        ("2024-08-25 - 2024-09-25", dt.date(2024, 8, 25), dt.date(2024, 9, 25)),
        ("2024-05-05 09:30:00-2024-06-05", dt.date(2024, 5, 5), dt.date(2024, 6, 5)),
        ("2024-11-22〜2024-12-23", None, dt.date(2024, 12, 23)),
        ("2024-03-07", dt.date(2024, 3, 7), None),
        ("2024-06-01-2024-05-02", dt.date(2024, 6, 1), dt.date(2024, 5, 2)),
        ("2023-02-30-2023-03-30", None, dt.date(2023, 3, 30)),
        ("2023-01-30-2023-02-30", dt.date(2023, 1, 30), None),
        ("2024-01", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_validity(spark, text, start, end):
    assert parse(spark, tp.validity_start, text) == start
    assert parse(spark, tp.validity_end, text) == end


@pytest.mark.parametrize(
    "text, expected",
    [
        ("20", decimal.Decimal("20.00")),
        ("27.36", decimal.Decimal("27.36")),
        ("11,340", decimal.Decimal("11340.00")),
        ("-15.00", decimal.Decimal("-15.00")),
        ("0", decimal.Decimal("0.00")),
        ("$20", None),
        ("free", None),
        ("NaN", None),
        ("", None),
        (None, None),
    ],
)
def test_amounts(spark, text, expected):
    assert parse(spark, parse_amount, text) == expected


@pytest.mark.parametrize(
    "text, ymd, iso",
    [
        ("2024-03-05", dt.date(2024, 3, 5), dt.date(2024, 3, 5)),
        ("2024/03/05", dt.date(2024, 3, 5), None),
        ("2024/3/5", dt.date(2024, 3, 5), None),
        ("2024-02-30", None, None),
        ("bad", None, None),
        ("", None, None),
    ],
)
def test_dates(spark, text, ymd, iso):
    assert parse(spark, tp.parse_ymd_date, text) == ymd
    assert parse(spark, tp.parse_iso_date, text) == iso
