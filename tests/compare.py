"""Helpers to compare a Spark result with a DuckDB statement over the same exports."""

import datetime
import decimal
import math

import duckdb

TABLES = ["billing_orders", "trial_signups", "ad_daily", "site_traffic"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)


def assert_same(spark_df, con, sql):
    rel = con.sql(sql)
    assert spark_df.columns == rel.columns
    got, want = rows(spark_df.collect()), rows(rel.fetchall())
    if got != want:
        g, w = set(got), set(want)
        missing = [r for r in want if r not in g][:5]
        extra = [r for r in got if r not in w][:5]
        raise AssertionError(f"rows {len(got)} vs {len(want)}; missing={missing} extra={extra}")
