"""A folder of raw exports with its cleaned tables and customer models.

The cleaned tables are lazy DataFrames built once per Workspace and shared
by the reports, so one job plans them once.  A job that runs many reports
over the same tables calls `written()` first: each report's own period
filter would otherwise be pushed into its own scan of the raw export, so
every report re-read and re-parsed the orders.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subpulse.operators import cleaning, customers, revenue, winback
from subpulse.sources.raw import ADS, BILLING, TABLES, TRIALS, WEB, export_path, read_export
from subpulse.sources.storage import write_version
from subpulse.settings import DEFAULTS


class LazyExports(dict):
    """The raw exports of a folder, each read when first used."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str):
        super().__init__()
        self._spark, self._folder, self._fmt = spark, folder, fmt

    def __missing__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise KeyError(table)
        df = read_export(self._spark, export_path(self._folder, table, self._fmt), table, self._fmt)
        self[table] = df
        return df


class Workspace:
    """Raw exports read from a folder, and everything derived from them."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", as_of=DEFAULTS.as_of):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.raw = LazyExports(spark, folder, fmt)

    @classmethod
    def from_tables(cls, spark: SparkSession, raw: dict[str, DataFrame], as_of=DEFAULTS.as_of) -> "Workspace":
        ws = cls.__new__(cls)
        ws.spark, ws.folder, ws.as_of, ws.raw = spark, None, as_of, raw
        return ws

    def written(self, base: str, names=("trials", "billing")) -> "Workspace":
        """Write the named shared tables once under base and read them back.

        Each table becomes a new Parquet version under base/<name>, written
        in order, so a later table (billing needs trials for its channel) is
        built from the written earlier one.  The reports of the job then
        read typed columns with column pruning and row-group pruning on the
        parsed times, instead of each re-reading and re-parsing the raw
        export, and a lost executor costs a re-read of Parquet files.  base
        should lie in storage every executor shares (see jobs: the folder
        named by spark.checkpoint.dir).
        """
        for name in names:
            if name not in ("trials", "billing", "ads", "web", "facts"):
                raise ValueError(f"not a shared table: {name}")
            path = write_version(self.spark, getattr(self, name), f"{base.rstrip('/')}/{name}")
            self.__dict__[name] = self.spark.read.parquet(path)
        return self

    @cached_property
    def trials(self) -> DataFrame:
        return cleaning.trials_clean(self.raw[TRIALS])

    @cached_property
    def billing(self) -> DataFrame:
        return cleaning.billing_clean(self.raw[BILLING], self.trials)

    @cached_property
    def ads(self) -> DataFrame:
        return cleaning.ads_clean(self.raw[ADS])

    @cached_property
    def web(self) -> DataFrame:
        return cleaning.web_clean(self.raw[WEB])

    @cached_property
    def facts(self) -> DataFrame:
        return customers.customer_facts(self.billing, self.as_of)

    @cached_property
    def users(self) -> DataFrame:
        return customers.user_ltv(self.billing, self.as_of, facts=self.facts)

    @cached_property
    def churn_base(self) -> DataFrame:
        return customers.churn_base(self.facts, self.trials)

    @cached_property
    def plan_users(self) -> DataFrame:
        return customers.plan_user_stats(self.billing)

    @cached_property
    def mrr(self) -> DataFrame:
        return revenue.mrr_by_month(self.billing)

    @cached_property
    def resubs(self) -> DataFrame:
        return winback.resubscriptions(self.billing)
