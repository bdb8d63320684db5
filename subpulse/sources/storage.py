"""Writing tables so that readers never see a partial or doubled result.

Every write goes to a new version folder named by a sortable stamp.  Spark
marks a finished write with _SUCCESS, and a group of tables (a snapshot)
is marked complete by a final marker file.  Readers take the newest
finished version, so a rerun replaces what they see and a stopped run is
simply never picked.  Nothing is deleted: earlier versions stay for the
operator's retention policy.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"
COMPLETE = "_COMPLETE"
MONTH_PARTITION = "month_part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def new_stamp() -> str:
    """A name that sorts after every earlier stamp."""
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder fits a path pattern."""
    _, fs, hpath = _fs(spark, pattern)
    return bool(fs.globStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small new text file (never overwrites)."""
    _, fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    jvm, fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def latest_version(spark: SparkSession, base: str, marker: str = SUCCESS) -> str | None:
    """The newest version folder under base that carries the marker."""
    jvm, fs, hbase = _fs(spark, base)
    found = sorted((s.getPath().toString() for s in fs.listStatus(hbase)), reverse=True) if fs.exists(hbase) else []
    versions = (path for path in found if path.rpartition("/")[2].startswith("v="))
    return next((v for v in versions if fs.exists(jvm.org.apache.hadoop.fs.Path(v, marker))), None)


def write_version(
    spark: SparkSession, df: DataFrame, base: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> str:
    """Write df as a new version under base and return its folder."""
    target = f"{base.rstrip('/')}/{new_stamp()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def write_months(df: DataFrame, path: str, date_column: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write df with one folder per month of date_column.

    Rows are gathered by month first, in pieces of bounded size, so a month has few files and a large month still
    has several writers.  `finish` then adds columns that follow from the others, which saves moving them.
    """
    months = df.withColumn(MONTH_PARTITION, F.trunc(F.col(date_column), "month")).hint("rebalance", MONTH_PARTITION)
    if finish:
        months = finish(months)
    months.write.mode("errorifexists").partitionBy(MONTH_PARTITION).parquet(path)


def write_cleaned(spark: SparkSession, clean: DataFrame, rejected: DataFrame, base: str, month_of: str | None = None) -> DataFrame:
    """Write a cleaned table beside the raw rows that it leaves out, and return the cleaned table as written.

    Both lie in one version folder, as `clean` and `quarantine`, which is marked complete at the end.  A rerun makes a
    new version, so it never doubles rows.
    """
    root = f"{base.rstrip('/')}/{new_stamp()}"
    rejected.write.mode("errorifexists").parquet(f"{root}/quarantine")
    if month_of:
        write_months(clean, f"{root}/clean", month_of)
    else:
        clean.write.mode("errorifexists").parquet(f"{root}/clean")
    write_marker(spark, f"{root}/{COMPLETE}", "")
    return spark.read.parquet(f"{root}/clean").select(*clean.columns)


def write_checked(spark: SparkSession, checked: DataFrame, rejected: str, base: str, month_of: str) -> DataFrame:
    """write_cleaned for a table that still holds the rows to leave out, so that it is computed once.

    The column `rejected` has the raw row of those, and is null in all others.  Both kinds lie in the same version folder,
    as `part=clean`, with a folder per month, and `part=quarantine`.
    """
    root = f"{base.rstrip('/')}/{new_stamp()}"
    part = F.when(F.col(rejected).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    months = F.trunc(F.col(month_of), "month")
    tagged = checked.withColumn("part", part).withColumn(MONTH_PARTITION, months).hint("rebalance", "part", MONTH_PARTITION)
    tagged.write.mode("errorifexists").partitionBy("part", MONTH_PARTITION).parquet(f"{root}/orders")
    write_marker(spark, f"{root}/{COMPLETE}", "")
    clean = checked.drop(rejected)
    if not path_exists(spark, f"{root}/orders/part=clean"):
        return spark.createDataFrame([], clean.schema)
    return spark.read.schema(clean.schema).parquet(f"{root}/orders/part=clean").select(*clean.columns)


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the directory that all executors share, named by spark.checkpoint.dir.

    Only a local session without that setting gets a temporary folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        base = context.getCheckpointDir()
    return "/".join([base.rstrip("/"), *parts])
