"""Small helpers that the corpus operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that one NumPy step works on; bounds a worker's memory whatever a batch holds.
SLICE_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table of that name in a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that Spark's driver and all executors share: the one in spark.checkpoint.dir.

    Only a local session without that setting gets a temporary folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write df to the shared folder and go on from there, so that a lost executor loses nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """cut_lineage for tables that are read column by column, or whose size decides how they are joined: written as Parquet."""
    written = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(written)
    return df.sparkSession.read.schema(df.schema).parquet(written)


def row_place(docs: DataFrame) -> Column:
    """A number for each row of a stored table, the same whenever the table is read again in this session.

    Spark cuts a table into parts by the number of cores, which changes as executors come and go between two reads.  So
    the number that counts for it is set once.
    """
    spark = docs.sparkSession
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    return F.monotonically_increasing_id()


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as UTF-8) of consecutive rows that hold about `limit` bytes; null counts as empty."""
    texts = batch.column(column).cast(pa.binary())
    start, held, size = 0, [], 0
    for i in range(len(texts)):
        text = texts[i].as_py() or b""
        held.append(text)
        size += len(text)
        if size >= limit:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held
