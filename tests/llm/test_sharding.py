"""Sharding along the Hilbert curve: the curve itself, equal shards, and files that a filter can skip."""

import collections
import glob
import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subpulse.llm import sharding


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 1), (2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_in_steps_of_one(spark, axes, bits):
    names = [f"x{i}" for i in range(axes)]
    grid = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=axes)), names)
    cells = sorted((r.at, r[:-1]) for r in grid.withColumn("at", sharding.curve_position([F.col(n) for n in names], bits)).collect())
    assert [at for at, _ in cells] == list(range(1 << bits * axes))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in zip(cells, cells[1:]))


def made_up_rows(n=3000):
    """A third of all rows in one source and of one size, nulls, and repeated rows."""
    draw = random.Random(2)
    rows = [(i, f"src-{min(draw.randrange(30), 19)}" if i % 3 else "hot", draw.choice(["en", "de", None]), 50 if i % 3 == 0 else draw.randrange(10**6), 7) for i in range(n)]
    return [*rows, *rows[:5], (None, None, None, None, None), (None, "", "", 0, 0)]


@pytest.mark.parametrize("n", [0, 7, 3000])
def test_shards_are_equal_and_slots_without_gaps(spark, n):
    data = made_up_rows(n) if n > 7 else made_up_rows(7)[:n]
    rows = spark.createDataFrame(data, "doc_id long, source string, lang string, size long, shard int").repartition(5)
    got = sharding.curve_shards(rows, ["lang", "source", "size", "doc_id"]).collect()
    assert collections.Counter(r[:4] for r in got) == collections.Counter(r[:4] for r in data)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(40)]
    assert set(slots) <= set(range(40)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_filters_skip_most_files(spark, tmp_path):
    docs = str(tmp_path / "docs")
    spark.createDataFrame(made_up_rows(), "doc_id long, source string, lang string, size long, row_place int").repartition(4).write.parquet(docs)
    written = str(tmp_path / "shards")
    sharding.write_shards(spark.read.parquet(docs), written, ["doc_id", "source", "size"])
    back = spark.read.parquet(written)
    assert sorted(map(str, back.drop("shard").collect())) == sorted(map(str, spark.read.parquet(docs).collect()))
    files = [pq.ParquetFile(f) for f in glob.glob(f"{written}/*/*.parquet")]

    def read(column, value):
        """The share of files whose range of a column holds a value."""
        index = files[0].schema_arrow.names.index(column)
        ranges = [f.metadata.row_group(0).column(index).statistics for f in files]
        return sum(r.has_min_max and r.min <= value <= r.max for r in ranges) / len(files)

    assert all(read(c, v) < 0.6 for c, v in (("doc_id", 1234), ("size", 700_000), ("source", "src-3")))


def test_too_many_cells(spark):
    with pytest.raises(ValueError):
        sharding.curve_shards(spark.range(3), ["id"] * 6, bits=3)
