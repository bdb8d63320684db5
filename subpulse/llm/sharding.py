"""Sharding by Hilbert-curve order, so that readers can skip files by several columns at once.

Each layout column is cut into a few ranges with about equally many rows.  The ranges of all columns make the cells of a
grid, and a Hilbert curve visits every cell so that neighbours on the curve are neighbours in the grid.  Rows in curve
order are cut into shards of equal length: each shard covers a compact part of every column, and the minimum and
maximum that Parquet keeps per file rule out most files for a filter on any of them.

A row's position comes from three running totals: over cells, over slices of a cell, and inside a slice.  So no task
sorts more than a slice, even if one cell holds most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subpulse.llm.tables import cut_lineage, row_place, table

#: Slices of a cell.
SLICES = 4096
#: The most frequent texts of a column, among which the ends of its ranges are chosen.
FREQUENT = 1024
#: Cells of the grid, at most; their order is sent to every task.
CELLS = 1 << 16


def range_ends(rows: DataFrame, column: str, ranges: int) -> list:
    """Values that cut a column into at most `ranges` ranges with about equally many rows, over all rows.

    Numbers are cut at approximate quantiles, everything else between frequent values.
    """
    shares = [i / ranges for i in range(1, ranges)]
    if isinstance(rows.schema[column].dataType, T.NumericType):
        return sorted(set(rows.agg(F.percentile_approx(column, shares, 10_000)).first()[0] or []))
    frequent = rows.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column).limit(FREQUENT)
    counts = sorted((value, n) for value, n in frequent.collect())
    total, before, ends = sum(n for _, n in counts), 0, []
    for value, n in counts:
        # A range begins at the first value past each equal share of the rows.
        if before and any(before <= s * total < before + n for s in shares):
            ends.append(value)
        before += n
    return ends


def curve_position(axes: list[Column], bits: int) -> Column:
    """The position on the Hilbert curve of the cell with these coordinates, each of `bits` bits.

    From the highest bit down, the part of the grid that a cell lies in is turned so that the curve through it starts at
    the origin; the turned coordinates, read bit by bit in Gray code, are the position.
    """
    steps = [(1 << b, i) for b in range(bits - 1, 0, -1) for i in range(len(axes))]
    plan = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for q, i in steps])

    def turn(at: Column, step: Column) -> Column:
        x, first = F.element_at(at, step["i"] + 1), at[0]
        inside = x.bitwiseAND(step["q"]) != 0
        swap = F.when(inside, step["q"] - 1).otherwise(first.bitwiseXOR(x).bitwiseAND(step["q"] - 1))
        return F.transform(at, lambda v, i: F.when((i == 0) | ((i == step["i"]) & ~inside), v.bitwiseXOR(swap)).otherwise(v))

    cell = F.array(*[a.cast("int") for a in axes])
    turned = F.aggregate(plan, cell, turn) if steps else cell
    order = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i + 1).alias("i")) for b in range(bits - 1, -1, -1) for i in range(len(axes))])
    start = F.struct(F.lit(0).cast("long").alias("position"), F.lit(0).alias("gray"), turned.alias("cell"))

    def read(so_far: Column, at: Column) -> Column:
        bit = F.call_function("shiftright", F.element_at(so_far["cell"], at["i"]), at["b"]).bitwiseAND(1)
        gray = so_far["gray"].bitwiseXOR(bit)
        return F.struct((so_far["position"] * 2 + gray).alias("position"), gray.alias("gray"), so_far["cell"].alias("cell"))

    return F.aggregate(order, start, read)["position"]


def curve_shards(rows: DataFrame, layout: list[str], shards: int = 40, bits: int = 3) -> DataFrame:
    """rows with the columns shard (from 0) and slot (its place in the shard, from 0), in curve order of the layout columns.

    The numbers of rows in any two shards differ by one at most.  Every layout column is cut into 2^bits ranges; nulls
    come first.  Rows of one cell are ordered by a hash of their layout, and equal ones as they come.  If there are fewer
    rows than shards, some shards are empty.  Columns named shard or slot are replaced.

    `rows` is written once to the shared folder, so leave out wide columns that the layout does not need.
    """
    if 1 << bits * len(layout) > CELLS:
        raise ValueError(f"{len(layout)} columns of {bits} bits make more than {CELLS} cells")
    rows = cut_lineage(rows.drop("shard", "slot"))
    columns = rows.columns
    axes = [sum((F.coalesce(rows[c] >= F.lit(end), F.lit(False)).cast("int") for end in range_ends(rows, c, 1 << bits)), F.lit(0)) for c in layout]
    placed = rows.select(
        F.struct("*").alias("row"),
        curve_position(axes, bits).alias("cell"),
        F.pmod(F.xxhash64(*[rows[c] for c in layout]), F.lit(SLICES)).alias("slice"),
    )
    along, within = Window.orderBy("cell"), Window.partitionBy("cell").orderBy("slice")
    earlier = Window.unboundedPreceding, -1
    slices = placed.groupBy("cell", "slice").agg(F.count("*").alias("n"))
    cells = slices.groupBy("cell").agg(F.sum("n").alias("n")).select(
        "cell", F.coalesce(F.sum("n").over(along.rowsBetween(*earlier)), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy()).alias("all")
    )
    starts = slices.join(F.broadcast(cells), "cell").select(
        "cell", "slice", "all", (F.col("start") + F.coalesce(F.sum("n").over(within.rowsBetween(*earlier)), F.lit(0))).alias("start")
    )
    inside = F.row_number().over(Window.partitionBy("cell", "slice").orderBy(*[F.col("row")[c] for c in layout])) - 1
    return (
        placed.withColumn("inside", inside)
        .join(starts, ["cell", "slice"])
        .withColumn("place", F.col("start") + F.col("inside"))
        .withColumn("shard", F.expr(f"cast(place * {shards} div all as int)"))
        .select(*[F.col("row")[c].alias(c) for c in columns], "shard", F.expr(f"place - (shard * all + {shards - 1}) div {shards}").alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, layout: list[str], shards: int = 40, bits: int = 3) -> None:
    """Write docs as Parquet with a folder for each shard and its rows in curve order; large shards get several files.

    `docs` must be a table that reads the same way twice, for its rows are known by their position.  A column named shard
    is replaced.
    """
    docs = docs.drop("shard")
    rows = docs.select(F.struct("*").alias("doc"), row_place(docs).alias("row_place"))
    order = curve_shards(rows.select("row_place", *[F.col("doc")[c].alias(c) for c in layout]), layout, shards, bits)
    placed = rows.join(order.select("row_place", "shard", "slot"), "row_place").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every row of the `documents` table, laid out by language, source, size and id.

    size is the UTF-8 length of the text and 16 more.  law names what holds for the shards: `rows`, equal numbers of rows.
    """
    docs = table(spark, folder, "documents")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "lang", "source",
    )
    return curve_shards(rows, ["lang", "source", "size", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
