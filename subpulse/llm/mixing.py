"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a budget of words.  Whole passes over a source come first; the rest of its budget goes to the
documents with the smallest keys -ln(u) / quality, which draws them without replacement in proportion to quality.
u comes from a hash of the document, so that reruns and recomputed tasks draw the same.

The running total of a source is taken in two steps: first over slices of the key range, then inside each slice.  No
task sorts a whole source, even if one source holds most of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.llm.tables import cut_lineage, row_place, table

#: Slices of the key range in which a source's running total is taken.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """A weight from 0.25 to 1: texts made of letters weigh most, those full of digits and symbols least."""
    length = F.length(text)
    odd = F.regexp_count(text, F.lit(r"[\x21-\x26\x28-\x2B\x2F-\x40\x5B-\x60\x7B-\x7F]"))
    return F.when(length > 0, F.greatest(F.lit(0.25), 1 - 3 * odd / length)).otherwise(F.lit(0.25))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """source, source_size and target for sizes (source, size).

    Sources in code point order, null last, take the weights in turn and share `share` times all words.  No target
    exceeds `most` times its source; what is cut off there is shared by weight among the others until all fit, which
    is to give each source min(its limit, level * weight) with one common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
        # Sources fill up in order of ratio; the first that does not sets the level for the rest.
        .withColumn("level", F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def mixture(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    Returns the id column, source, size, source_size, target, copies and taken (copies times size, in words).  The
    document that crosses a source's budget is taken if that brings the source closer to its target.  Texts without
    words have size 0 and are taken as often as the whole passes.  Null sources form a source of their own.  Repeated
    rows draw the same key and are told apart by their position in the order.
    """
    text = docs[text_column]
    draw = F.xxhash64(docs[id_column], text, F.lit(seed))
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    # Without their texts the rows are small; three steps below read them.
    rows = docs.select(
        docs[id_column].alias("id"),
        docs[source_column].alias("source"),
        word_count(text).alias("size"),
        (-F.log(uniform) / quality(text)).alias("key"),
    )
    # exp(-key) is u for the best texts and u^4 for the worst; the mean of it and its fourth root spreads both evenly.
    spread = (F.exp(-F.col("key")) + F.exp(-F.col("key") / 4)) / 2
    rows = rows.withColumn("slice", F.floor(SLICES * (1 - spread)))
    rows = cut_lineage(rows)
    targets = source_targets(rows.select("source", "size"), weights, share, most)
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    budgets = (
        rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
        .withColumn("before", F.coalesce(F.sum("slice_size").over(in_order), F.lit(0)))
        .withColumnRenamed("source", "name").join(targets, F.col("name").eqNullSafe(F.col("source")))
        .select("name", F.col("slice").alias("part"), "before", "source_size", "target")
    )
    earlier = Window.partitionBy("source", "slice").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    middle = F.col("before") + F.coalesce(F.col("within"), F.lit(0)) + F.col("size") / 2
    return (
        rows.withColumn("within", F.sum("size").over(earlier))
        .join(budgets, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("part")))
        .withColumn("passes", passes)
        .withColumn("copies", (F.col("passes") + F.when((F.col("size") > 0) & (middle <= rest), 1).otherwise(0)).cast("int"))
        .select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame, text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """The mix itself: every row of docs as often as it is taken, numbered by the column `epoch` from 1.

    An `epoch` that docs already has, from an earlier mix, is replaced.
    `docs` must be a table that reads the same way twice, for its rows are known by their position.
    """
    docs = docs.drop("epoch")
    rows = docs.select(F.struct("*").alias("doc"), row_place(docs).alias("place"), docs[text_column].alias("text"), docs[source_column].alias("source"))
    taken = mixture(rows, "place", "text", "source", **options).where("copies > 0").select("place", "copies")
    return rows.join(taken, "place").select("doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every row of the `documents` table."""
    return mixture(table(spark, folder, "documents"))
