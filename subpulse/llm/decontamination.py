"""Finding benchmark passages in a corpus by exact containment of word windows.

Every window of a benchmark item is joined on its rarest word and then compared word by word, see containment.py.  All
steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.containment import contained, latin_words, word_total
from subpulse.llm.tables import row_place, table


def item_windows(items: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """words and items (ids) of every distinct window of `size` words; shorter items are one window, empty ones none."""
    rows = items.select(items[id_column].cast("string").alias("item"), latin_words(items[text_column]).alias("all"))
    last = F.greatest(F.size("all") - size, F.lit(0))
    windows = rows.where(F.size("all") > 0).select("item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("all", i + 1, size))).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item").alias("items")).select(
        "words", "items", F.size(F.array_distinct("words")).alias("need"), F.lit(True).alias("exact")
    )


def benchmark_hits(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", size: int = 10) -> DataFrame:
    """place, n_hit (words inside any benchmark window) and items (sorted ids) of the rows of docs (place, text) with hits."""
    rows = docs.select("place", latin_words(docs[text_column]).alias("words"))
    hits = contained(rows, item_windows(items, item_column, item_text_column, size))
    end, begin = F.col("start") + F.col("length"), F.col("start")
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct(begin.alias("begin"), end.alias("end")))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(done["end"], span["begin"]))).alias("words"),
        ),
    )
    found = F.sort_array(F.array_distinct(F.flatten(F.collect_set("items"))))
    return hits.groupBy("place").agg(covered["words"].alias("n_hit"), found.alias("items"))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 10) -> DataFrame:
    """How much of each document repeats benchmark items (item_id, text).

    Returns the id column, n_words, n_hit and items (sorted ids of the items with windows in the document).  Null and
    empty texts have no words.  An item without an id counts for n_hit only.  Repeated rows are reported one by one;
    extra columns are ignored.  `docs` must be a table that reads the same way twice, for its rows are known by their
    position.
    """
    rows = docs.select(docs[id_column].alias("id"), row_place(docs).alias("place"), docs[text_column].alias("text"))
    hits = benchmark_hits(rows.select("place", "text"), items, size=size)
    sizes = rows.select("id", "place", word_total(F.col("text")).alias("n_words"))
    return sizes.join(hits, "place", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", size: int = 10) -> DataFrame:
    """The documents without any benchmark window, all their columns unchanged."""
    rows = docs.select(F.struct("*").alias("doc"), row_place(docs).alias("place"), docs[text_column].alias("text"))
    return rows.join(benchmark_hits(rows.select("place", "text"), items, size=size), "place", "left_anti").select("doc.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in each document of the `documents` table, and a digest of the items they come from."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
