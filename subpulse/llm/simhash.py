"""SimHash near-duplicates by covering locality-sensitive hashing.

A fingerprint is compared through 2^(r+1) - 1 bit masks.  Every bit position carries a non-zero vector of r+1 bits and
mask v keeps the positions whose vector has an odd overlap with v.  Any r positions leave at least one v with an even
overlap to all of them, so two fingerprints that differ in at most r bits agree under some mask: no pair is missed.

Equal fingerprints are compared once.  A crowded bucket is divided by a second, differently laid out family of masks,
which keeps the guarantee and leaves so few free bits that no bucket can grow with the corpus.  Inside a bucket only a
spanning forest of the links is written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subpulse.llm.tables import cut_lineage, row_place, table

#: Fingerprints in one bucket beyond which the bucket is divided again.
CROWDED = 8192


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64 bits, each set if more than half of the shingles' XXH64 values set it; 0 for a text without words.

    ASCII letters count in lower case; words end at ASCII white space; a text with fewer words than a shingle is one.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        votes += np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """id and print (the fingerprint as a signed 64-bit number) of every whole text; null counts as empty."""
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    kind = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("print", T.LongType())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle, seed) for text in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])

    return rows.mapInArrow(of, kind)


def covering_masks(radius: int, stride: int = 1) -> list[int]:
    """Signed 64-bit masks of which at least one leaves out any `radius` positions; `stride` lays out another family."""
    count = (1 << radius + 1) - 1
    vectors = [1 + (i * stride + i // count * (stride > 1)) % count for i in range(64)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, count + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what chains of at most `radius` differing bits join in one bucket."""
    rest = prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                frontier.extend(found)
                yield np.full(len(found), at), found


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b) of different fingerprints whose chains connect all that differ in at most `radius` bits."""
    first, second = covering_masks(radius), covering_masks(radius, 7)
    buckets = prints.select("print").distinct().select(
        "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in first])).alias("mask", "key")
    )
    crowded = buckets.groupBy("mask", "key").count().where(F.col("count") > CROWDED).select("mask", "key")
    masks = F.array(*[F.lit(m) for m in first])
    divided = buckets.join(crowded, ["mask", "key"], "left_semi").select(
        "print", "mask", F.posexplode(F.array(*[F.lit(m) for m in second])).alias("again", "more")
    ).select("print", "mask", "again", F.col("print").bitwiseAND(F.element_at(masks, F.col("mask") + 1).bitwiseOR(F.col("more"))).alias("key"))
    small = buckets.join(crowded, ["mask", "key"], "left_anti").select("print", "mask", F.lit(-1).alias("again"), "key")
    keys = ["mask", "again", "key"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in [*keys, "print"]])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            starts = np.flatnonzero(np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(0)]) if rows.shape[1] else np.zeros(1, int)
            yield from _linked(rows[3], starts)
            held = rows[:, starts[-1] :]
        if held is not None:
            yield from _linked(held[3], np.array([0, held.shape[1]]))

    def _linked(values: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links of the buckets between consecutive starts."""
        for i in np.flatnonzero(np.diff(starts) > 1):
            for a, b in _forest(values[starts[i] : starts[i + 1]], radius):
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return small.unionByName(divided).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(joined, "a long, b long").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node that it is connected with) of all nodes in edges (a, b).

    Alternates large-star and small-star steps; each node only looks at its smallest neighbour, found by a grouped
    minimum, so a node with very many neighbours is no burden.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(least.select("a", F.col("root").alias("b")))
        edges = cut_lineage(small.where("a != b").distinct())
    return edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, seed: int = 42, radius: int = 3) -> DataFrame:
    """id column, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked if their fingerprints differ in at most `radius` bits; component_id is the smallest id that
    links lead to.  Texts that are null, empty or without words have fingerprint 0 and are linked like any other.
    Null ids never become a component_id unless all ids of the component are null.  Extra columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, id_column, text_column, shingle, seed))
    roots = connected(links(prints, radius))
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").select("id", "print", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(least, "root").select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, text_column: str = "text", shingle: int = 3, seed: int = 42, radius: int = 3) -> DataFrame:
    """The first document of each group of near copies, all its columns unchanged.

    `docs` must be a table that reads the same way twice, for its rows are known by their position.
    """
    rows = docs.select(F.struct("*").alias("doc"), row_place(docs).alias("place"), docs[text_column].alias("text"))
    found = near_copies(rows, "place", "text", shingle, seed, radius)
    return rows.join(found.where("place = component_id").select("place"), "place", "left_semi").select("doc.*")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every row of the `documents` table."""
    return near_copies(table(spark, folder, "documents"))
