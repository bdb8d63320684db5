"""Finding stretches of documents that contain given word patterns, by a prefix-filtered set join.

A stretch can only contain enough of a pattern's words if it holds one of the pattern's rarest words.  So only these,
the pattern's prefix, are joined with the words of the documents.  Where a pattern must stand word by word, the word's
position in it says where the stretch starts.  Otherwise words may be missing or moved, so all stretches around the word
are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of patterns that are sent to all tasks at once; more are taken in blocks of this size.
BLOCK_PATTERNS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def latin_words(text: Column) -> Column:
    """Words of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case; none for null."""
    parts = F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def word_total(text: Column) -> Column:
    """Number of latin_words; case does not matter for it."""
    parts = F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.coalesce(F.size(F.array_remove(parts, "")), F.lit(0)).cast("long")


def with_prefixes(patterns: DataFrame, rows: DataFrame) -> DataFrame:
    """patterns (words, need, ...) with a row for each prefix word: `token` and `offset`, its place in the pattern.

    Words are ordered by how often they occur in all of rows (words), the rarest first.  Of n distinct words of which
    `need` must be found, the n - need + 1 rarest cannot all be missing.
    """
    vocabulary = patterns.select(F.explode("words").alias("token")).distinct()
    counted = rows.select(F.explode_outer("words").alias("token")).join(_small(vocabulary), "token").groupBy("token").count()
    tokens = patterns.select("words").distinct().select("words", F.posexplode("words").alias("offset", "token")).groupBy("words", "token").agg(F.min("offset").alias("offset"))
    ranked = tokens.join(counted, "token", "left").groupBy("words").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset"))).alias("ranked")
    )
    prefix = F.slice("ranked", 1, F.greatest(F.lit(1), F.size("ranked") - F.col("need") + 1))
    return patterns.join(ranked, "words").withColumn("prefix", F.explode(prefix)).select(
        *patterns.columns, F.col("prefix.token").alias("token"), F.col("prefix.offset").alias("offset")
    )


def _small(block: DataFrame) -> DataFrame:
    """Marks a table for broadcasting whose size blocks() has bounded."""
    return F.broadcast(block)


def blocks(patterns: DataFrame) -> Iterator[DataFrame]:
    """patterns in blocks of about BLOCK_PATTERNS rows, each small enough to be sent to all tasks."""
    count = math.ceil(patterns.count() / BLOCK_PATTERNS)
    for i in range(count):
        yield patterns if count == 1 else patterns.where(F.pmod(F.xxhash64("words"), F.lit(count)) == i)


def contained(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """Stretches of rows (place, words) that contain a pattern of patterns (words, need, exact, ...).

    If `exact`, a stretch must equal the pattern; else at least `need` of the pattern's distinct words must be in it, in
    any order, and it is as long as the pattern, or the whole text if that is shorter.  Returns place, start, length,
    share (of the distinct words) and the other columns of patterns.  A stretch that several prefix words lead to is
    returned once for each.
    """
    # An outer explode, as the filter that Spark derives from an inner one would split every text a second time.
    others = [c for c in patterns.columns if c not in ("words", "need", "exact")]
    size, at = F.size("pattern_words"), F.col("at")
    start = at - F.col("offset")
    fits = (start >= 0) & (start + size <= F.size("words"))
    equal = F.when(fits, F.slice("words", start + 1, size) == F.col("pattern_words")).otherwise(False)

    def overlap(begin: Column, length: Column) -> Column:
        return F.size(F.array_intersect("pattern_words", F.slice("words", begin + 1, length)))

    # All words that a stretch around this one can reach are counted first, as that rules out nearly all places.  Only
    # expressions that Spark compiles are used here, for others would get a copy of the whole text with each word.
    first = F.greatest(at - size + 1, F.lit(0))
    last = F.greatest(F.least(at, F.size("words") - size), F.lit(0))
    near = overlap(first, at + size - first) >= F.col("need")
    held = overlap(F.col("start"), size)
    found = None
    for block in blocks(patterns):
        prefixed = with_prefixes(block, rows).withColumnRenamed("words", "pattern_words")
        hits = (
            rows.select("place", "words", F.posexplode_outer("words").alias("at", "token")).join(_small(prefixed), "token")
            .where(F.when(F.col("exact"), equal).otherwise(near))
            .withColumn("start", F.explode_outer(F.when(F.col("exact"), F.array(start)).otherwise(F.sequence(first, last))))
            .where(F.col("exact") | (held >= F.col("need")))
            .select(
                "place",
                F.col("start").cast("long").alias("start"),
                F.least(size, F.size("words")).alias("length"),
                F.when(F.col("exact"), 1.0).otherwise(held / F.size(F.array_distinct("pattern_words"))).alias("share"),
                *others,
            )
        )
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = patterns.limit(0).select(F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("start"), F.lit(0).alias("length"), F.lit(0.0).alias("share"), *others)
    return found
