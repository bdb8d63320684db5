"""How far the vocabularies of a corpus's sources diverge, by exact term counts.

Terms are counted per language and source.  Each language keeps the terms that enough of its documents hold.  A
group's share of a term depends on the term's count alone, so a pair of groups needs no loop over terms: for every
group and count, a bitset marks the terms with that count.  The AND of two bitsets, by its number of set bits, says how
many terms have one count here and another there, and one product covers them all.  Terms that a group lacks are the
complement of its bitsets.

Bitsets hold 64 terms, similarly frequent ones side by side, so that few counts occur in each.  A task works on the
bitsets of the same terms, adds up each pair, and sends on one sum for each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.llm.tables import stored, table, text_slices

#: Shares are whole numbers out of this many.
SCALE = 1_000_000_000
#: Terms numbered together; bounds the groups in which terms are sorted.
NUMBERED = 1 << 12
#: Counted terms, or sums of pairs, that a task holds before it sends them on.
HELD = 1 << 19

#: Bytes that belong to terms stay, with A-Z in lower case; all others become spaces.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def term_counts(
    docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text", least: int = 10
) -> DataFrame:
    """lang, source, term, n (occurrences) and lang_n (those in the whole language), with a null term for every group.

    Terms are runs of ASCII letters and all characters beyond ASCII.  Those that fewer than `least` documents of the
    language hold are left out.
    """
    rows = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    kind = "lang string, source string, term string, n long, documents long"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            for start, texts in text_slices(batch):
                for key, text in zip(keys[start:], texts):
                    n, documents = groups.setdefault(key, (Counter(), Counter()))
                    terms = text.translate(TERM_BYTES).split()
                    n.update(terms)
                    documents.update(set(terms))
                if sum(len(n) for n, _ in groups.values()) > HELD:
                    yield from sent(groups)
                    groups.clear()
        yield from sent(groups)

    def sent(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in groups.items():
            terms = [None, *n]
            columns = [[lang] * len(terms), [source] * len(terms), pa.array(terms, pa.binary()).cast(pa.string()), [0, *n.values()], [0, *map(documents.get, n)]]
            yield pa.record_batch([pa.array(c) for c in columns], ["lang", "source", "term", "n", "documents"])

    # Tasks have added up their own counts, so all sources of a term can meet at once.
    counts = rows.mapInArrow(counted, kind).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    in_lang = Window.partitionBy("lang", "term")
    held = counts.select("lang", "source", "term", "n", F.sum("n").over(in_lang).alias("lang_n"), F.sum("documents").over(in_lang).alias("held"))
    return held.where(F.col("term").isNull() | (F.col("held") >= least)).drop("held")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of its group as a whole number, 1 at least; exact at any size."""
    wide = "decimal(38,0)"
    return 1 + F.call_function("div", SCALE * (n.cast(wide) + 2), (total + 2 * terms).cast(wide))


def distance(p: Column, q: Column) -> Column:
    """How far two shares lie apart: their squared difference by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_sums(levels: DataFrame) -> DataFrame:
    """lang, source, item and value for levels (lang, block, source, n, p, terms).

    terms is the bitset of the terms of a block whose share is p in that source.  Each source has a row with n = 0 in
    every block, whose terms are all of the block.  value sums the distance over all terms, once for each pair with source < item.
    """
    keys = ["lang", "block"]
    kind = "lang string, source string, item string, value long"

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for (lang, _), rows in runs(batches, keys):
            names = rows.column("source").to_pylist()
            p, terms = rows.column("p").to_numpy(), rows.column("terms").to_numpy().view(np.uint64).copy()
            starts = [i for i, name in enumerate(names) if not i or name != names[i - 1]]
            # The first row of a source, n = 0, keeps the terms that none of its other rows has.
            terms[starts] ^= np.bitwise_xor.reduceat(terms, starts) ^ terms[starts]
            for i, (start, end) in enumerate(zip(starts, starts[1:])):
                here, there = p[start:end, None], p[None, end:]
                joint = np.bitwise_count(terms[start:end, None] & terms[None, end:]).astype(np.int64)
                values = np.add.reduceat((joint * ((here - there) ** 2 // (here + there))).sum(0), np.array(starts[i + 1 :]) - end)
                for j, value in zip(starts[i + 1 :], values.tolist()):
                    sums[lang, names[start], names[j]] += value
            if len(sums) > HELD:
                yield sent(sums)
                sums.clear()
        if sums:
            yield sent(sums)

    def sent(sums: Counter) -> pa.RecordBatch:
        return pa.record_batch([*[pa.array(c) for c in zip(*sums)], pa.array(list(sums.values()), pa.int64())], ["lang", "source", "item", "value"])

    placed = levels.repartition(*keys).sortWithinPartitions(*keys, "source", "n")
    return placed.mapInArrow(summed, kind).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """(key, rows) of consecutive rows with equal keys, also across batches."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        columns = [rows.column(k).to_pylist() for k in keys]
        values = list(zip(*columns))
        starts = [i for i, v in enumerate(values) if not i or v != values[i - 1]]
        for start, end in zip(starts, starts[1:]):
            yield values[start], rows.slice(start, end - start).combine_chunks()
        held = rows.slice(starts[-1]) if starts else None
    if held is not None and len(held):
        yield tuple(held.column(k)[0].as_py() for k in keys), held.combine_chunks()


def divergence(
    docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text", least: int = 10, top: int = 10
) -> DataFrame:
    """How every source differs from the other sources of its language, and by which terms it stands out.

    Returns lang, source, part, item, value and rank.  Part `pair`: item is another source and value the distance summed
    over all terms that at least `least` documents of the language hold.  Part `term`: item is one of the `top` terms
    that are more common in the source than in the whole language.  Ranks start at the greatest value; equal values
    are ranked by item.

    Null texts, languages and sources count as ''.  Sources without terms take part, and in a language without kept
    terms all pairs have value 0.  Repeated rows count each time.  Extra columns are ignored.
    """
    counts = stored(term_counts(docs, lang_column, source_column, text_column, least))
    known = counts.where("term IS NOT NULL")
    vocabulary = known.select("lang", "term", "lang_n").distinct()
    langs = stored(vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")))
    # Each term gets a block and a bit in it, near terms that are about as frequent.
    near = Window.partitionBy("lang", "bucket").orderBy(F.desc("lang_n"), "term")
    numbered = (
        vocabulary.join(langs, "lang")
        .withColumn("bucket", F.expr(f"pmod(xxhash64(term), terms div {NUMBERED} + 1)"))
        .withColumn("place", F.row_number().over(near) - 1)
        .select("lang", "term", F.struct("bucket", F.expr("place div 64").alias("word")).alias("block"), F.expr("shiftleft(1L, place % 64)").alias("bit"))
    )
    kept = stored(known.join(numbered, ["lang", "term"]))
    groups = stored(
        counts.where("term IS NULL").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")])
    )

    level = ["lang", "block", "source", "n", "terms"]
    present = kept.groupBy("lang", "block", "source", "n").agg(F.bit_or("bit").alias("terms"))
    blocks = kept.groupBy("lang", "block").agg(F.bit_or("bit").alias("terms"))
    absent = groups.select("lang", "source").join(blocks, "lang").withColumn("n", F.lit(0).cast("long"))
    sizes = groups.select("lang", "source", "total", F.col("terms").alias("all_terms"))
    levels = present.select(*level).unionByName(absent.select(*level)).join(sizes, ["lang", "source"])
    sums = pair_sums(levels.select(*level, share(F.col("n"), F.col("total"), F.col("all_terms")).alias("p")))
    # Languages without kept terms have no blocks; their pairs are 0.
    bare = groups.where("terms = 0").select("lang", "source")
    zero = bare.join(bare.withColumnRenamed("source", "item"), "lang").where("source < item").withColumn("value", F.lit(0).cast("long"))
    once = sums.unionByName(zero)
    pairs = once.unionByName(once.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        .unionByName(
            terms.withColumn("value", distance(F.col("p"), F.col("q")))
            .select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= top)
        )
    )


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of the `documents` table, language by language."""
    return divergence(table(spark, folder, "documents"))
