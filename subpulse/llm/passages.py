"""Removing passages of words that a corpus repeats, with a count-min sketch in front of the exact count.

First every scan task sketches its windows.  A window is counted under the least hash among its shorter runs of words,
which equal windows share, so the merged sketch can only overestimate how often a window occurs.  The second pass sends
just the windows estimated repeated to an exact grouping by their 128-bit names.  None that repeats is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.repeats import EVEN, Keys, even_splitters, repeated, unpacked
from subpulse.llm.tables import row_place, table, text_slices

#: Each of the sketch's two rows has 2^CELL_BITS counters.  Merged, a counter is one bit (2 or more): 32 MB in all.
#: When a corpus fills the sketch, more windows reach the exact count; results stay the same.
CELL_BITS, SLICE_BITS = 27, 21
RUN = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray, by: int = 31) -> np.ndarray:
    x = (a ^ (a >> np.uint64(by))) * MIX + b
    return x ^ (x >> np.uint64(29))


def _runs(words: np.ndarray, size: int, by: int = 31) -> np.ndarray:
    """Hashes of all runs of `size` words, built from runs of half the length."""
    if size == 1:
        return words
    half = _runs(words, size // 2, by)
    both = _mixed(half[: len(half) - size // 2], half[size // 2 :], by)
    return both if size % 2 == 0 else _mixed(both[:-1], words[size - 1 :], by + 1)


def _extreme(values: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """Least or largest value of every run of `size` values."""
    width = 1
    while 2 * width <= size:
        values = of(values[:-width], values[width:])
        width *= 2
    return of(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def _windows(texts: list[bytes], size: int) -> tuple[np.ndarray, ...] | None:
    """Word hashes of texts put end to end, text and position of each word, and which words start a window."""
    split = [text.split() for text in texts]
    lengths = np.array([len(words) for words in split])
    total = int(lengths.sum())
    if total < size:
        return None
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, itertools.chain.from_iterable(split)), np.uint64, total)
    text = np.repeat(np.arange(len(texts)), lengths)
    position = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return words, text, position, (position + size <= lengths[text])[: total - size + 1]


def _sketched(rows: DataFrame, size: int) -> np.ndarray:
    """Bits of the merged sketch: whether a counter reached two."""
    run = min(RUN, size)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for _, texts in text_slices(batch):
                if (found := _windows(texts, size)) is None:
                    continue
                runs = _runs(found[0], run)
                least = np.where(found[3], _extreme(runs, size - run + 1, np.minimum), np.uint64(0))
                around = np.r_[np.zeros(size - run, np.uint64), least, np.zeros(size - run, np.uint64)]
                held.append(runs[runs == _extreme(around, size - run + 1, np.maximum)])
                count += len(held[-1])
                if count > 1 << 21:
                    yield _counted(np.concatenate(held))
                    held, count = [], 0
        if held:
            yield _counted(np.concatenate(held))

    def _counted(runs: np.ndarray) -> pa.RecordBatch:
        """Non-zero counters of a partition's sketch, by slice; the lowest bit says that a counter is above one."""
        slices, blobs = [], []
        for i, cells in enumerate(_cells(runs)):
            cells, counts = np.unique(cells, return_counts=True)
            ends = np.searchsorted(cells, np.arange(0, (1 << CELL_BITS) + 1, 1 << SLICE_BITS))
            packed = ((cells & np.uint64((1 << SLICE_BITS) - 1)) << np.uint64(1) | (counts > 1)).astype(np.uint32)
            slices += [i << 16 | j for j in range(len(ends) - 1)]
            blobs += [packed[a:b].tobytes() for a, b in itertools.pairwise(ends)]
        return pa.record_batch([pa.array(slices, pa.int32()), pa.array(blobs, pa.binary())], ["slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_, cells in zip(batch.column("slice").to_pylist(), batch.column("cells")):
                packed = np.frombuffer(cells.as_py(), np.uint32)
                counts = merged.setdefault(slice_, np.zeros(1 << SLICE_BITS, np.uint8))
                at = packed >> 1
                counts[at] = np.minimum(counts[at] + 1 + (packed & 1).astype(np.uint8), 2)
        for slice_, counts in merged.items():
            yield pa.record_batch([pa.array([slice_], pa.int32()), pa.array([np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary())], ["slice", "bits"])

    bits = np.zeros((2, 1 << CELL_BITS - SLICE_BITS, 1 << SLICE_BITS - 3), np.uint8)
    sketches = rows.mapInArrow(sketch, "slice int, cells binary").repartition("slice")
    for row in sketches.mapInArrow(merge, "slice int, bits binary").toLocalIterator():
        bits[row.slice >> 16, row.slice & 0xFFFF] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(2, -1)


def _cells(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - CELL_BITS)
    return _mixed(runs, MIX) >> shift, (runs * MIX) >> shift


def repeated_windows(rows: DataFrame, size: int = 35, ranges: int = 1024) -> DataFrame:
    """place and ids (positions of their first words) of the windows of rows (place, text) that occur at least twice."""
    sketch = rows.sparkSession.sparkContext.broadcast(_sketched(rows, size))
    run = min(RUN, size)

    def keys(batch: pa.RecordBatch) -> Iterator[Keys]:
        for start, texts in text_slices(batch):
            if (found := _windows(texts, size)) is None:
                continue
            words, text, position, whole = found
            least = _extreme(_runs(words, run), size - run + 1, np.minimum)
            for bits, cells in zip(sketch.value, _cells(least)):
                whole = whole & (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            at = np.flatnonzero(whole)
            yield start + text[at], position[at], _runs(words, size)[at] & EVEN, _runs(words * MIX, size, 27)[at]

    return repeated(rows, keys, even_splitters(ranges))


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 35) -> DataFrame:
    """Every document without the words that lie in a window of `size` words which starts at two or more places.

    Returns the id column, n_words, n_removed and text (the words left, joined by single spaces).  All copies of a
    repeated window go, those of one document included.  Words end at ASCII white space.  Null and empty texts have no
    words and stay empty; repeated rows are copies of each other; extra columns are ignored.  `docs` must be a table
    that reads the same way twice, for its rows are known by their position.
    """
    rows = docs.select(docs[id_column].alias("id"), row_place(docs).alias("place"), docs[text_column].alias("text"))
    found = repeated_windows(rows.select("place", "text"), size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch):
                counts, removed, left = [], [], []
                for text, ids in zip(texts, batch.column("ids").slice(start, len(texts))):
                    words = text.split()
                    gone = 0
                    if ids.is_valid:
                        starts = unpacked(ids.as_py())
                        edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
                        kept = np.cumsum(edges)[:-1] == 0
                        gone = len(words) - int(kept.sum())
                        words = list(itertools.compress(words, kept))
                    counts.append(len(words) + gone)
                    removed.append(gone)
                    left.append(b" ".join(words))
                yield pa.record_batch(
                    [batch.column("id").slice(start, len(texts)), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "text"],
                )

    kind = f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, n_removed long, text string"
    return rows.join(found, "place", "left").select("id", "text", "ids").mapInArrow(cut, kind).withColumnRenamed("id", id_column)


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of the `documents` table loses, and the digest of the words it keeps."""
    left = without_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
