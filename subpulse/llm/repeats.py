"""Finding the keys that occur at more than one place of a corpus.

Documents are read in chunks.  A chunk sends each of its keys once, however often it holds it, to the range of keys
that the key falls in.  The range sorts what it gets, compares neighbours and answers the chunks whose keys others hold
too.  A passage that fills a third of the corpus thus costs one key for each chunk and no range grows with it.

The first half of a key is even for such plain keys.  If it is odd, the second half tells variants apart: the key
counts once two variants of it meet, and then at least one place of every variant in a chunk learns of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys of one chunk; bounds a worker's memory.
CHUNK_KEYS = 1 << 20
#: A place of a key is a 64-bit number of the row within its chunk and, in the lowest bits, the id.
ID_BITS = 40
#: Stands for the number of a key in its chunk where the chunk already knows that the key repeats.
KNOWN = np.uint32(0xFFFFFFFF)

EVEN = np.uint64(0xFFFFFFFFFFFFFFFE)

Keys = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # row in the batch, id, first and second half of the key


def even_splitters(ranges: int) -> np.ndarray:
    """Limits of equally wide ranges, for keys whose first halves are spread evenly."""
    first = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
    return np.stack([first, np.zeros_like(first)])


def multikey_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Order of two-token keys: a quicksort by the first token, then one by the second of the keys that it left tied."""
    order = np.argsort(first)
    ranked = first[order]
    same = ranked[1:] == ranked[:-1]
    tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
    if len(tied):
        group = np.cumsum(np.r_[True, ~same])[tied]
        order[tied] = order[tied][np.lexsort((second[order[tied]], group))]
    return order


def _cuts(first: np.ndarray, second: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Where each range ends in sorted keys; a splitter itself belongs to the range above it."""
    low, high = (np.searchsorted(first, splitters[0], side) for side in ("left", "right"))
    for i in np.flatnonzero(low < high):
        low[i] += np.searchsorted(second[low[i] : high[i]], splitters[1][i])
    return np.r_[0, low, len(first)]


def _changes(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def _by_value(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of equal value in sorted batches."""
    value, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row[column] != value:
                yield value, held
                held = []
            value = row[column]
            held.append(row)
    if held:
        yield value, held


def _packed(first: np.ndarray, second: np.ndarray, number: np.ndarray) -> bytes:
    return first.tobytes() + second.tobytes() + number.tobytes()


def _opened(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = len(blob) // 20
    return np.frombuffer(blob, np.uint64, size), np.frombuffer(blob, np.uint64, size, 8 * size), np.frombuffer(blob, np.uint32, size, 16 * size)


def repeated(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[Keys]], splitters: np.ndarray) -> DataFrame:
    """place and ids (see unpacked) of the keys that occur at least twice in rows.

    rows has a unique column `place`; keys() names what a batch holds, row by row, with ids below 2^40.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        places: list[int] = []
        size = 0
        for batch in batches:
            column = batch.column("place").to_numpy()
            for row, id_, first, second in keys(batch):
                if not len(row):
                    continue
                if size + len(row) > CHUNK_KEYS and places and column[row[0]] != places[-1]:
                    yield from _chunk(held, places)
                    held, places, size = [], [], 0
                new = np.r_[not places or column[row[0]] != places[-1], row[1:] != row[:-1]]
                held.append((first, second, (np.cumsum(new) + len(places) - 1) << ID_BITS | id_))
                places.extend(column[row[new]].tolist())
                size += len(row)
        if held:
            yield from _chunk(held, places)

    def _chunk(held: list[tuple[np.ndarray, ...]], places: list[int]) -> Iterator[pa.RecordBatch]:
        first, second, at = (np.concatenate(x) for x in zip(*held))
        number = multikey_order(first, second)
        first, second, number = first[number], second[number], number.astype(np.uint32)
        starts = np.flatnonzero(_changes(first) | _changes(second))
        sizes = np.diff(np.r_[starts, len(first)])
        first, second = first[starts], second[starts]
        variant, new = (first & np.uint64(1)).astype(bool), _changes(first)
        last = np.r_[new[1:], True]
        several = variant & ~(new & last)
        often = ~variant & (sizes > 1)
        known = np.r_[number[np.repeat(often, sizes)], number[starts][several]]
        # Two variants of a key are enough to show others that there are several.
        kept = ~several | new | last
        first, second, number = first[kept], second[kept], np.where(often | several, KNOWN, number[starts])[kept]
        cuts = _cuts(first, second, splitters)
        full = np.flatnonzero(np.diff(cuts))
        blobs = [_packed(first[a:b], second[a:b], number[a:b]) for a, b in zip(cuts[full], cuts[full + 1])]
        # Nothing to compare in what the chunk only needs to have back; any range passes it on.
        own = -1 - (places[0] + (places[0] >> 33)) % 1024
        yield pa.record_batch(
            [
                pa.array([*full, own, own], pa.int32()),
                pa.array([places[0]] * (len(full) + 2), pa.int64()),
                pa.array([*blobs, known.tobytes(), np.diff(at, prepend=0).tobytes()], pa.binary()),
                pa.array([None] * (len(full) + 1) + [np.array(places, np.int64).tobytes()], pa.binary()),
            ],
            ["part", "chunk", "found", "places"],
        )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by_value(batches, "part"):
            if part < 0:
                yield pa.record_batch([pa.array([r[c] for r in rows], t) for c, t in (("chunk", pa.int64()), ("found", pa.binary()), ("places", pa.binary()))], ["chunk", "found", "places"])
                continue
            blobs = [_opened(r["found"]) for r in rows]
            first, second, number = (np.concatenate(x) for x in zip(*blobs))
            sender = np.repeat(np.arange(len(rows)), [len(b[0]) for b in blobs])
            order = multikey_order(first, second)
            first, second = first[order], second[order]
            variant = (first & np.uint64(1)).astype(bool)
            starts = np.flatnonzero(_changes(first) | ~variant & _changes(second))
            ends = np.r_[starts[1:], len(order)]
            sizes = ends - starts
            often = np.where(variant[starts], second[starts] != second[ends - 1], (sizes > 1) | (number[order][starts] == KNOWN))
            again = np.sort(order[np.repeat(often, sizes)])
            again = again[number[again] != KNOWN]
            limits = np.searchsorted(sender[again], np.arange(len(rows) + 1))
            full = np.flatnonzero(np.diff(limits))
            found = [number[again[limits[i] : limits[i + 1]]].tobytes() for i in full]
            yield pa.record_batch(
                [pa.array([rows[i]["chunk"] for i in full], pa.int64()), pa.array(found, pa.binary()), pa.nulls(len(full), pa.binary())],
                ["chunk", "found", "places"],
            )

    def returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_value(batches, "chunk"):
            own = next(r for r in rows if r["places"] is not None)
            number = np.concatenate([np.frombuffer(r["found"], np.uint32) for r in rows if r["places"] is None])
            if not len(number):
                continue
            at = np.sort(unpacked(own["found"])[number])
            row = at >> ID_BITS
            starts = np.flatnonzero(_changes(row))
            ids = np.split(at & ((1 << ID_BITS) - 1), starts[1:])
            places = np.frombuffer(own["places"], np.int64)[row[starts]]
            yield pa.record_batch([pa.array(places), pa.array([np.diff(x, prepend=0).tobytes() for x in ids], pa.binary())], ["place", "ids"])

    return (
        rows.mapInArrow(sent, "part int, chunk long, found binary, places binary").repartition("part").sortWithinPartitions("part")
        .mapInArrow(compared, "chunk long, found binary, places binary").repartition("chunk").sortWithinPartitions("chunk")
        .mapInArrow(returned, "place long, ids binary")
    )


def unpacked(ids: bytes | None) -> np.ndarray:
    """The sorted ids of a row of repeated(); none for null."""
    return np.cumsum(np.frombuffer(ids or b"", np.int64))
