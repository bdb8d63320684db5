"""Removing long strings that a corpus repeats, by bringing equal suffixes together.

Suffixes are named by two tokens: the hashes of the first and the second half of their leading bytes.  Sampled
splitters divide the suffixes into ranges by these tokens, each range sorts its suffixes by multikey quicksort, and
equal strings end up as neighbours.  A splitter is a whole name, so equal suffixes never lie on both sides of a boundary.
Ranges are thus ordered by hashes and not by the text itself: to find repeats that is enough, and sending the hashes
takes a small part of what sending the leading bytes of every suffix would.

Naming every suffix of a corpus would take many times its size.  So a text is first cut into stretches of neighbouring
suffixes, at places that its own bytes determine, and only two strings are named for each stretch: the core, which all
its suffixes share, and the span, which contains them all.  If the core occurs only once, so do all of the suffixes; if
the span repeats, so do they all.  Only where a core meets different spans, at the ends of repeated strings, each suffix
of the stretch is named.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.repeats import EVEN, Keys, repeated, unpacked
from subpulse.llm.tables import row_place, table

#: Bytes that a token of the text spans, and suffixes among which a stretch picks its anchor.
TOKEN, REACH = 8, 128
#: Suffixes that one NumPy step handles; longer texts are taken in pieces.
PIECE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF95
CORE, SPAN = 0, 1


def _powers(base: int) -> np.ndarray:
    """Powers of an odd number modulo 2^64."""
    powers = np.ones(1, np.uint64)
    step = base
    while len(powers) < 2 * PIECE:
        powers = np.r_[powers, powers * np.uint64(step)]
        step = step * step % (1 << 64)
    return powers


class Powers:
    """Powers of the hash's base and of its inverse, worked out once in each worker."""

    up = down = None

    @classmethod
    def get(cls) -> tuple[np.ndarray, np.ndarray]:
        if cls.up is None:
            cls.up, cls.down = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))
        return cls.up, cls.down


class Piece:
    """The suffixes of several texts put end to end, with hashes of any string in them."""

    def __init__(self, data: bytes) -> None:
        text = np.frombuffer(data, np.uint8).astype(np.uint64)
        for width in (1, 2, 4):
            text = text[:-width] | text[width:] << np.uint64(8 * width)
        text = (text ^ text >> np.uint64(32)) * MIX
        self.tokens = text ^ text >> np.uint64(29)
        self.up, self.down = Powers.get()
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.tokens * self.up[: len(text)], out=self.sums[1:])

    def names(self, start: np.ndarray, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Two tokens for each of the strings that start there: hashes of their halves."""
        middle, end = start + length // 2, start + length - TOKEN + 1
        return (self.sums[middle] - self.sums[start]) * self.down[start] & EVEN, (self.sums[end] - self.sums[middle]) * self.down[middle]

    def anchors(self) -> np.ndarray:
        """For each suffix the place of the least token among its first REACH, the leftmost if tied."""
        least = self.tokens & ~np.uint64(0xFFFFFFFF) | np.arange(len(self.tokens), dtype=np.uint64)
        width = 1
        while width < REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts and parts of long texts: the bytes, and for each part its row, its first suffix and its place in the bytes.

    A part holds all suffixes of at least `size` bytes that start in its stretch of PIECE bytes.
    """
    held, parts, length = [], [], 0
    for row, value in enumerate(batch.column("text").cast(pa.binary())):
        view = memoryview(value.as_buffer()) if value.is_valid and len(value.as_buffer()) >= size else b""
        for start in range(0, len(view) - size + 1, PIECE):
            part = view[start : start + PIECE + size - 1]
            if held and length + len(part) > PIECE + size:
                yield b"".join(held), *np.array(parts).T
                held, parts, length = [], [], 0
            parts.append((row, start, length))
            held.append(part)
            length += len(part)
    if held:
        yield b"".join(held), *np.array(parts).T


def _stretches(data: bytes, at: np.ndarray, size: int) -> tuple[Piece, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of suffixes: its part, first suffix, number of further suffixes and anchor."""
    piece = Piece(data)
    suffixes = np.concatenate([np.arange(a, b - size + 1) for a, b in zip(at, np.r_[at[1:], len(data)])])
    part = np.searchsorted(at, suffixes, "right") - 1
    anchor = piece.anchors()[suffixes]
    starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])])
    return piece, part[starts], suffixes[starts], np.diff(np.r_[starts, len(suffixes)]) - 1, anchor[starts]


def _outlined(size: int):
    """Names of the core, with the span as its variant, and of the span of every stretch.

    An id holds the first suffix, the number of further ones and the kind.
    """

    def keys(batch: pa.RecordBatch) -> Iterator[Keys]:
        for data, rows, firsts, at in _pieces(batch, size):
            piece, part, start, more, anchor = _stretches(data, at, size)
            id_ = (firsts[part] + start - at[part]) << 8 | more << 1
            core, rest = piece.names(anchor, size - REACH + 1)
            first, second = piece.names(start, size + more)
            second += (more.astype(np.uint64) + np.uint64(1)) * MIX
            yield (
                np.repeat(rows[part], 2),
                np.stack([id_ | CORE, id_ | SPAN], 1).ravel(),
                np.stack([core + rest * MIX | np.uint64(1), first], 1).ravel(),
                np.stack([first * MIX ^ second, second], 1).ravel(),
            )

    return keys


def _each(size: int):
    """Names of the single suffixes in stretches whose core occurs in different spans."""

    def keys(batch: pa.RecordBatch) -> Iterator[Keys]:
        outlines = batch.column("ids")
        for data, rows, firsts, at in _pieces(batch, size):
            piece = None
            for i, row in enumerate(rows):
                start, more = _stretches_of(unpacked(outlines[int(row)].as_py()), CORE)
                inside = (start >= firsts[i]) & (start < firsts[i] + PIECE)
                start, more = start[inside], more[inside]
                if len(start):
                    piece = piece or Piece(data)
                    suffix = np.repeat(start - np.cumsum(more + 1) + more + 1, more + 1) + np.arange((more + 1).sum())
                    yield np.full(len(suffix), row), suffix, *piece.names(suffix - firsts[i] + at[i], size)

    return keys


def _stretches_of(ids: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """First suffix and number of further suffixes of the stretches of that kind."""
    ids = ids[(ids & 1) == kind] >> 1
    return ids >> 7, ids & 127


def sampled_splitters(rows: DataFrame, size: int, ranges: int, texts: int = 2000) -> np.ndarray:
    """Names that divide those of a sample of about `texts` texts into equal ranges."""
    share = min(1.0, texts / max(1, rows.count()))
    outlined = _outlined(size)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, first, second in outlined(batch):
                yield pa.record_batch([pa.array(first[SPAN::16].view(np.int64)), pa.array(second[SPAN::16].view(np.int64))], ["first", "second"])

    sample = rows.sample(share, seed=5).mapInArrow(names, "first long, second long").limit(1 << 18).toPandas()
    first, second = sample["first"].to_numpy(np.int64).view(np.uint64), sample["second"].to_numpy(np.int64).view(np.uint64)
    order = np.lexsort((second, first))[np.linspace(0, len(first), ranges + 1)[1:-1].astype(int)] if len(first) else np.zeros(0, int)
    return np.stack([first[order], second[order]])


def without_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 400, ranges: int = 1024) -> DataFrame:
    """Every document without the bytes that lie in a string of `size` bytes which starts at two or more places.

    Returns the id column, n_bytes, n_removed, n_spans (runs of bytes removed) and kept (the bytes left; a cut may fall
    inside a character).  All copies of a repeated string go, those of one document and those that overlap included; no
    string crosses documents.  Null counts as empty, and texts shorter than `size` stay whole.  Repeated rows are copies
    of each other; extra columns are ignored.  `size` must exceed REACH + 2 * TOKEN.  `docs` must be a table that reads
    the same way twice, for its rows are known by their position.
    """
    if size <= REACH + 2 * TOKEN:
        raise ValueError(f"size must exceed {REACH + 2 * TOKEN}")
    rows = docs.select(row_place(docs).alias("place"), docs[id_column].alias("id"), docs[text_column].alias("text"))
    splitters = sampled_splitters(rows.select("text"), size, ranges)
    # Rows keep their places only while the table is read with the same settings.  So nothing that holds places is computed
    # before the rest: the result may run later, when the settings are others.
    outlines = repeated(rows.select("place", "text"), _outlined(size), splitters)
    # Both uses of this join keep all of its columns, so Spark sends the texts once.
    outlined = rows.join(outlines, "place", "left")
    single = repeated(outlined, _each(size), splitters)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, outline, ids in zip(batch.column("text").cast(pa.binary()), batch.column("ids"), batch.column("single")):
                text = text.as_py() or b""
                if not outline.is_valid:
                    found.append((len(text), 0, 0, text))
                    continue
                start, more = _stretches_of(unpacked(outline.as_py()), SPAN)
                suffixes = unpacked(ids.as_py())
                starts, ends = np.r_[start, suffixes], np.r_[start + more, suffixes] + size
                order = np.argsort(starts)
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]]) if len(starts) else np.zeros(0, int)
                starts, ends = starts[new], ends[np.r_[new[1:] - 1, len(ends) - 1]] if len(new) else ends
                left = b"".join(text[a:b] for a, b in zip(np.r_[0, ends], np.r_[starts, len(text)]))
                found.append((len(text), len(text) - len(left), len(starts), left))
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.record_batch([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = f"id {docs.schema[id_column].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    marked = outlined.join(single.withColumnRenamed("ids", "single"), "place", "left")
    return marked.mapInArrow(cut, kind).withColumnRenamed("id", id_column)


def string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of the `documents` table loses, and the digest of the bytes it keeps."""
    left = without_repeated_strings(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
