"""Exact duplicate removal with a Grace hash join's partitioning.

Each scan task first folds its own copies, so a text that fills a third of the corpus crosses the network once per
task.  The folded rows are shuffled by a content hash.  A task whose rows outgrow memory splits them into spill files
by further hash bits, again and again, until a file fits an open-addressing table.  The table compares complete texts;
equal hashes alone never merge two rows.
"""

from __future__ import annotations

import hashlib
import itertools
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subpulse.llm.tables import row_place, table

#: Text bytes that one table may hold before it is emptied (while folding) or split into files (while grouping).
TABLE_BYTES = 96 << 20
FAN_OUT_BITS = 4

Group = list  # [hash, text, rows, id of the row that stays, position of that row]


class ContentTable:
    """Open addressing with linear probing; a slot holds the number of a group of equal texts."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.groups: list[Group] = []
        self.size = 0

    def add(self, group: Group) -> None:
        slot = self._slot(group[0], group[1])
        if self.slots[slot] < 0:
            self.slots[slot] = len(self.groups)
            self.groups.append(group)
            self.size += len(group[1]) + 200
            if 2 * len(self.groups) > len(self.slots):
                self._grow()
            return
        held = self.groups[self.slots[slot]]
        held[2] += group[2]
        if _rank(group) > _rank(held):
            held[3:] = group[3:]

    def _slot(self, key: int, text: bytes) -> int:
        mask = len(self.slots) - 1
        slot = key & mask
        while (at := self.slots[slot]) >= 0 and not (self.groups[at][0] == key and self.groups[at][1] == text):
            slot = (slot + 1) & mask
        return slot

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        for number, group in enumerate(self.groups):
            self.slots[self._slot(group[0], group[1])] = number


def _rank(group: Group) -> tuple:
    return group[3] is not None, group[3], group[4]


def grouped(rows: Iterable[Group], limit: int = TABLE_BYTES, level: int = 0) -> Iterator[Group]:
    """Merge rows with equal texts, holding at most about `limit` bytes of text in memory."""
    rows, table = iter(rows), ContentTable()
    for row in rows:
        table.add(row)
        if table.size > limit and FAN_OUT_BITS * (level + 1) <= 64:
            break
    else:
        yield from table.groups
        return
    with tempfile.TemporaryDirectory() as folder:
        names = [f"{folder}/{i}" for i in range(1 << FAN_OUT_BITS)]
        files = [open(name, "wb") for name in names]
        for row in itertools.chain(table.groups, rows):
            part = row[0] >> (64 - FAN_OUT_BITS * (level + 1)) & (len(files) - 1)
            pickle.dump(row, files[part], pickle.HIGHEST_PROTOCOL)
        del table
        for file in files:
            file.close()
        for name in names:
            yield from grouped(_spilled(name), limit, level + 1)


def _spilled(name: str) -> Iterator[Group]:
    with open(name, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of about 8 MB."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + (len(row[1]) if isinstance(row[1], bytes) else 0)
        if size > 8 << 20:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def surviving_rows(rows: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row for each distinct text of rows (id, place, text).

    Returns text_sha256, group_size, keep_id (the largest id) and keep_place (of equal ids, the largest place).
    """
    kind = rows.schema["id"].dataType
    folded_type = T.StructType().add("key", "long").add("text", "binary").add("n", "long").add("id", kind).add("place", "long")
    found_type = T.StructType().add("text_sha256", "string").add("group_size", "long").add("keep_id", kind).add("keep_place", "long")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def folded() -> Iterator[tuple]:
            table = ContentTable()
            for batch in batches:
                texts = batch.column("text").cast(pa.binary())
                for text, id_, place in zip(texts, batch.column("id").to_pylist(), batch.column("place").to_pylist()):
                    text = text.as_py()
                    table.add([xxhash.xxh3_64_intdigest(text), text, 1, id_, place])
                    if table.size > table_bytes:
                        yield from ((g[0] - (1 << 63), *g[1:]) for g in table.groups)
                        table = ContentTable()
            yield from ((g[0] - (1 << 63), *g[1:]) for g in table.groups)

        yield from _batches(folded(), folded_schema)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def received() -> Iterator[Group]:
            for batch in batches:
                for key, text, n, id_, place in zip(*(batch.column(i) for i in range(5))):
                    yield [key.as_py() + (1 << 63), text.as_py(), n.as_py(), id_.as_py(), place.as_py()]

        found = ((hashlib.sha256(g[1]).hexdigest(), *g[2:]) for g in grouped(received(), table_bytes))
        yield from _batches(found, found_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    folded_schema, found_schema = to_arrow_schema(folded_type), to_arrow_schema(found_type)
    return rows.mapInArrow(fold, folded_type).repartition("key").mapInArrow(group, found_type)


def _placed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """id, place and text of each row; the place tells rows with equal ids apart."""
    return docs.select(
        docs[id_column].alias("id"),
        row_place(docs).alias("place"),
        F.coalesce(docs[text_column], F.lit("")).alias("text"),
    )


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For each document its group of equal texts.

    Returns the id column, keep_id, group_size, kept and text_sha256.  The row with the largest id stays; a null id
    ranks lowest, and of repeated ids exactly one row stays.  A null text counts as empty, so null and empty texts are
    copies of each other.  Extra columns are ignored.  `docs` must be a table that reads the same way twice.
    """
    rows = _placed(docs, id_column, text_column)
    digests = rows.select("id", "place", F.sha2("text", 256).alias("text_sha256"))
    return digests.join(surviving_rows(rows, table_bytes), "text_sha256").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("place") == F.col("keep_place")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies, all their columns unchanged; which row stays is as in copy_groups."""
    kept = surviving_rows(_placed(docs, id_column, text_column)).select("keep_place")
    rows = docs.select(F.struct("*").alias("doc"), row_place(docs).alias("place"))
    return rows.join(kept, F.col("place") == F.col("keep_place"), "left_semi").select("doc.*")


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every row of the `documents` table."""
    return copy_groups(table(spark, folder, "documents"))
