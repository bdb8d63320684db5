"""Web archives: writing pages as WARC records, reading them back, and merging their capture indexes.

Each archive yields a run of captures sorted by URL key and time.  The runs are cut into ranges of keys, and each range
merges its cuts with a loser tree, so that the whole index is in order.  Cuts wait in files, so memory holds one capture
of each.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import pickle
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.tables import row_place, shared_folder, table

#: Payloads below this size are stored in full however often they occur.
LEAST_REVISIT_BYTES = 1000
#: Runs that are merged at once, each from an open file.
FAN_IN = 64
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "url_key string, captured_at string, record_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, archive string, position long"


def write_archives(
    pages: DataFrame, folder: str, id_column: str, url: Column, payload: Column, captured_at: Column, most_records: int = 10_000
) -> None:
    """Write a WARC record for each row of pages to gzip files in a new folder.

    No file holds more than `most_records` records, as each is later read as a whole; Spark reads files of up to 2 GB.

    Of rows with equal payloads of LEAST_REVISIT_BYTES or more, the one with the largest id is a response and the others
    refer to it; of equal ids, one is.  A null payload is empty, a null URL is left out.  Record ids are
    `urn:capture:ID:PLACE`, with an empty ID for null.
    """
    rows = pages.select(
        pages[id_column].alias("id"), row_place(pages).alias("place"), url.alias("url"),
        F.coalesce(payload, F.lit("")).alias("payload"), captured_at.alias("at"),
    ).withColumns({"bytes": F.octet_length("payload"), "digest": F.sha1("payload")})
    record = F.concat(F.lit("<urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("place"), F.lit(">"))
    large = rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).select("digest", "bytes", "id", "place", record.alias("record"))
    kept = large.groupBy("digest", "bytes").agg(F.max(F.struct("id", "place", "record")).alias("kept"))
    revisits = large.join(kept, ["digest", "bytes"]).where("place != kept.place").select("place", F.col("kept.record").alias("refers_to"))

    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    length = F.octet_length(block) + F.when(revisit, 0).otherwise(F.col("bytes"))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record,
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), address), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.coalesce(F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), F.col("refers_to")), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length,
        F.lit("\r\n\r\n"), block, F.when(revisit, "").otherwise(F.col("payload")),
        # The writer ends every row with a line feed, which completes the record's two empty lines.
        F.lit("\r\n\r"),
    )
    rows.join(revisits, "place", "left").select(text.alias("value")).write.option("maxRecordsPerFile", most_records).text(folder, compression="gzip")


def records(archive: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields (lower-case names) and block of each record of an uncompressed archive."""
    position = 0
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record at byte {position}")
        size, fields = len(version), {}
        while (line := archive.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
            size += len(line)
        length = int(fields["content-length"])
        block, end = archive.read(length), archive.read(4)
        if len(block) < length or end != b"\r\n\r\n":
            raise ValueError(f"the record at byte {position} is cut short")
        yield position, fields, block
        position += size + 2 + length + 4


def url_key(url: str) -> str:
    """Host labels from the last to the first, then the rest, so that captures of a site and its subdomains lie together."""
    rest = url.partition("://")[2] or url
    host = rest.split("/")[0].split("?")[0].split("#")[0]
    return f"{','.join(reversed(host.lower().split('.')))}){rest[len(host):]}"


def capture(archive: str, position: int, fields: dict[str, str], block: bytes) -> tuple:
    """A row of INDEX; a response whose payload does not match its digest is an error."""
    head, _, payload = block.partition(b"\r\n\r\n")
    declared = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != declared:
        raise ValueError(f"{archive}: the payload of {fields['warc-record-id']} is damaged")
    size = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    url = fields.get("warc-target-uri")
    return url_key(url or ""), fields["warc-date"], fields["warc-record-id"], url, fields["warc-type"], size, declared, fields.get("warc-refers-to"), archive, position


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node holds the loser of its match, the root the overall winner."""
    heads: list[tuple] = []
    tree = [-1] * max(1, len(runs))

    def advance(i: int) -> tuple:
        row = next(runs[i], None)
        return (row is None, row[:3] if row else (), i, row)

    def play(i: int) -> None:
        node = (i + len(runs)) // 2
        while node:
            if tree[node] < 0:
                tree[node] = i
                return
            if heads[tree[node]] < heads[i]:
                tree[node], i = i, tree[node]
            node //= 2
        tree[0] = i

    heads.extend(advance(i) for i in range(len(runs)))
    for i in range(len(runs)):
        play(i)
    while runs and not heads[tree[0]][0]:
        winner = tree[0]
        yield heads[winner][3]
        heads[winner] = advance(winner)
        play(winner)


def _spill(rows: Iterable[tuple], folder: str) -> str:
    name = f"{folder}/{uuid.uuid4().hex}"
    with open(name, "wb") as file:
        for row in rows:
            pickle.dump(row, file, pickle.HIGHEST_PROTOCOL)
    return name


def _spilled(name: str) -> Iterator[tuple]:
    with open(name, "rb") as file:
        while file.peek(1):
            yield pickle.load(file)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, 5000)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in a folder, in order of URL key, time and record id across the whole result.

    Payloads are checked against their digests.  An empty folder gives an empty index.
    """
    from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

    schema = to_arrow_schema(spark.createDataFrame([], INDEX).schema)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with gzip.open(io.BytesIO(content.as_py())) as archive:
                    found = sorted((capture(path, *record) for record in records(archive)), key=lambda row: row[:3])
                yield from _batches(iter(found), schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        with tempfile.TemporaryDirectory() as spills:
            cuts = [_spill(run, spills) for _, run in itertools.groupby(rows, key=lambda row: row[8])]
            while len(cuts) > FAN_IN:
                cuts = [_spill(merged([_spilled(c) for c in cuts[i : i + FAN_IN]]), spills) for i in range(0, len(cuts), FAN_IN)]
            yield from _batches(merged([_spilled(c) for c in cuts]), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    order = ["url_key", "captured_at", "record_id"]
    ranges = files.select("path", "content").mapInArrow(runs, INDEX).repartitionByRange(*order)
    return ranges.sortWithinPartitions("archive", *order).mapInArrow(merge, from_arrow_schema(schema))


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all rows of the `pages` table and return what the archives' index says of each page.

    The table has no capture times, so page n counts as captured n seconds into 2024.
    """
    pages = table(spark, folder, "pages")
    archive = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    at = F.timestamp_seconds(F.lit(1_704_067_200) + F.coalesce("page_id", F.lit(0)))
    write_archives(pages, archive, "page_id", F.col("url"), F.col("html"), at)
    id_of = [F.regexp_extract(c, r"^<urn:capture:(-?\d+):", 1).try_cast("long") for c in ("record_id", "refers_to")]
    return capture_index(spark, archive).select(
        id_of[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", id_of[1].alias("refers_to"), "url_key", "captured_at"
    )
