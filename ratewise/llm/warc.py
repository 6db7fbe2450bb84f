"""WARC archives of pages, and one ordered index over all their captures."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratewise.llm.common import stored, text_or_empty
from ratewise.session import scratch_path
from ratewise.sources.tables import read_table

CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, offset long")
FIELDS = [f.split()[0] for f in CAPTURE.split(", ")]
RANGE_ROWS = 200_000


def base32(hexadecimal: Column) -> Column:
    """Base32 of a 40-digit hexadecimal number: each five digits are four letters."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", captured: Column | None = None) -> None:
    """Write one WARC record per row to gzipped archives in folder ``path``.

    Of rows with equal payloads the one with the largest id is a response with
    the payload; the others are revisit records that refer to it and leave the
    payload out.  Ids may repeat: rows with the id of a response and another
    payload are told apart by it, and rows that repeat both are all responses.
    A null payload is empty, a null address too.  ``captured`` is
    the time of capture; without it a page counts as fetched as many seconds
    after the epoch as its id says, which keeps captures in the order of ids.
    """
    html, url = text_or_empty(payload_col), text_or_empty(url_col)
    captured = F.timestamp_seconds(F.coalesce(F.col(id_col), F.lit(0))) if captured is None else captured
    rows = pages.select(F.col(id_col).cast("long").alias("id"), html.alias("html"), captured.alias("captured"),
                        F.regexp_replace(url, r"[\x00-\x20]", "%20").alias("url"), F.sha1(html).alias("digest"))
    digests = stored(rows.select("id", "digest"), "payloads")
    # Joining back from stored tables lets Spark split a payload that very many pages share.
    first = stored(digests.groupBy("digest").agg(F.max("id").alias("origin"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1"), "origins")
    revisits = stored(digests.join(first, "digest").where("id <> origin")
                      .select("id", "digest", "origin").distinct(), "revisits")
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size,
                    F.lit("\r\n\r\n"))
    again = F.col("origin").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit("\r\nWARC-Date: "), F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32(F.col("digest")),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: "), name(F.col("origin")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r"))
    # The writer ends each row with a line feed, which is the last byte of a record.
    (rows.join(revisits, ["id", "digest"], "left").withColumn("block", block).select(record.alias("record"))
     .write.option("compression", "gzip").text(path))


def url_key(url: str) -> str:
    """Sort key of an address: host from the top domain down, then path and query."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
        return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        return url.lower()


def records(archive: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an unpacked archive."""
    offset = 0
    while line := archive.readline():
        start, fields = offset, {}
        offset += len(line)
        while (line := archive.readline()) not in (b"\r\n", b""):
            offset += len(line)
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        size = int(fields["content-length"])
        block = archive.read(size)
        archive.read(4)
        offset += len(line) + size + 4
        yield start, fields, block


def page_number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def capture(archive: str, offset: int, fields: dict[str, str], block: bytes) -> tuple:
    """Index entry of a record; a response's size and digest are taken from its payload."""
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response":
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"{archive} at {offset}: the payload does not match its digest")
    else:
        size = int(head.rpartition(b"Content-Length: ")[2])
    return (url_key(fields["warc-target-uri"]), fields["warc-date"], page_number(fields["warc-record-id"]), size, digest,
            fields["warc-type"], page_number(fields.get("warc-refers-to")), archive, offset)


def order(row: tuple) -> tuple:
    """Captures sort by address, time and id; a missing id comes first."""
    return row[0], row[1], -1 if row[2] is None else row[2]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Inner nodes keep the run that lost there, so after each row only the games
    on the path from its run to the root are played again.
    """
    count = len(runs)
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]
    wins = lambda a, b: rows[b] is None or rows[a] is not None and (order(rows[a]), a) < (order(rows[b]), b)
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and rows[best] is not None:
        yield rows[best]
        rows[best] = next(heads[best], None)
        node = (best + count) // 2
        while node:
            if wins(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Index of all records in the archives under ``path``, in order of address and time.

    Each archive gives one sorted run.  The runs are cut into ranges of keys,
    and each range is merged on its own, so the result is ordered within and
    across its partitions.  Captures of one address may fall into several ranges.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                name = file.as_py().rpartition("/")[2]
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as archive:
                    run = sorted((capture(name, *record) for record in records(archive)), key=order)
                if run:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*run)] + [pa.array(range(len(run)))],
                                                     [*FIELDS, "place"]).cast(schema)

    types = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in f"{CAPTURE}, place long".split(", ")])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = stored(files.mapInArrow(index, f"{CAPTURE}, place long"), "runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(len(FIELDS)))):
                found.setdefault(row[7], []).append(row)
        merged = list(merge_runs(list(found.values())))
        for k in range(0, len(merged), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*merged[k:k + 10_000])], FIELDS).cast(
                pa.schema(list(schema)[:-1]))

    ranges = max(1, math.ceil(runs.count() / RANGE_ROWS))
    return (runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
            .sortWithinPartitions("archive", "place").select(*FIELDS).mapInArrow(merge, CAPTURE))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and index every capture."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_captures(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                             "url_key", "captured_at", "archive", "offset")
