"""Web archives in which equal payloads are stored once.

Captures are written as WARC 1.1 records.  Only headers are shuffled by payload
digest to find the capture that keeps each payload; the others become
``revisit`` records that refer to it.  A revisit still carries its own HTTP
header, and so the length of the payload it left out.

Archives are gzipped text files to Spark: a record ends with two line breaks,
which is the line separator they are written with.  :func:`read_archives`
follows the lengths in the headers, so payloads may hold anything.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
# Smaller payloads are stored each time; a reference would save next to nothing.
MIN_SHARED_BYTES = 1000
ID_PREFIX = "urn:capture:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("record_id long, url string, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary")


def resolve_revisits(captures: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``(record_id, payload_digest, refers_to, refers_url)`` of every capture that repeats another's payload.

    ``captures`` has ``record_id``, ``url``, ``payload_digest`` and
    ``payload_bytes``.  Of equal payloads of at least ``min_bytes`` the one
    with the largest id is the original.  The originals come from an
    aggregation that combines before its shuffle, so a payload found
    everywhere costs one row per task.
    """
    heads = captures.where(F.col("payload_bytes") >= min_bytes).select("record_id", "url", "payload_digest")
    originals = (heads.groupBy("payload_digest")
                 .agg(F.max(F.struct("record_id", "url")).alias("original"), F.count(F.lit(1)).alias("captures"))
                 .where(F.col("captures") > 1).select("payload_digest", "original"))
    return (heads.join(originals, "payload_digest")
            .where(F.col("record_id") != F.col("original.record_id"))
            .select("record_id", "payload_digest", F.col("original.record_id").alias("refers_to"), F.col("original.url").alias("refers_url")))


def _header_value(value: Column) -> Column:
    """A URL fit for one header line: white space and control characters percent-encoded away."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"[\x00-\x20\x7F]+", "%20")


def _lines(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _record(written_at: str) -> Column:
    """The text of one record without its closing line breaks."""
    revisit = F.col("refers_to").isNotNull()
    http = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: ",
                  F.col("payload_bytes").cast("string"), "\r\n\r\n")
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    reference = F.when(revisit, _lines(
        "WARC-Profile: ", REVISIT_PROFILE, "\r\nWARC-Refers-To: <", ID_PREFIX, F.col("refers_to").cast("string"),
        ">\r\nWARC-Refers-To-Target-URI: ", _header_value(F.col("refers_url")), "\r\n")).otherwise("")
    return _lines("WARC/1.1\r\nWARC-Type: ", F.when(revisit, "revisit").otherwise("response"),
                  "\r\nWARC-Record-ID: <", ID_PREFIX, F.col("record_id").cast("string"), ">\r\nWARC-Date: ", written_at,
                  "\r\nWARC-Target-URI: ", _header_value(F.col("url")), "\r\n", reference,
                  "WARC-Payload-Digest: sha1:", F.col("payload_digest"),
                  "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ", length.cast("string"),
                  "\r\n\r\n", http, F.when(revisit, "").otherwise(F.col("body")))


def write_archives(captures: DataFrame, path: str, written_at: str, record_id: str = "record_id", url: str = "url",
                   payload: str = "payload", min_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write every capture to gzipped WARC files in the new folder ``path``.

    ``payload`` is a string; null counts as empty.  ``written_at`` is the
    records' date, like ``2024-05-01T00:00:00Z``.  A null id is an
    error; captures that share an id are written each.  Null URLs are written empty, and an empty table gives a folder
    without records.  Other input columns are ignored.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    known_id = F.coalesce(F.col(record_id).cast("long"), F.raise_error("a capture without an id cannot be archived").cast("long"))
    plain = captures.select(known_id.alias("record_id"), F.col(url).alias("url"), body.alias("body"),
                            F.sha1(body.cast("binary")).alias("payload_digest"),
                            F.octet_length(body).cast("long").alias("payload_bytes"))
    revisits = resolve_revisits(plain, min_bytes).dropDuplicates(["record_id", "payload_digest"])
    (plain.join(revisits, ["record_id", "payload_digest"], "left").select(_record(written_at).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _fields(stream: BinaryIO) -> dict[bytes, bytes]:
    """The header fields up to the next empty line, by lower-case name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.lower()] = value.strip()
    return fields


def _parsed(archive: BinaryIO) -> Iterator[tuple]:
    """Every record of one archive, found by the lengths in the headers."""
    # The line that names the format version starts a record; without one, the archive has ended.
    while archive.readline():
        head = _fields(archive)
        block = BytesIO(archive.read(int(head[b"content-length"])))
        http = _fields(block)
        archive.read(len(RECORD_END))
        number = lambda field: int(head[field].strip(b"<>").rpartition(b":")[2]) if field in head else None
        yield (number(b"warc-record-id"), head[b"warc-target-uri"].decode(), head[b"warc-type"].decode(),
               number(b"warc-refers-to"), head[b"warc-payload-digest"].partition(b":")[2].decode(),
               int(http[b"content-length"]), block.read() if head[b"warc-type"] == b"response" else None)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            for row in _parsed(gzip.GzipFile(fileobj=pa.BufferReader(archive.as_buffer()))):
                rows.append(row)
                size += len(row[-1] or b"")
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``; ``payload`` is null for revisits.

    ``payload_digest`` is a bare lower-case hex SHA-1; it and
    ``payload_bytes`` describe the full payload for revisits too.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
            .select("content").mapInArrow(_records, READ_SCHEMA))
