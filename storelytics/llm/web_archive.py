"""Web captures in WARC files: write them, read them back, one row per capture.

A capture is a transaction of three records: the request, the response (or a
revisit that points to an equal earlier payload) and metadata. Request and
metadata name the response's record in WARC-Concurrent-To, and reading joins
them through it, in whatever file or order they come.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records end with two line ends; Spark's text writer adds them.
RECORD_END = "\r\n\r\n"
#: Captures per file; readers hold a file's compressed bytes in memory.
FILE_RECORDS = 6_000
#: Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2026-07-01T00:00:00Z"


def write_captures(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a transaction for each row of ``pages`` (page_id, url, html) below ``path``.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the smallest page_id is stored
    and the others become revisits of it. Rows that repeat that page_id with the
    same payload are responses, too. A null url is written as an empty one.
    Files are gzip streams of WARC 1.1 records. An empty table writes no records.
    """
    read = pages.select(
        F.col("page_id").cast("long"),
        # Line ends would break the headers apart.
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    )
    digested = read.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    # Only payloads that occur again take part in the join.
    repeated = (
        digested.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("_digest"), "original")
    )
    captures = digested.join(repeated, F.col("digest") == F.col("_digest"), "left").withColumn(
        "revisit", F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    )
    captures.select(F.explode(_records(captures)).alias("record")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _records(captures: DataFrame) -> Column:
    """The three records of a capture as strings, each without the line ends behind it."""
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))

    def name(kind: str, of: Column = page) -> Column:
        return F.concat(F.lit(f"<urn:{kind}:"), of, F.lit(">"))

    def record(kind: Column, record_id: Column, headers: list[Column], block: Column) -> Column:
        lines = [
            F.lit("WARC/1.1"),
            F.concat(F.lit("WARC-Type: "), kind),
            F.concat(F.lit("WARC-Record-ID: "), record_id),
            F.lit(f"WARC-Date: {DATE}"),
            F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
            *headers,
            F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        ]
        return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)

    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), name("capture"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    earlier = F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), name("capture", F.col("original").cast("string"))))
    return F.array(
        record(
            F.lit("request"),
            name("request"),
            [concurrent, F.lit("Content-Type: application/http; msgtype=request")],
            F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n")),
        ),
        record(
            F.when(F.col("revisit"), "revisit").otherwise("response"),
            name("capture"),
            [
                F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
                earlier,  # left out where null
                F.when(F.col("revisit"), F.lit(f"WARC-Profile: {PROFILE}")),
                F.lit("Content-Type: application/http; msgtype=response"),
            ],
            F.when(F.col("revisit"), http).otherwise(F.concat(http, F.col("payload").cast("string"))),
        ),
        record(
            F.lit("metadata"),
            name("metadata"),
            [concurrent, F.lit("Content-Type: application/warc-fields")],
            F.concat(F.lit("page-id: "), page),
        ),
    )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all files below ``path``: type, id, concurrent_to, headers, payload_bytes, payload.

    For a record that holds an HTTP message, ``payload`` is the message's body and
    ``payload_bytes`` the length that its headers state, which a revisit keeps
    though it has no body. With ``payloads`` off, payloads stay null.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in _parse(io.BytesIO(content.as_buffer())):
                    length, body = None, block
                    if headers.get("content-type", "").startswith("application/http"):
                        http, _, body = block.partition(b"\r\n\r\n")
                        stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
                        length = int(stated[1]) if stated else len(body)
                    rows.append(
                        {
                            "type": headers.get("warc-type"),
                            "id": headers.get("warc-record-id"),
                            "concurrent_to": headers.get("warc-concurrent-to"),
                            "headers": list(headers.items()),
                            "payload_bytes": length,
                            "payload": body if payloads or headers.get("warc-type") == "metadata" else None,
                        }
                    )
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        {
            "type": pa.string(),
            "id": pa.string(),
            "concurrent_to": pa.string(),
            "headers": pa.map_(pa.string(), pa.string()),
            "payload_bytes": pa.int64(),
            "payload": pa.binary(),
        }
    )
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(
        parse,
        "type string, id string, concurrent_to string, headers map<string,string>, payload_bytes long, payload binary",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: id, request, response, metadata.

    ``response`` is the response or revisit record; the others join it through
    the record that they are concurrent to and are null where missing. Of several
    requests or metadata records for one capture, the one with the smallest id is
    taken. Records that are concurrent to no capture are left out.
    """
    record = F.struct("id", "type", "headers", "payload_bytes", "payload")
    captures = records.where("type in ('response', 'revisit')").select("id", record.alias("response"))
    others = (
        records.where("type in ('request', 'metadata') and concurrent_to is not null")
        .groupBy(F.col("concurrent_to").alias("_of"))
        .agg(
            *[F.min_by(F.when(F.col("type") == kind, record), F.when(F.col("type") == kind, F.col("id"))).alias(kind)
              for kind in ("request", "metadata")]
        )
    )
    return captures.join(others, captures["id"] == others["_of"], "left").select("id", "request", "response", "metadata")


def _parse(stream: io.BytesIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, gzipped or not."""
    zipped = stream.read(2) == b"\x1f\x8b"
    stream.seek(0)
    source = io.BufferedReader(gzip.GzipFile(fileobj=stream)) if zipped else stream
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, source.read(int(headers["content-length"]))
