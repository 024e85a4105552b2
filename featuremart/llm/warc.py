"""Deduplicated WARC archives of web pages.

Pages with equal payloads are stored once: the one with the largest page_id is
written as a response with its payload, every other one as a revisit record
that refers to it.

Only headers (ids, addresses, payload digests) are shuffled by digest to
resolve revisits; equal headers are counted before the shuffle, and the join
starts from written tables, so Spark can split a payload that very many pages
share.  Of the payloads themselves each task passes on one copy.  All records
get fresh headers.  Archives are gzip files of a bounded number of records,
written by Spark to any file system it knows.

A record's id is a version 8 UUID that holds the page_id and the copy's number.
A revisit keeps the HTTP header of its page, whose Content-Length tells the size
of the payload it stands for.

Edge cases: a NULL html is an empty payload; payloads shorter than ``min_bytes``
are never revisits; repeated rows become one response and revisits of it; white
space in addresses is percent-encoded; a NULL page_id stays NULL.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.llm.tables import saved

VERSION = "WARC/1.1"
_BREAK = "\r\n"
_HTTP = _BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])
_RECORDS_A_FILE = 5_000


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary column."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, copy: Column) -> Column:
    """UUID of a page's copy: 16 hex digits of the id, whether it is NULL, 12 of the copy."""
    h = F.lpad(F.hex(F.coalesce(page_id.cast("long"), F.lit(0).cast("long"))), 16, "0")
    part = lambda start, n: F.substring(h, start, n)
    null = F.when(page_id.isNull(), "01").otherwise("00")
    return F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-8"), part(13, 3), F.lit("-8"), part(16, 1), null, F.lit("-"), F.lpad(F.hex(copy), 12, "0"), F.lit(">"))


def _page_id(record_id: str) -> int | None:
    h = re.sub("[^0-9A-Fa-f]", "", record_id.removeprefix("<urn:uuid:"))
    value = int(h[:12] + h[13:16] + h[17], 16)
    return None if h[18:20] == "01" else value - (1 << 64) * (value >> 63)


def _record(kind: str, date: str, page_id: Column, copy: Column, url: Column, digest: Column, size: Column, payload: Column, refers_to: Column | None = None) -> Column:
    http = F.concat(F.lit(_HTTP), size.cast("string"), F.lit(2 * _BREAK))
    address = F.replace(F.url_encode(F.regexp_extract(url, r"\s", 0)), F.lit("+"), F.lit("%20"))
    safe = F.when(url.rlike(r"\s"), F.regexp_replace(url, r"\s", address)).otherwise(url)
    lines = [
        F.lit(VERSION), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), _record_id(page_id, copy)),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), safe), F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.lit("Content-Type: application/http; msgtype=response"),
    ]
    if refers_to is not None:
        lines += [F.concat(F.lit("WARC-Refers-To: "), refers_to), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines.append(F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(payload)).cast("string")))
    return F.concat(F.concat_ws(_BREAK, *lines), F.lit(2 * _BREAK), http, payload)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, written: datetime | None = None) -> None:
    """Write one record for each row of pages (page_id, url, html) to a new folder."""
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), payload_digest(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    zero = F.lit(0).cast("long")

    # equal headers as one row with their number
    headers = saved(rows.where(F.col("size") >= min_bytes).groupBy("digest", "size", "page_id", "url").agg(F.count(F.lit(1)).alias("n")), "headers")
    first = saved(headers.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("first"), F.sum("n").alias("all")).where(F.col("all") > 1).select("digest", "first"), "originals")
    original = F.struct("page_id", "url").eqNullSafe(F.col("first"))
    copies = headers.join(first, "digest").select("*", F.when(original, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("from"))
    revisits = copies.where(F.col("from") < F.col("n")).select("*", F.explode(F.sequence("from", F.col("n") - 1)).alias("copy"))
    revisit = _record("revisit", date, F.col("page_id"), F.col("copy"), F.col("url"), F.col("digest"), F.col("size"), F.lit(""), _record_id(F.col("first.page_id"), zero))

    whole = rows.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("first"), F.first("html").alias("html"), F.first("size").alias("size"))
    response = _record("response", date, F.col("first.page_id"), zero, F.col("first.url"), F.col("digest"), F.col("size"), F.col("html"))
    records = whole.select(response.alias("record")).union(revisits.select(revisit.alias("record")))
    if min_bytes > 0:
        small = _record("response", date, F.col("page_id"), F.monotonically_increasing_id(), F.col("url"), F.col("digest"), F.col("size"), F.col("html"))
        records = records.union(rows.where(F.col("size") < min_bytes).select(small.alias("record")))
    records.write.option("lineSep", 2 * _BREAK).option("compression", "gzip").option("maxRecordsPerFile", _RECORDS_A_FILE).text(folder)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8").split(_BREAK)[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of a gzip archive."""
    end = (2 * _BREAK).encode()
    with gzip.open(pa.BufferReader(archive)) as file:
        while True:
            head = bytearray()
            for line in file:
                if line == b"\r\n":
                    break
                head += line
            if not head:
                return
            fields = _headers(bytes(head))
            yield fields, file.read(int(fields["Content-Length"]))
            if file.read(len(end)) != end:
                raise ValueError("a WARC record does not end where its length says")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Size and digest of a response are measured on the payload that is read;
    a revisit tells those of the payload that it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                found = []
                for fields, content in records(archive.as_buffer()):
                    http, payload = content.split((2 * _BREAK).encode(), 1)
                    revisit = fields["WARC-Type"] == "revisit"
                    found.append({
                        "page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                        "refers_to": _page_id(fields["WARC-Refers-To"]) if revisit else None,
                        "payload_bytes": int(_headers(http)["Content-Length"]) if revisit else len(payload),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                        "payload": payload if with_payload and not revisit else None,
                    })
                yield pa.RecordBatch.from_pylist(found, schema=kinds)

    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
