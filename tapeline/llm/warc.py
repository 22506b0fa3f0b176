"""Web archives: writing page captures as WARC records and assembling captures from archives."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.session import write_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"
CAPTURES_PER_FILE = 5_000
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, target_uri string, date string, "
    "payload_digest string, digest_ok boolean, payload_bytes long, fields map<string,string>, payload binary"
)


def sha1_base32(raw: Column) -> Column:
    """SHA-1 of bytes in upper-case base32, as archives write payload digests."""
    digits = F.sha1(raw)
    letters = []
    for start in range(1, 41, 5):
        value = F.conv(F.substring(digits, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(value, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def _header_value(column: str) -> Column:
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x00-\x1f\x7f]", " ")


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the blank lines behind it; a null header is left out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), value) for name, value in headers]
    size = F.concat(F.lit("\r\nContent-Length: "), F.octet_length(block.cast("binary")).cast("string"), F.lit(END))
    return F.concat(F.lit("WARC/1.1"), *[F.coalesce(line, F.lit("")) for line in lines], size, block)


def write_captures(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a request, a response and a metadata record for every page to gzip WARC files in a new folder.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload.  Of pages with equal payloads the one with the largest id holds
    the payload, and the others become revisit records that carry only its
    digest and length.  A page without an id never holds a payload that another
    page needs, but is written too.  The metadata record names the page and, for
    a revisit, the page it refers to.

    Digests are grouped first; the few that repeat meet the pages in a join
    that leaves the html in place while they are a small table.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    digest = sha1_base32(html.cast("binary"))
    counted = pages.select("page_id", digest.alias("digest")).groupBy("digest")
    holders = counted.agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1 and holder is not null")
    holders = spark.read.parquet(write_table(holders.select("digest", "holder"), "repeated-payloads"))

    rows = pages.select("page_id", _header_value("url").alias("url"), html.alias("html"), digest.alias("digest"))
    rows = rows.join(holders, "digest", "left").withColumn("id", F.expr("uuid()"))
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))

    def urn(kind: str) -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.substring("id", 1, 35), F.lit(f"{kind}>"))

    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.when(F.col("url") != "", F.col("url")))]
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(F.col("html").cast("binary")).cast("string"), F.lit(END), F.when(revisit, "").otherwise(F.col("html")),
    )
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    response = _record(
        [("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", urn("0")), *common,
         ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), ("WARC-Profile", F.when(revisit, profile)),
         ("Content-Type", F.lit("application/http; msgtype=response"))], answer,
    )
    request = _record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", urn("1")), *common, ("WARC-Concurrent-To", urn("0")),
         ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.when(F.col("url") != "", F.regexp_replace("url", " ", "%20")).otherwise("/"), F.lit(" HTTP/1.1" + END)),
    )
    notes = F.concat(
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")),
        F.when(revisit, F.concat(F.lit("refers-to-page-id: "), F.col("holder").cast("string"), F.lit("\r\n"))).otherwise(""),
    )
    metadata = _record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", urn("2")), *common, ("WARC-Concurrent-To", urn("0")),
         ("Content-Type", F.lit("application/warc-fields"))], notes,
    )
    capture = F.concat_ws(END, request, response, metadata)
    writer = rows.select(capture.alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


class _Unzipped(io.RawIOBase):
    """Bytes of a gzip file of any number of members, or of a plain file, in small steps."""

    def __init__(self, content: bytes) -> None:
        self.rest, self.zipped = memoryview(content), content[:2] == b"\x1f\x8b"
        self.member = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        out = b""
        while not out and (self.rest or self.zipped and self.member.unconsumed_tail):
            if not self.zipped:
                out, self.rest = bytes(self.rest[: len(buffer)]), self.rest[len(buffer) :]
                break
            given = self.member.unconsumed_tail or bytes(self.rest[: 1 << 16])
            if not self.member.unconsumed_tail:
                self.rest = self.rest[1 << 16 :]
            out = self.member.decompress(given, len(buffer))
            if self.member.eof:
                left = self.member.unused_data
                self.rest = memoryview(left + bytes(self.rest)) if left else self.rest
                self.member = zlib.decompressobj(31)
        buffer[: len(out)] = out
        return len(out)


def parse_records(content: bytes, types: tuple[str, ...]) -> Iterator[dict]:
    """Records of the given types in one WARC file, found by their content lengths."""
    stream = io.BufferedReader(_Unzipped(content), 1 << 16)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {line[:60]!r}")
        headers = dict(_fields(iter(stream.readline, b"\r\n")))
        block = stream.read(int(headers["content-length"]))
        kind = headers["warc-type"]
        if kind not in types:
            continue
        payload, fields = block, {}
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            fields = dict(_fields(iter(head.split(b"\r\n")[1:])))
        elif headers.get("content-type", "") == "application/warc-fields":
            payload, fields = b"", dict(_fields(iter(block.split(b"\r\n"))))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode() if kind == "response" else digest
        yield {
            "record_id": headers["warc-record-id"],
            "type": kind,
            "concurrent_to": headers.get("warc-concurrent-to"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "payload_digest": digest or found,
            "digest_ok": digest is None or digest == found,
            "payload_bytes": int(fields.get("content-length", 0)) if kind == "revisit" else len(payload),
            "fields": fields,
            "payload": payload,
        }


def _fields(lines: Iterator[bytes]) -> Iterator[tuple[str, str]]:
    for line in lines:
        name, colon, value = line.partition(b":")
        if colon:
            yield name.strip().decode().lower(), value.strip().decode("utf-8", "replace")


def read_records(spark: SparkSession, path: str, types: tuple[str, ...]) -> DataFrame:
    """Records of WARC files, plain or gzip, with the columns of ``RECORD_SCHEMA``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found, size = [], 0
                for record in parse_records(content, types):
                    found.append(record)
                    size += len(record["payload"])
                    if size > 1 << 24 or len(found) >= 5000:
                        yield pd.DataFrame(found)
                        found, size = [], 0
                if found:
                    yield pd.DataFrame(found)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``response``, ``request`` and ``metadata``.

    Requests and metadata belong to the response or revisit record that their
    concurrent-to identifier names.  A capture that lacks one of them has null
    there; if several records of a kind name the same response, each gives a row.
    """
    answers = read_records(spark, path, ("response", "revisit"))
    capture = answers.select(F.col("record_id").alias("capture_id"), F.struct(*answers.columns).alias("response"))
    for kind in ("request", "metadata"):
        others = read_records(spark, path, (kind,)).where("concurrent_to is not null")
        part = F.struct("record_id", "date", "fields").alias(kind)
        capture = capture.join(others.select(F.col("concurrent_to").alias("capture_id"), part), "capture_id", "left")
    return capture
