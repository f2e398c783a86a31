"""WARC archives of web pages: writing them, and assembling captures from their records.

A capture is a transaction of several records: the response, the request that led to it and
metadata about it. Request and metadata name the response in WARC-Concurrent-To. Reading joins
them over that identifier, wherever in the archives they lie, into one nested row per capture.

Of captures with equal payloads only the one with the largest page_id stores it, as a response;
the others are revisit records that refer to it and keep the HTTP headers. Archives are gzip files.

Cases: a null page counts as empty, and so does a null url or id. Of repeated rows with the largest
page_id one is the response. An empty table gives an empty archive and no captures.
"""
from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import table, with_row_ids
from larder.session import work_dir

RECORD_END = "\r\n\r\n"
#: Records in one archive file at most; a reader holds the compressed file in memory.
FILE_RECORDS = 6000
RECORD = "record_type string, record_id string, concurrent_to string, refers_to string, uri string, payload_digest string, payload_bytes long, block binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in base 32, as WARC headers write it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, *parts: Column) -> Column:
    name = F.md5(F.concat_ws("/", F.lit(kind), *[p.cast("string") for p in parts]).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, uri: Column, media: str, block: Column, date: str, *more: Column) -> Column:
    """A whole record as text; headers in `more` are left out where null."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), uri), *more, F.lit(f"Content-Type: {media}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(headers, F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write request, response (or revisit) and metadata records for rows of (page_id, url, html).

    Of pages with equal payloads the one with the largest id is the response. Rows meet it through one small row
    per payload, so Spark can split a payload that a large share of all pages has.
    """
    html, url = F.coalesce("html", F.lit("")), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    rows = with_row_ids(pages.select("page_id", url.alias("url"), html.alias("html"), base32_sha1(html.cast("binary")).alias("digest")))
    # Nulls are smaller than all ids.
    largest = rows.groupBy("digest").agg(F.max(F.struct("page_id", "row_id")).alias("largest"))
    rows = rows.join(largest.select("digest", F.col("largest.row_id").alias("largest")), "digest")
    first, own = F.col("row_id") == F.col("largest"), [F.col("digest"), F.col("row_id")]
    main, uri = _record_id("response", *own), F.col("url")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    refers = F.when(~first, F.concat(F.lit("WARC-Refers-To: "), _record_id("response", F.col("digest"), F.col("largest"))))
    together = F.concat(F.lit("WARC-Concurrent-To: "), main)
    host, path = F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]*)", 1), F.regexp_extract("url", "^[a-zA-Z]+://[^/?#]*([^#]*)", 1)
    request = F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    records = F.array(
        _record("request", _record_id("request", *own), uri, "application/http;msgtype=request", request, date, together),
        _record(F.when(first, "response").otherwise("revisit"), main, uri, "application/http;msgtype=response",
                F.concat(http, F.when(first, F.col("html")).otherwise("")), date, refers, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))),
        _record("metadata", _record_id("metadata", *own), uri, "application/warc-fields", about, date, together))
    rows.select(F.explode(records).alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one gzip archive, as rows of RECORD. A response's payload is digested anew; a revisit's comes from its headers."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        kind, digest, size = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        if kind in ("response", "revisit"):
            http, _, body = block.partition(b"\r\n\r\n")
            if kind == "response":
                digest, size = base64.b32encode(hashlib.sha1(body).digest()).decode(), len(body)
            elif stated := re.search(rb"(?im)^content-length:\s*(\d+)", http):
                size = int(stated[1])
        yield (kind, headers["warc-record-id"], headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
               headers.get("warc-target-uri"), digest, size, block)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for files in batches:
            for content in files["content"]:
                rows, size = [], 0
                for record in parse_archive(content):
                    rows.append(record)
                    size += len(record[-1])
                    if size > 1 << 24:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInPandas(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit record, its request, and an array of its metadata blocks."""
    def whole(*more: str) -> Column:
        return F.struct("record_id", "uri", "block", *more)

    main = records.where("record_type in ('response', 'revisit')").select(
        "record_id", whole("record_type", "refers_to", "payload_digest", "payload_bytes").alias("response"))
    request = records.where("record_type = 'request'").select(F.col("concurrent_to").alias("record_id"), whole().alias("request"))
    about = records.where("record_type = 'metadata'").groupBy(F.col("concurrent_to").alias("record_id")).agg(F.collect_list(F.col("block").cast("string")).alias("metadata"))
    return main.join(request, "record_id", "left").join(about, "record_id", "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and return each page's payload and record type."""
    folder = work_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), folder)
    page_id = F.regexp_extract(F.col("metadata")[0], r"page-id: (-?\d+)", 1)
    captures = assemble(read_records(spark, folder)).select(
        "record_id", F.when(page_id != "", page_id).cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", "response.refers_to")
    stored_at = captures.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"))
    # Responses look themselves up, so that rows without a reference don't all meet in one task.
    looked_up = captures.withColumn("refers_to", F.coalesce("refers_to", "record_id"))
    return looked_up.join(stored_at, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.when(F.col("record_type") == "revisit", F.col("first_page")).alias("refers_to"))
