"""Web archives without repeated payloads: revisit records refer to one response.

Only headers (page id, digest, length) are shuffled by payload digest to find the
original of each repeated payload.  The pages then meet their decision by page id,
which no popular payload can skew, and Spark's text writer writes the records as
gzip-compressed WARC 1.1 files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.storage import broadcast_if_small, stored, text_or_empty
from feedmart.session import scratch_path

END = "\r\n\r\n"
ID = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
               "refers_to bigint, payload binary")


def revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload another page's response holds.

    Of equal payloads of at least ``min_bytes`` bytes, the largest page_id is the response.
    """
    headers = pages.select("page_id", F.sha1(text_or_empty("html").cast("binary")).alias("digest"),
                           F.octet_length(text_or_empty("html")).alias("bytes")).filter(F.col("bytes") >= min_bytes)
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (headers.join(originals.filter("n > 1"), "digest").filter("page_id < refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(spark: SparkSession, pages: DataFrame, path: str, min_bytes: int = 1000,
                   date: str | None = None, file_bytes: int = 64 << 20) -> None:
    """Write one record per page to gzip-compressed WARC files below ``path``.

    ``pages`` has page_id, url and html; a NULL html is an empty payload, a NULL or
    empty url is replaced by the record's own id, and white space in it is escaped.  Rows
    that repeat the page_id and payload of a response are responses too.  Other columns
    are ignored.  An empty table writes no records.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    found = broadcast_if_small(stored(spark, revisits(pages, min_bytes), "revisits"), 80)
    html = text_or_empty("html")
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    page = pages.select(
        "page_id", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).alias("bytes"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"))
    page = page.repartition(max(1, math.ceil(total / file_bytes)), "page_id").join(
        found, ["page_id", "digest"], "left")

    again = F.col("refers_to").isNotNull()
    own = F.concat(F.lit(ID), "page_id")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    "bytes", F.lit(END))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), own, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.when(F.col("url") == "", own).otherwise(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <{ID}"), "refers_to",
                               F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes")), F.lit(END),
        http, F.when(again, "").otherwise(F.col("html")))
    page.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def parse_records(stream) -> Iterator[dict]:
    """The records of one open WARC file, one at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(": ")
            head[name] = value.rstrip("\r\n")
        http, _, payload = stream.read(int(head["Content-Length"])).partition(END.encode())
        stream.read(len(END))
        again = head["WARC-Type"] == "revisit"
        refers = head["WARC-Refers-To"].strip("<>").removeprefix(ID) if again else None
        yield {
            "page_id": int(head["WARC-Record-ID"].strip("<>").removeprefix(ID)), "url": head["WARC-Target-URI"],
            "payload_bytes": int(http.rpartition(b" ")[2]) if again else len(payload),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if again
            else hashlib.sha1(payload).hexdigest(),
            "record_type": head["WARC-Type"], "refers_to": int(refers) if again else None,
            "payload": None if again else payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``; a revisit's length and digest come from its headers.

    Each task unpacks its files as streams and passes on a few hundred records at a time.
    """
    fields = [f for f in READ_SCHEMA.split(", ") if payloads or not f.startswith("payload binary")]
    names = [f.split()[0] for f in fields]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(n, types[f.split()[1]]) for n, f in zip(names, fields)])
        for batch in batches:
            for content in batch["content"]:
                rows = []
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for record in parse_records(stream):
                        rows.append({n: record[n] for n in names})
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, ", ".join(fields))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: one row per record."""
    path = scratch_path(spark, "archives")
    write_archives(spark, spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).drop("url")
