"""Web pages in WARC archives: writing them, and reading them back with long records put together again.

A page is a ``response`` record whose HTTP body has chunked transfer framing.  One longer than the segment
size is cut into a first record and ``continuation`` records, which name the first as their origin and
carry a segment number; the last one also carries the total length.  Every record has an id of its own; the
page's number stands in a separate header, as pages may share one or have none.  Archives are plain text files
that Spark can split at record starts, so neither an archive nor its records need to fit into one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK = 8192  # bytes of a chunk of the transfer framing


def to_chunks(body: bytes, size: int = CHUNK) -> bytes:
    """``body`` in chunked transfer framing.

    Chunks also end inside anything that reads like the first line of a record, so that such a line in an
    archive always starts one.
    """
    cuts = set(range(size, len(body), size))
    at = body.find(VERSION)
    while at >= 0:
        cuts.add(at + 4)
        at = body.find(VERSION, at + 1)
    edges = [0, *sorted(cuts), len(body)]
    return b"".join(b"%x\r\n%b\r\n" % (b - a, body[a:b]) for a, b in zip(edges, edges[1:]) if b > a) + b"0\r\n\r\n"


def from_chunks(framed: bytes) -> bytes | None:
    """The body of a chunked message; null if the framing is broken or cut short."""
    parts, at = [], 0
    while (eol := framed.find(b"\r\n", at)) >= 0:
        try:
            n = int(framed[at:eol].split(b";")[0], 16)
        except ValueError:
            return None
        if n == 0:
            return b"".join(parts)
        parts.append(framed[eol + 2:eol + 2 + n])
        at = eol + 2 + n
        if len(parts[-1]) < n or framed[at:at + 2] != b"\r\n":
            return None
        at += 2
    return None


def _records(page_id, url: str | None, html: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, each without its version line's separator at the end."""
    block = HTTP_HEAD + to_chunks((html or "").encode("utf-8", "surrogatepass"))
    parts = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    ids = [b"<urn:uuid:%b>" % str(uuid.uuid4()).encode() for _ in parts]
    about = b"" if page_id is None else b"WARC-Page-ID: %b\r\n" % str(page_id).encode()
    about += b"" if url is None else b"WARC-Target-URI: %b\r\n" % b"".join(url.encode().splitlines())
    for k, part in enumerate(parts, 1):
        head = [VERSION, b"WARC-Type: ", b"response" if k == 1 else b"continuation", b"\r\nWARC-Record-ID: ",
                ids[k - 1], b"\r\n", about]
        if len(parts) > 1:
            head.append(b"WARC-Segment-Number: %d\r\n" % k)
        if k > 1:
            head.append(b"WARC-Segment-Origin-ID: %b\r\n" % ids[0])
        if 1 < k == len(parts):
            head.append(b"WARC-Segment-Total-Length: %d\r\n" % len(block))
        yield b"".join([*head, b"Content-Length: %d" % len(part), END, part])


def write_archives(pages: DataFrame, path: str, *, segment_bytes: int = 1 << 20) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``path``.

    Every row is written, repeated ones too.  A null ``html`` is an empty page; a null ``page_id`` or ``url`` is
    left out.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch[at:at + 100]
                yield pd.DataFrame({"record": [
                    r for row in zip(part["page_id"], part["url"], part["html"]) for r in _records(*row, segment_bytes)]})

    # as text, since pandas would turn whole numbers beside a null into floats
    rows = pages.select(F.col("page_id").cast("string"), "url", "html")
    records = rows.mapInPandas(pack, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END.decode()).text(path)


def _header(name: str):
    return F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), F.lit(""))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``: its type, ids, segment fields and ``block`` as binary.

    ``whole`` tells whether the block is as long as the record says.
    """
    text = spark.read.option("lineSep", VERSION.decode()).text(path).where("value <> ''")
    cut = F.instr("value", END.decode())
    return (
        text.select(F.concat(F.lit("\r\n"), F.substring("value", F.lit(1), cut - 1)).alias("head"),
                    F.expr("octet_length(substring(value, 1, instr(value, '\\r\\n\\r\\n') + 3))").alias("n"),
                    F.col("value").cast("binary").alias("bytes"))
        .withColumn("length", _header("Content-Length").cast("int"))
        .select(_header("WARC-Type").alias("type"), _header("WARC-Record-ID").alias("record_id"),
                _header("WARC-Page-ID").cast("long").alias("page_id"), _header("WARC-Target-URI").alias("url"),
                _header("WARC-Segment-Number").cast("int").alias("segment"),
                _header("WARC-Segment-Origin-ID").alias("origin_id"),
                _header("WARC-Segment-Total-Length").cast("long").alias("total_length"),
                F.expr("substring(bytes, n + 1, length)").alias("block"),
                F.expr("octet_length(bytes) >= n + length").alias("whole"))
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives of ``path``: ``record_id``, ``page_id``, ``url``, ``payload`` (binary), ``complete``.

    Continuations are grouped by their origin's id and joined in the order of their segment numbers; only
    records in several segments are shuffled.  If a segment is missing or repeated, the total length differs
    or the transfer framing is broken, ``complete`` is false and ``payload`` is null.
    """
    @F.pandas_udf("binary")
    def body(blocks: pd.Series) -> pd.Series:
        def decode(block: bytes | None) -> bytes | None:
            head, found, rest = (block or b"").partition(END)
            if not found:
                return None
            return from_chunks(rest) if b"\r\ntransfer-encoding: chunked" in head.lower() else rest
        return blocks.map(decode, na_action="ignore")

    records = read_records(spark, path).where("type in ('response', 'continuation')")
    single = records.where("segment is null").select(
        "record_id", "page_id", "url", F.expr("if(whole, block, null)").alias("block"))
    joined = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(F.max("page_id").alias("page_id"), F.max("url").alias("url"), F.max("total_length").alias("total"), F.count("*").alias("n"),
             F.max("segment").alias("last"), F.min("whole").alias("whole"),
             F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"))
        .withColumn("numbers", F.size(F.array_distinct("parts.segment")))
        .withColumn("block", F.expr("aggregate(slice(parts, 2, n), parts[0].block, (a, p) -> a || p.block)"))
        .select("record_id", "page_id", "url", F.expr(
            "if(whole and n = last and numbers = n and octet_length(block) = total, block, null)").alias("block"))
    )
    return single.unionByName(joined).select(
        "record_id", "page_id", "url", body("block").alias("payload")).withColumn("complete", F.col("payload").isNotNull())


def base32_sha1(data) -> F.Column:
    """The SHA-1 of a binary column in upper-case base32, as archives write payload digests."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
