"""WARC archives of web pages with a two-level capture index.

``write_archive`` stores one WARC record per page, each a gzip member of its own;
a page whose payload was already stored is a *revisit* that refers to the first
one.  The index sorts all captures by their URL key, in which the host is
reversed (``com,example,blog)/path``), into compressed blocks.  A sparse directory
keeps the first key of each block.  ``read_captures`` finds a capture by binary
search in the directory, then reads only that block and only that record.

Tasks write files of their own names; a file counts once the task that wrote it
has been committed and its captures are in the index, so a repeated task leaves
at most an unused file behind.  Files are opened through Arrow's file systems
(local and shared folders, HDFS, S3, GCS).

Defined results: a null html is an empty payload; a null or unreadable URL has
the text itself, or nothing, as its key; rows repeated with one ``page_id`` are all
stored; a null ``page_id`` never refers to another page.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.operators.spread import join_spread

#: Payloads shorter than this are always stored in full.
MIN_SHARED_BYTES = 100
#: Captures in a compressed block of the index.
BLOCK_CAPTURES = 1000
#: A task begins a new archive file after so many bytes.
FILE_BYTES = 1 << 30
NO_ID = -(1 << 63)
DATE = "1970-01-01T00:00:00Z"

CAPTURE_SCHEMA = "url_key string, page_id bigint, file string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """Host labels in reverse, then path and query: pages of a site and its subdomains sort together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if host else url or ""


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def warc_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int = NO_ID) -> bytes:
    """One record, compressed on its own; a revisit if it refers to a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to != NO_ID
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id == NO_ID else page_id}>",
            f"WARC-Date: {DATE}", f"WARC-Target-URI: {json.dumps(url, ensure_ascii=False)[1:-1]}", f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """Page id, payload size and digest, type and referred page of a record; checks a stored payload's digest."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = lambda name: int(v) if (v := fields.get(name, "")[len("<urn:page:"):-1]) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload}


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload an earlier page holds already."""
    light = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
    firsts = light.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("n")).where("n > 1").drop("n")
    return join_spread(light, firsts, ["digest"]).where("page_id > refers_to").distinct()


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``page_id, url, html`` as WARC files and their index under a new folder ``path``."""
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).join(revisits(pages), ["page_id", "digest"], "left")
    marked = marked.fillna(NO_ID, ["page_id", "refers_to"]).fillna("", ["url"]).select("page_id", "url", "html", "digest", "refers_to")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(path)
        store.create_dir(f"{root}/warc", recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False):
                if out is None or at >= FILE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/warc/{name}", compression=None)
                data = warc_record(page_id, url, html.encode(), digest, refers_to)
                out.write(data)
                rows.append((url_key(url), page_id, name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(rows, columns=["url_key", "page_id", "file", "offset", "length"])
        if out:
            out.close()

    marked.mapInPandas(records, CAPTURE_SCHEMA).write.parquet(f"{path}/captures")
    captures = spark.read.parquet(f"{path}/captures")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(path)
        store.create_dir(f"{root}/index", recursive=True)
        name, at, directory, held = uuid.uuid4().hex, 0, [], []
        with store.open_output_stream(f"{root}/index/{name}.blocks", compression=None) as out:
            def flush(some: list) -> None:
                nonlocal at
                data = gzip.compress(json.dumps(some, ensure_ascii=False).encode(), 6, mtime=0)
                out.write(data)
                directory.append([*some[0][:2], at, len(data)])
                at += len(data)

            for batch in batches:
                held += batch.values.tolist()
                while len(held) >= BLOCK_CAPTURES:
                    flush(held[:BLOCK_CAPTURES])
                    held = held[BLOCK_CAPTURES:]
            if held:
                flush(held)
        if directory:
            with store.open_output_stream(f"{root}/index/{name}.directory", compression=None) as out:
                out.write(gzip.compress(json.dumps(directory, ensure_ascii=False).encode(), 6, mtime=0))
            yield pd.DataFrame([(*directory[0][:2], name)], columns=["url_key", "page_id", "name"])

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInPandas(blocks, "url_key string, page_id bigint, name string").write.parquet(f"{path}/parts")


class CaptureIndex:
    """Binary search for captures; holds one part's directory and a few blocks at a time."""

    def __init__(self, path: str, parts: list[tuple[str, int, str]]):
        self.store, self.root = open_store(path)
        self.parts = parts
        self.directory = lru_cache(2)(self._directory)
        self.block = lru_cache(4)(self._block)

    def _directory(self, name: str) -> list:
        with self.store.open_input_stream(f"{self.root}/index/{name}.directory", compression=None) as f:
            return json.loads(gzip.decompress(f.read()))

    def _block(self, name: str, offset: int, length: int) -> list:
        with self.store.open_input_file(f"{self.root}/index/{name}.blocks") as f:
            return json.loads(gzip.decompress(f.read_at(length, offset)))

    def find(self, key: str, page_id: int) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of each capture with this key and id."""
        wanted, first_two = [key, page_id], lambda row: list(row[:2])
        part = bisect.bisect_right(self.parts, wanted, key=first_two) - 1
        if part < 0:
            return
        name = self.parts[part][2]
        directory = self.directory(name)
        at = max(0, bisect.bisect_left(directory, wanted, key=first_two) - 1)
        while at < len(directory) and directory[at][:2] <= wanted:
            block = self.block(name, *directory[at][2:])
            i = bisect.bisect_left(block, wanted, key=first_two)
            while i < len(block) and block[i][:2] == wanted:
                yield tuple(block[i][2:])
                i += 1
            at += 1


def read_captures(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Look up ``page_id, url`` in an archive's index and read the records found.

    Requests are sorted by key, so that a task reads each block once.  The list of
    index parts has one entry for each task that wrote the index.
    """
    parts = sorted((tuple(r) for r in spark.read.parquet(f"{path}/parts").select("url_key", "page_id", "name").collect()))
    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")
    asked = wanted.select(F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"), key(F.coalesce("url", F.lit(""))).alias("url_key")).distinct()

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(path, parts)
        store, root = open_store(path)
        open_file = lru_cache(32)(lambda name: store.open_input_file(f"{root}/warc/{name}"))
        for batch in batches:
            found = sorted(c for k, i in zip(batch["url_key"], batch["page_id"]) for c in index.find(k, int(i)))
            rows = [parse_record(open_file(name).read_at(length, offset)) for name, offset, length in found]
            frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return asked.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInPandas(
        records, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
