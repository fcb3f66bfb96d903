"""WARC round trips through the capture index."""

from __future__ import annotations

import gzip
import glob
import hashlib

from devicelake.llm import warc_index


def test_url_keys_group_a_site():
    assert warc_index.url_key("https://Blog.Example.com/a?b=1#c") == "com,example,blog)/a?b=1"
    assert warc_index.url_key("http://example.com:8080") == "com,example:8080)/"
    assert warc_index.url_key(None) == "" and warc_index.url_key("no url") == "no url" and warc_index.url_key("http://[bad") == "http://[bad"


def expected(pages):
    first = {}
    for page_id, _, html, *_ in pages:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page_id), page_id)
    out = []
    for page_id, _, html, *_ in pages:
        data = (html or "").encode()
        ref = first.get(html) if page_id is not None else None
        ref = None if ref is None or ref == page_id else ref
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if ref is None else "revisit", ref))
    return sorted(out, key=str)


def test_archive_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc_index, "BLOCK_CAPTURES", 7)
    big = "<p>" + "é\r\n\r\n" * 60
    urls = ["http://a.example.com/x", "https://b.example.com/y?q=1", None, "", "line\nbreak: é", "http://a.example.com/x"]
    pages = [(i, urls[i % 6], [big, "short", None, "", f"{big}{i}", big][i % 6], "x", 9) for i in range(120)]
    pages += [pages[3], pages[10], (None, "http://a.example.com/x", big, "x", 9)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, file string, offset int")
    warc_index.write_archive(df.repartition(5), f"{scratch}/a")
    got = warc_index.read_captures(spark, f"{scratch}/a", df)
    assert sorted(map(tuple, got.collect()), key=str) == expected(pages)
    # the files are plain WARC: gzip members, each a record that ends with two line breaks
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/a/warc/*.warc.gz"))
    assert data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n") and data.count(b"WARC-Record-ID: ") == len(pages)


def test_absent_captures_and_empty_archive(spark, scratch):
    schema = "page_id long, url string, html string"
    warc_index.write_archive(spark.createDataFrame([(1, "http://b.com/", "x")], schema), f"{scratch}/a")
    asked = spark.createDataFrame([(1, "http://a.com/", ""), (2, "http://b.com/", ""), (3, "http://c.com/", "")], schema)
    assert warc_index.read_captures(spark, f"{scratch}/a", asked).collect() == []
    warc_index.write_archive(spark.createDataFrame([], schema), f"{scratch}/e")
    assert warc_index.read_captures(spark, f"{scratch}/e", asked).collect() == []
