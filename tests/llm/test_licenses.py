"""Notices, and inheritance from directories, on made-up files."""

from __future__ import annotations

import textwrap

from devicelake.llm import jobs, licenses

MIT, APACHE, GPL = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3."

FILES = [
    ("lic", "a.com/x/LICENSE", MIT, "and some words"),
    ("own", "a.com/x/deep/one", "Title", f"first line\n{APACHE}\nlast line"),
    ("near", "a.com/x/deep/two", "Title", "nothing"),
    ("deeper", "a.com/x/deep/er/LICENSE", GPL, None),
    ("below", "a.com/x/deep/er/down/file", None, ""),
    ("top", "a.com/file", "The license of this word is long and says nothing of interest to any reader", "license"),
    ("none", None, None, None), ("root", "file", "x", "public version general"),
    ("copy", "a.com/x/deep/two", "Title", "nothing"),
]


def test_scan(spark):
    df = spark.createDataFrame([(*f, "z", 1) for f in FILES], "file_id string, path string, heading string, text string, license string, depth int")
    got = {r.file_id: (r.license, r.stated_by, r.directory) for r in licenses.scan(df).collect()}
    assert got == {
        "lic": ("MIT", "own", None), "own": ("Apache-2.0", "own", None), "near": ("MIT", "directory", "a.com/x"), "copy": ("MIT", "directory", "a.com/x"),
        "deeper": ("GPL-3.0", "own", None), "below": ("GPL-3.0", "directory", "a.com/x/deep/er"), "top": (None, None, None), "none": (None, None, None), "root": (None, None, None)}


def test_every_notice_finds_itself(spark):
    rows = [(i, None, None, text) for i, (_, text) in enumerate(licenses.NOTICES)]
    got = {r.file_id: r for r in licenses.scan(spark.createDataFrame(rows, "file_id int, path string, heading string, text string")).collect()}
    assert all(got[i].license == name and got[i].cosine > 0.999 for i, (name, _) in enumerate(licenses.NOTICES))


def test_licence_files_known_by_their_path(spark):
    named = ["LICENSE", "COPYING", "license.html", "MIT-LICENSE.txt", "LICENSE-MIT", "licensing/"]
    other = ["page", "driving-license-test.html", "copying-machines.html"]
    rows = [(f"{name}:{part}", f"site{i}.com/{path}", "Title", text) for i, name in enumerate(named + other)
            for part, path, text in [("file", name, f"Words before\n\n{MIT}\n\nWords after"), ("below", "docs/deep/page", "nothing")]]
    got = {r.file_id: (r.license, r.directory) for r in licenses.scan(spark.createDataFrame(rows, "file_id string, path string, heading string, text string")).collect()}
    assert all(got[f"{name}:file"] == ("MIT", None) for name in named + other)
    assert {name: got[f"{name}:below"] for name in named} == {name: ("MIT", f"site{i}.com") for i, name in enumerate(named)}
    assert all(got[f"{name}:below"] == (None, None) for name in other)


def test_notices_with_tags_inside_and_wrapped_texts(spark, scratch):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    mit = licenses.NOTICES[[len(t) > 300 for _, t in licenses.NOTICES].index(True)][1]
    pages = {
        1: ("<div>Words before<p>Licensed under the <a href='x'>Apache License</a>, <b>Version 2.0</b></p>words after</div>", "Apache-2.0"),
        2: (f"<p>Some words.</p><pre>Copyright somebody\n\n{bsd}\n\n1. more</pre>", "BSD-3-Clause"),
        3: (f"<p>{'<br>'.join(textwrap.wrap(mit, 30))}</p>", "MIT"),
        4: ("<p>Apache</p><p>License</p><p>Version 2.0</p>", None)}
    rows = [(i, f"http://site{i}.com/page", f"<html><title>Page</title><body>{html}</body></html>") for i, (html, _) in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert {r.page_id: r.license for r in jobs.page_licenses(spark, scratch).collect()} == {i: name for i, (_, name) in pages.items()}


def test_folder_that_paths_start_from_and_own_headings(spark):
    rows = [("root", "LICENSE", None, GPL), ("file", "readme", None, "x"), ("deep", "src/a/b", None, "x"), ("slash", "/src/a", None, "x"),
            ("headed", "lib/notes", MIT, f"x\n\n{APACHE}"), ("below", "lib/c", None, "x")]
    got = {r.file_id: (r.license, r.directory) for r in licenses.scan(spark.createDataFrame(rows, "file_id string, path string, heading string, text string")).collect()}
    assert {k: got[k] for k in ("file", "deep", "slash", "below")} == {"file": ("GPL-3.0", ""), "deep": ("GPL-3.0", ""), "slash": ("GPL-3.0", ""), "below": ("MIT", "lib")}


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], "file_id int, path string, heading string, text string")).collect() == []
