"""Derived archive records: content, references and files. All pages are made up."""

from __future__ import annotations

import gzip
import re
import time
from pathlib import Path

import pytest

from gridlake.llm.web_archive import derive, derived_records, digest, html_to_text, write_archive

SCHEMA = "record_id string, target_uri string, date string, headers string, payload string, block int"
PAGE = """<html><head><title>A &amp;
 B</title><style>p{}</style></head><body><!-- x --><h1>One</h1><p>Two <b>bold</b>&nbsp;é &lt;3<br>Three
 <script>var t="</p>";</script><ul><li><a href="/a">four</a><li><a class=x href='b?c=1&amp;d'>five</a></ul> 1 < 2"""


def test_text_of_pages():
    assert html_to_text(PAGE) == "One\nTwo bold é <3\nThree\nfour\nfive\n1 < 2"
    assert html_to_text("a<!-- open <p>b") == "a" and html_to_text("") == ""


def test_head_without_end_tag_leaves_the_body():
    head = "<html><head><meta charset=utf-8><title>A</title><style>p{}</style><script>var b = '<body>'</script>"
    for start in ("<body>", "<p>", "<header>", "", "</head><body>"):
        assert html_to_text(f"{head}{start}One<p>Two") == "One\nTwo"


def test_records_refer_to_their_source(spark, tmp_path):
    rows = [("<urn:uuid:1>", "http://x.example/d/e", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nA: b\r\n", PAGE, 1),
            (None, None, None, None, None, 1), ("<urn:uuid:2>", "http://[", "", "", '<a href="//[">' + "é" * 99_999, 1)]
    records = derived_records(spark.createDataFrame(rows + rows[:1], SCHEMA))
    found = records.collect()
    assert len(found) == 8
    meta, text = [r for r in found if r.refers_to == "<urn:uuid:1>"][:2]
    assert (meta.record_type, text.record_type) == ("metadata", "conversion") and text.block == html_to_text(PAGE)
    assert meta.source_digest == text.source_digest == digest(PAGE) and digest(PAGE) in meta.block
    assert "title: A & B\r\nsource-header: HTTP/1.1 200 OK\r\nsource-header: A: b\r\n" in meta.block
    assert "outlink: http://x.example/a\r\noutlink: http://x.example/d/b?c=1&d\r\n" in meta.block
    write_archive(records, f"{tmp_path}/archive")
    content = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path, "archive").glob("*.gz"))
    at, blocks = 0, []
    while at < len(content):
        head, _, rest = content[at:].partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        blocks.append(rest[:size].decode())
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        at += len(head) + 4 + size + 4
    assert sorted(blocks) == sorted(r.block for r in found)
    assert derived_records(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("unit", ["<title>", "<a ", "<a href=x ", "<head>", "<script>", "<!--", "<p", "</title", " ", "&", "<title>x</titl"])
def test_unclosed_tags_take_time_in_proportion(unit):
    html = unit * (1_000_000 // len(unit))
    start = time.monotonic()
    derive("<urn:uuid:1>", "http://x.example/", "", "", html)
    derive("<urn:uuid:1>", "http://x.example/", "", "", html + ">")
    assert time.monotonic() - start < 60
