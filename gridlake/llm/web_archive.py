"""Derive metadata and plain-text records from archived web responses.

Each response gives two WARC records that refer to it: ``metadata`` with its headers,
digest, title and links, and ``conversion`` with its text. Identifiers are computed from
the source's identifier, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A head may lack its end tag. Then only those of its elements are hidden that hold text, and the body stays.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<head\b(?:(?!<(?:body|head)\b).)*?</head\s*>|<title\b(?:(?!<title\b).)*?</title\s*>|"
                    r"<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
LINE_TAGS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|"
                       r"ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[A-Za-z!][^>]*>")
TITLE = re.compile(r"<title\b[^<>]*>((?:(?!<title\b).)*?)</title", re.I | re.S)
ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)

RECORD_SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, date string, "
                 "content_type string, block_digest string, source_digest string, block string, record string")


def replace_tags(pattern: re.Pattern, new: str, html: str) -> str:
    """Replace complete tags. None starts after the last ``>``, where a search would look for their ends again and again."""
    end = html.rfind(">") + 1
    return pattern.sub(new, html[:end]) + html[end:]


def find_links(html: str) -> list[str]:
    """Targets of all complete anchors, as written."""
    tags = ANCHOR.findall(html[:html.rfind(">") + 1])
    return ["".join(link.groups("")) for link in map(LINK.match, tags) if link]


def html_to_text(html: str) -> str:
    """Visible text, with a line for each block element and single spaces inside lines."""
    text = unescape(replace_tags(TAG, "", replace_tags(LINE_TAGS, "\n", HIDDEN.sub(" ", html))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode("utf-8", "replace")).digest()).decode()


def one_line(value: str) -> str:
    """Header values can't hold line breaks."""
    return " ".join(value.split())


def derive(record_id: str, target_uri: str, date: str, headers: str, payload: str) -> list[tuple[str, ...]]:
    """The metadata and the conversion record of one response."""
    source_digest = digest(payload)
    title = TITLE.search(payload)
    fields = [("source-digest", source_digest), ("title", one_line(unescape(title[1])) if title else "")]
    fields += [("source-header", line) for line in map(one_line, headers.split("\n")) if line]
    fields += [("outlink", one_line(link)) for link in dict.fromkeys(
        join_link(target_uri, unescape(link)) for link in find_links(payload))]
    blocks = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
              ("conversion", "text/plain; charset=utf-8", html_to_text(payload))]
    records = []
    for kind, content_type, block in blocks:
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_id + kind)}>"
        head = {"WARC-Type": kind, "WARC-Record-ID": own_id, "WARC-Refers-To": one_line(record_id),
                "WARC-Target-URI": one_line(target_uri), "WARC-Date": one_line(date), "WARC-Block-Digest": digest(block),
                "Content-Type": content_type, "Content-Length": str(len(block.encode()))}
        text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v) + f"\r\n{block}\r\n\r\n"
        records.append((kind, own_id, record_id, target_uri, date, content_type, head["WARC-Block-Digest"],
                        source_digest, block, text))
    return records


def join_link(base: str, link: str) -> str:
    try:
        return urljoin(base, link.strip())
    except ValueError:
        return link


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each response with record_id, target_uri, date, headers and payload.

    ``record`` is the whole record as it stands in an archive file. Null values count as
    empty. Responses without record_id get one from their address, date and content. Repeated
    rows give repeated records."""
    columns = ["record_id", "target_uri", "date", "headers", "payload"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for record_id, *rest in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    rest = [value or "" for value in rest]
                    record_id = record_id or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(rest))}>"
                    rows += derive(record_id, *rest)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)],
                                                 [part.split()[0] for part in RECORD_SCHEMA.split(", ")])

    return responses.select(*(F.col(c).cast("string").alias(c) for c in columns)).mapInArrow(convert, RECORD_SCHEMA)


def write_archive(records: DataFrame, path: str) -> None:
    """Write whole records to gzip-compressed archive files, one per partition."""
    body = F.expr("substring(record, 1, char_length(record) - 2)").alias("value")
    records.select(body).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)
