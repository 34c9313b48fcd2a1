"""Metadata and plain-text records derived from archived web responses.

Each response gives two WARC records that refer to it by its record id: `metadata` with the
page's title, language, character set and links, and `conversion` with its text. Both name
the response's address, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.storage import table
from flowlens.llm.words import slices

#: A head ends at its end tag, which may be left out, or before the first text or tag that cannot stand in it.
HEAD = (r"<head\b[^>]*+(?:>|$)(?:\s++|<!--.*?(?:-->|$)|<title\b.*?(?:</title\s*>|(?=</head\s*>|<body\b)|$)"
        r"|<(script|style|noscript|template)\b.*?(?:</\1\s*>|(?=</head\s*>)|$)"
        r"|<(?:(?:meta|link|base)\b|[!?]|/(?!(?:head|body|html|br)\b))[^>]*+(?:>|$))*+")
HIDDEN = re.compile(rf"<!--.*?(?:-->|$)|{HEAD}|<(script|style|noscript|template)\b.*?(?:</\2\s*>|$)", re.S | re.I)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title[^>]*>(.*?)(?:</title|$)", re.S | re.I)
HTML, META, ANCHOR = (re.compile(rf"<{name}\s[^>]*>", re.I) for name in ("html", "meta", "a"))
LANGUAGE = re.compile(r"\slang\s*=\s*[\"']?([\w-]+)", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"[\s\"']href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RECORDS = ("page_id long, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
           "block_digest string, header string, block string")


def _tags_end(page: str) -> int:
    """Where the last tag can end; beyond it, a search for tags would scan to the end from every `<`."""
    return page.rfind(">") + 1


def page_text(page: str) -> str:
    """Visible text of an HTML page: one line for each block, single spaces, entities resolved."""
    page = HIDDEN.sub(" ", page)
    end = _tags_end(page)
    text = html.unescape(TAG.sub("", BREAK.sub("\n", page[:end])) + page[end:])
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def _one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _first(pattern: re.Pattern, tags: Iterable[re.Match]) -> re.Match | None:
    return next((m for tag in tags if (m := pattern.search(tag[0]))), None)


def page_metadata(page: str) -> str:
    """`name: value` lines of an HTML page: title, language, character set and links in order."""
    end, shown = _tags_end(page), HIDDEN.sub(" ", page)
    found = {"title": TITLE.search(page, 0, end), "language": _first(LANGUAGE, HTML.finditer(page, 0, end)),
             "charset": _first(CHARSET, META.finditer(page, 0, end))}
    fields = [(name, m[1]) for name, m in found.items() if m]
    links = (LINK.search(tag[0]) for tag in ANCHOR.finditer(shown, 0, _tags_end(shown)))
    fields += [("outlink", next(x for x in link.groups() if x)) for link in links if link and any(link.groups())]
    return "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record_header(fields: dict[str, str | None]) -> str:
    """Header lines of a WARC record, without those that have no value."""
    return "WARC/1.1\r\n" + "".join(f"{name}: {_one_line(str(value))}\r\n" for name, value in fields.items() if value) + "\r\n"


def _derive(batches: Iterator[pa.RecordBatch], derived_at: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        out = []
        for row in batch.to_pylist():
            page, uri = row["html"] or "", row["url"] or ""
            payload = row["payload_digest"] or digest(page.encode())
            source = row["record_id"] or f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{row['page_id']} {uri} {payload}').urn}>"
            for kind, content_type, block in (("metadata", "application/warc-fields", page_metadata(page)), ("conversion", "text/plain; charset=utf-8", page_text(page))):
                own, data = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}').urn}>", block.encode()
                header = record_header({
                    "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source, "WARC-Target-URI": uri, "WARC-Date": row["date"] or derived_at,
                    "WARC-Payload-Digest": payload if kind == "metadata" else None, "WARC-Refers-To-Payload-Digest": payload,
                    "WARC-Block-Digest": digest(data), "Content-Type": content_type, "Content-Length": str(len(data))})
                out.append((row["page_id"], kind, own, source, uri, payload, digest(data), header, block))
        names = [part.split()[0] for part in RECORDS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.string()) for i, c in enumerate(zip(*out))], names)


def derive_records(responses: DataFrame, derived_at: datetime | None = None) -> DataFrame:
    """A metadata and a conversion record for every response.

    `responses` has page_id, url and html, and may have the response's own record_id, date and
    payload_digest, which are then kept; a missing record id is derived from the page, so a
    rerun gives the same one. Records of a response without a date are dated `derived_at`, by
    default the present time. `header` and `block` make up the record as it stands in a WARC
    file. Null or empty pages give empty blocks. Rows that repeat give equal records. Other
    columns are ignored.
    """
    optional = [F.col(c).cast("string").alias(c) if c in responses.columns else F.lit(None).cast("string").alias(c)
                for c in ("record_id", "date", "payload_digest")]
    date = (derived_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return responses.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", *optional).mapInArrow(
        lambda batches: _derive(batches, date), RECORDS)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and conversion records of all crawled pages."""
    return derive_records(table(spark, data_dir, "pages"))
