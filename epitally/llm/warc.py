"""Derive metadata and plain-text records from archived web responses.

Each response record gives two WARC records that refer to it: ``metadata`` with what the
page says about itself, its links and the server's headers, and ``conversion`` with its text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

_HIDDEN = {"script", "style", "template", "noscript", "title"}
_BLOCKS = {"p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article",
           "section", "header", "footer", "nav", "blockquote", "pre", "body"}
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
          "content_type string, source_payload_digest string, block_digest string, block string, record binary")


class Page(HTMLParser):
    """Title, links and visible text of an HTML page, however badly formed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.title, self.links, self._text, self._hidden = "", [], [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _HIDDEN:
            self._hidden.append(tag)
        elif tag in _BLOCKS:
            self._text.append("\n")
        self.links += [value for name, value in attrs if tag == "a" and name == "href" and value]

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            del self._hidden[self._hidden.index(tag):]
        elif tag in _BLOCKS:
            self._text.append("\n")

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
        elif self._hidden[-1] == "title":
            self.title += data

    @property
    def text(self) -> str:
        """Visible text, one line per block, without blank lines."""
        lines = (" ".join(line.split()) for line in "".join(self._text).split("\n"))
        return "\n".join(line for line in lines if line)


def digest(content: bytes) -> str:
    """A digest as WARC headers carry it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_http(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in their order, and body of an HTTP response."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, found, value in (line.partition(":") for line in lines) if found]
    return status, headers, body


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: tuple, content_type: str, payload_digest: str, block: str) -> tuple:
    refers_to, uri, date = source
    content = block.encode("utf-8", "replace")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to),
              ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Block-Digest", digest(content)),
              ("Content-Type", content_type), ("Content-Length", str(len(content)))]
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"
    return (kind, record_id, refers_to, uri, date, content_type, payload_digest, digest(content), block,
            head.encode() + content + b"\r\n\r\n")


def derived_records(record_id: str, uri: str | None, date: str | None, message: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    status, headers, body = read_http(message or b"")
    content_type = next((value for name, value in headers if name.lower() == "content-type"), "")
    page, payload_digest = Page(_decoded(body, content_type)), digest(body)
    about = [("source-payload-digest", payload_digest), ("http-status", status),
             *((f"http-header-{name.lower()}", value) for name, value in headers),
             ("title", " ".join(page.title.split())), *(("outlink", " ".join(link.split())) for link in page.links)]
    source = (record_id, uri, date)
    return [_record("metadata", source, "application/warc-fields", payload_digest,
                    "".join(f"{name}: {value}\r\n" for name, value in about)),
            _record("conversion", source, "text/plain; charset=UTF-8", payload_digest, page.text)]


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """Two derived records per response: their headers, their block, and the whole WARC record as bytes.

    Reads ``key`` (carried over), ``record_id``, ``target_uri``, ``warc_date`` and ``message``, the HTTP
    response with its headers.  A null or empty message gives records about an empty page; null headers
    are left out.  A repeated response gives repeated records with the same ids.
    """
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [key, *(field.split()[0] for field in SCHEMA.split(", "))]
        for batch in batches:
            yield pd.DataFrame([(row[0], *record) for row in batch.itertuples(index=False)
                                for record in derived_records(*row[1:])], columns=names)

    kind = responses.schema[key].dataType.simpleString()
    return (responses.select(key, "record_id", "target_uri", "warc_date", "message")
            .mapInPandas(derive, f"{key} {kind}, {SCHEMA}"))
