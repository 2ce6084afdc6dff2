"""WARC derivatives: a metadata and a plain-text conversion record for every response record.

Both new records name the response they come from in ``WARC-Refers-To`` and keep its
target URI, date and payload digest. The metadata record holds the response's HTTP
headers, title and links; the conversion record holds its readable text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleamart.llm.tables import readable

# An element without its end tag runs to the end of the page. A head may lack its end tag, so
# what stands in it is hidden piece by piece; the values of its tags may hold a ">".
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>|<(script|style|template|noscript|svg|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(?:meta|link|base)(?=[\s/>])(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_BREAKING = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p"
    r"|pre|section|table|td|th|tr|ul)(?=[\s/>])[^>]*(?:>|\Z)",
    re.I,
)
_INLINE = re.compile(r"</?[a-zA-Z][^>]*(?:>|\Z)")
_SPACES = re.compile(r"[^\S\n]+")
_LINE_ENDS = re.compile(r" ?\n[ \n]*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.S | re.I)
_ORIGIN = re.compile(r"https?://[^/?#]+")
_CHUNK = re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r?\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

RECORD_FIELDS = (
    "record_id STRING, record_type STRING, refers_to STRING, target_uri STRING, date STRING, "
    "content_type STRING, source_payload_digest STRING, block_digest STRING, block BINARY, record BINARY"
)


def page_text(page: str) -> str:
    """Readable text of an HTML page: one line per block element, entities resolved."""
    text = _HIDDEN.sub(" ", page).replace("\n", " ")
    text = html.unescape(_INLINE.sub("", _BREAKING.sub("\n", text)))
    return _LINE_ENDS.sub("\n", _SPACES.sub(" ", text)).strip()


def page_links(page: str, base: str) -> list[str]:
    """Distinct absolute link targets in page order; targets that cannot be resolved stay as written."""
    found, origin = {}, _ORIGIN.match(base)
    for match in _LINK.finditer(page):
        target = html.unescape(next(g for g in match.groups() if g is not None)).strip()
        if origin and target[:1] == "/" and target[1:2] != "/" and "/." not in target:
            target = origin[0] + target  # most links; the general rules take ten times as long
        else:
            try:
                target = urljoin(base, target)
            except ValueError:
                pass
        found[" ".join(target.split())] = None
    return [x for x in found if x]


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(block: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """HTTP header fields and payload; a block without a blank line is all payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return [], block
    fields = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon], payload


def join_chunks(body: bytes) -> bytes:
    """The body that was sent in chunks, as far as they are whole; one that was not stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) or body


def unpack(headers: list[tuple[str, str]], payload: bytes) -> bytes:
    """The payload without its transfer and content codings; empty if one of them is not known here."""
    fields = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in fields.get("transfer-encoding", ""):
        payload = join_chunks(payload)
    for coding in reversed(fields.get("content-encoding", "").replace(" ", "").split(",")):
        if coding in ("gzip", "x-gzip", "deflate"):
            for kind in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)[: 2 if coding == "deflate" else 1]:
                try:
                    payload = zlib.decompressobj(kind).decompress(payload)
                    break
                except zlib.error:  # deflate without a header, or a body that was stored unpacked
                    continue
        elif coding not in ("", "identity"):
            return b""
    return payload


def decode(payload: bytes, content_type: str) -> str:
    charset = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(charset[1] if charset else "utf-8", errors="replace")
    except LookupError:
        return payload.decode("utf-8", errors="replace")


def build_record(kind: str, source: dict, content_type: str, block: bytes) -> dict:
    """One derived record with its serialised form (version line, header, blank line, block)."""
    seed = f"{kind} {source['record_id']} {source['target_uri']} {source['payload_digest']}"
    record = {
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, seed)}>",
        "record_type": kind,
        "refers_to": source["record_id"],
        "target_uri": source["target_uri"],
        "date": source["date"],
        "content_type": content_type,
        "source_payload_digest": source["payload_digest"],
        "block_digest": digest(block),
        "block": block,
    }
    fields = (
        ("WARC-Type", kind),
        ("WARC-Record-ID", record["record_id"]),
        ("WARC-Refers-To", record["refers_to"]),
        ("WARC-Target-URI", record["target_uri"]),
        ("WARC-Date", record["date"]),
        ("WARC-Source-Payload-Digest", record["source_payload_digest"]),
        ("WARC-Block-Digest", record["block_digest"]),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    )
    head = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields if value is not None)
    record["record"] = f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
    return record


def derive(source: dict) -> Iterator[dict]:
    """The metadata and the conversion record of one response."""
    headers, payload = split_response(source["block"] or b"")
    source = source | {"payload_digest": source["payload_digest"] or digest(payload)}
    content_type = next((v for k, v in headers if k.lower() == "content-type"), "")
    page = decode(unpack(headers, payload), content_type)
    markup = "html" in content_type.lower() or (not content_type and "<" in page)
    title = _TITLE.search(page) if markup else None
    lines = [f"http-{name.lower()}: {value}" for name, value in headers]
    lines += [f"title: {' '.join(html.unescape(title[1]).split())}"] if title else []
    lines += [f"outlink: {link}" for link in page_links(page, source["target_uri"] or "")] if markup else []
    yield build_record("metadata", source, "application/warc-fields", "".join(f"{x}\r\n" for x in lines).encode("utf-8", "replace"))
    text = page_text(page) if markup else page
    yield build_record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace"))


def derivatives(responses: DataFrame) -> DataFrame:
    """Two rows per response row: its ``metadata`` and its ``conversion`` record.

    ``responses`` has record_id, target_uri, date, payload_digest (all STRING) and block
    (BINARY: HTTP header and payload). Other columns are passed through, save those named
    like a field of the new records. A missing digest is computed, other missing fields
    are left out of the new records, and a missing block counts as empty. Bodies packed as gzip
    or deflate are unpacked; one in another coding gives no text. New record ids
    derive from the source's, so a rerun gives the same ones, and repeated rows too.
    """
    fields = T.StructType.fromDDL(RECORD_FIELDS)
    needed = ["record_id", "target_uri", "date", "payload_digest", "block"]
    others = [c for c in responses.columns if c not in needed and c not in fields.names]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(needed).to_pylist()
            # A few hundred pages at a time, as each becomes two records that hold their text twice.
            for start in range(0, len(rows), 250):
                derived = [record for row in rows[start : start + 250] for record in derive(row)]
                kept = batch.select(others).slice(start, 250)
                kept = kept.take(pa.array([i // 2 for i in range(len(derived))], pa.int64()))
                columns = [pa.array([d[f.name] for d in derived], pa.binary() if f.name in ("block", "record") else pa.string()) for f in fields]
                yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*others, *fields.names])

    schema = T.StructType([*(T.StructField(c, responses.schema[c].dataType) for c in others), *fields])
    return responses.select(*others, *(F.col(c) if c == "block" else readable(c).alias(c) for c in needed)).mapInArrow(convert, schema)
