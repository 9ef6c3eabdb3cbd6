"""Derive metadata and plain-text records from the response records of a web archive.

Records are rows: ``headers``, a map of the WARC header fields, and ``block``,
the record's content. Each response gives a ``metadata`` record and, if it
holds text, a ``conversion`` record with that text. They name the response in
``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``. Identifiers follow from
the response's, so a repeated run makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS = "headers map<string,string>, block binary"

#: The order of header fields in a written record; others follow by name.
FIELD_ORDER = ("WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Refers-To", "WARC-Concurrent-To",
               "WARC-Payload-Digest", "WARC-Block-Digest", "Content-Type", "Content-Length")

#: Comments, elements that are not shown, and tags. One that never ends takes the rest, so a page is read once.
_MARKUP = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)"
                     r"|</?([a-z][a-z0-9]*)[^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)")
#: Elements that begin and end a line.
_BLOCKS = frozenset("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 section article header footer nav title blockquote pre".split())
_TITLE = re.compile(r"(?is)<title\b[^>]*(?:>|\Z)(.*?)(</title\s*>|\Z)")
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_TEXT_TYPE = re.compile(r"text/.+|(?:application|image)/(?:.+\+)?xml|application/(?:.+\+)?json|application/(?:x-)?javascript")
#: Packed bytes that are unpacked at a time; a fault loses no more than what these would give.
STEP = 4096
_CHARSET = re.compile(r"(?i)charset=[\"']?([\w.:-]+)")


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields and payload of an HTTP message; all is payload if it has no head."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(n.strip(), v.strip()) for n, colon, v in (x.partition(":") for x in lines) if colon], payload


def _without_chunks(payload: bytes) -> bytes:
    """The content of a chunked body, up to a fault; a body that does not begin with a chunk is left as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(payload, at):
        length = int(size[1], 16)
        parts.append(payload[size.end():size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if at else payload


def _unpacked(payload: bytes, bits: int) -> bytes:
    """What can be unpacked before the end or a fault."""
    parts = []
    while payload:
        stream = zlib.decompressobj(bits)
        try:
            for at in range(0, len(payload), STEP):
                parts.append(stream.decompress(payload[at:at + STEP]))
                if stream.eof:
                    break
        except zlib.error:
            break
        payload = stream.unused_data + payload[at + STEP:] if stream.eof else b""
    return b"".join(parts)


def decode_body(payload: bytes, encodings: str) -> bytes | None:
    """``payload`` without its content encodings; null if one of them is unknown.

    Archives may hold bodies that were unpacked and kept their header. Those stay as they are.
    """
    for name in reversed([e.strip().lower() for e in encodings.split(",") if e.strip()]):
        if name in ("gzip", "x-gzip"):
            payload = _unpacked(payload, 31) if payload.startswith(b"\x1f\x8b") else payload
        elif name == "deflate":
            payload = _unpacked(payload, 15) or _unpacked(payload, -15) or payload
        elif name != "identity":
            return None
    return payload


def holds_text(payload: bytes, content_type: str) -> bool:
    """Whether the type is one of text; without a type, whether the payload has no zero byte."""
    mime = content_type.partition(";")[0].strip().lower()
    return bool(_TEXT_TYPE.fullmatch(mime)) if mime else b"\0" not in payload


def decode_payload(payload: bytes, content_type: str) -> str:
    """The payload as text, by the charset that the header or the page's head names, else as UTF-8."""
    named = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _blank(markup: re.Match) -> str:
    """What stands in the text for a piece of markup."""
    if markup[2]:
        return "\n" if markup[2].lower() in _BLOCKS else ""
    return " " if markup[1] or markup[0].startswith("<!--") else ""


def page_title(page: str) -> str:
    found = _TITLE.search(page)
    return " ".join(html.unescape(_MARKUP.sub("", found[1])).split()) if found and found[2] else ""


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block of it."""
    text = html.unescape(_MARKUP.sub(_blank, page))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def derive(headers: dict[str, str], block: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The metadata record of a response record, after a conversion record if the response holds text."""
    status, fields, payload = split_response(block)
    given = {n.lower(): v for n, v in reversed(fields)}
    if "chunked" in given.get("transfer-encoding", "").lower():
        payload = _without_chunks(payload)
    content_type = given.get("content-type", "")
    body = decode_body(payload, given.get("content-encoding", ""))
    source = headers.get("WARC-Record-ID") or record_id(headers.get("WARC-Target-URI") or "", sha1_digest(block))
    own = {kind: record_id(source, kind) for kind in ("conversion", "metadata")}
    digest = headers.get("WARC-Payload-Digest") or sha1_digest(payload)
    about = [("source-payload-digest", digest), ("source-block-digest", headers.get("WARC-Block-Digest") or sha1_digest(block))]
    contents = []
    if body is not None and holds_text(body, content_type):
        page = decode_payload(body, content_type)
        marked_up = "html" in content_type.lower() or "xml" in content_type.lower() or not content_type
        text = (plain_text(page) if marked_up else page).encode()
        about += [("conversion-block-digest", sha1_digest(text)), ("title", page_title(page) if marked_up else "")]
        contents.append(("conversion", text, "text/plain; charset=utf-8"))
    about += [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in fields)]
    contents.append(("metadata", "".join(f"{n}: {v}\r\n" for n, v in about if v).encode(), "application/warc-fields"))
    made = []
    for kind, content, mime in contents:
        kept = {n: headers[n] for n in ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address") if headers.get(n)}
        if len(contents) > 1:
            kept["WARC-Concurrent-To"] = own["metadata" if kind == "conversion" else "conversion"]
        made.append(({**kept, "WARC-Type": kind, "WARC-Record-ID": own[kind], "WARC-Refers-To": source,
                      "WARC-Block-Digest": sha1_digest(content), "Content-Type": mime,
                      "Content-Length": str(len(content))}, content))
    return made


def derivatives(records: DataFrame) -> DataFrame:
    """``headers, block``: a metadata record for each response record, and a conversion record if it holds text.

    Chunked, gzip and deflate bodies are decoded first, up to a fault if they
    have one. Types other than text, and unknown encodings, give no conversion.
    Records of other types give none. A response without an identifier gets one
    from its address and content; one without a digest has it computed. A null
    block counts as empty, a null header map as a record that is no response.
    Other columns are not kept. Equal responses give equal records.
    """
    responses = records.filter(F.col("headers")["WARC-Type"] == "response").select(
        F.map_entries("headers").alias("headers"), F.coalesce("block", F.lit(b"")).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [r for headers, block in zip(batch.column(0), batch.column(1), strict=True)
                    for r in derive({e["key"]: e["value"] for e in headers.as_py()}, block.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(h.items()) for h, _ in made], pa.map_(pa.string(), pa.string())),
                 pa.array([b for _, b in made], pa.binary())], names=["headers", "block"])

    return responses.mapInArrow(run, RECORDS)


def as_warc(headers: Column, block: Column) -> Column:
    """A record as in a WARC file, without the two line ends that close it; the block must be UTF-8."""
    fields = F.sort_array(F.transform(F.map_entries(headers), lambda e: F.struct(
        F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, FIELD_ORDER)), e["key"]), F.lit(0)),
                   F.lit(len(FIELD_ORDER) + 1)).alias("at"),
        F.concat(e["key"], F.lit(": "), F.coalesce(e["value"], F.lit("")), F.lit("\r\n")).alias("line"))))
    return F.concat(F.lit("WARC/1.1\r\n"), F.array_join(F.transform(fields, lambda f: f["line"]), ""), F.lit("\r\n"),
                    F.decode(block, "UTF-8"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write text records as gzipped WARC files, one for each task."""
    (records.select(as_warc(F.col("headers"), F.col("block")).alias("record")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))
