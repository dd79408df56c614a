"""WARC derivatives: metadata and plain-text records for every captured response.

Each response record yields a `metadata` record (title, outgoing links, source headers) and a
`conversion` record (the page as plain text).  Both refer to the response by its record id,
keep its target address and date, and carry digests of their own block and of the source's
payload.  Record ids are derived from the source's, so a task that runs again writes the same.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.texts import chunks

#: The rest of a tag.  It always matches, as a tag that is never closed goes on to the end of the
#: page, so that no text is searched twice.
_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template)\b" + _TAG + r".*?(?:</\1\s*>|$)", re.S | re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|title|head|body|nav|article|section|header|footer|blockquote|pre|hr|dt|dd|form|option)\b" + _TAG, re.I)
_ANY_TAG = re.compile(r"<[a-zA-Z/!?]" + _TAG)
_TITLE = re.compile(r"<title\b" + _TAG + r"(.*?)(?:</title|$)", re.S | re.I)
_LINK = re.compile(r"<a(?=\s)" + _TAG, re.I)
_BASE = re.compile(r"<base(?=\s)" + _TAG, re.I)
_HREF = re.compile(r"""(?<![^\s"'/])href\s*+=\s*+(?:"([^"]*)|'([^']*)|([^\s>"']+))""", re.I)
_ROOT = re.compile(r"https?://[^/?#\s]+")
_SIMPLE = re.compile(r"[^?#;\s]*").fullmatch
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "content_length long, block_digest string, source_payload_digest string, block string")
_ARROW = pa.schema([(part.split()[0], pa.int64() if part.endswith("long") else pa.string()) for part in SCHEMA.split(", ")])


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC files label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of a stored HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (x.partition(":") for x in lines) if name.strip()], payload


def _unchunked(data: bytes) -> bytes:
    """The body of a chunked transfer; what is not chunked stays as it is."""
    parts, at = [], 0
    while line := _CHUNK.match(data, at):
        size = int(line[1], 16)
        parts.append(data[line.end():line.end() + size])
        at = line.end() + size + 2
        if not size:
            break
    return b"".join(parts) if at else data


def body(headers: list[tuple[str, str]], payload: bytes) -> bytes:
    """The page as it was before transfer: chunks joined, gzip and deflate undone.

    Of damaged data the readable start counts.  Other encodings give an empty page."""
    coded = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in coded.get("transfer-encoding", ""):
        payload = _unchunked(payload)
    for coding in reversed([x.strip() for x in coded.get("content-encoding", "").split(",")]):
        if coding in ("", "identity"):
            continue
        if coding not in ("gzip", "x-gzip", "deflate"):
            return b""
        if coding != "deflate" and payload[:2] != b"\x1f\x8b":  # stored without its encoding
            continue
        bare = coding == "deflate" and payload[:1] != b"\x78"  # some servers leave out the header
        payload = _inflated(payload, -15 if bare else 47)
    return payload


def _inflated(data: bytes, window_bits: int) -> bytes:
    out, at, part = [], 0, zlib.decompressobj(window_bits)
    while at < len(data):
        piece = data[at:at + (1 << 16)]
        try:
            out.append(part.decompress(piece))
        except zlib.error:
            break
        at += len(piece) - len(part.unused_data)
        if part.eof:  # more compressed members may follow
            part = zlib.decompressobj(window_bits)
    return b"".join(out)


def plain_text(page: str) -> str:
    """What a reader sees: no markup, scripts or comments; a line per block."""
    text = _ANY_TAG.sub("", _BLOCK.sub("\n", _HIDDEN.sub(" ", page).replace("\r", " ").replace("\n", " ")))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join([line for line in lines if line])


def _href(tag: str) -> str | None:
    match = _HREF.search(tag)
    return html.unescape(match[match.lastindex]).strip() if match else None


def links(page: str, address: str) -> list[str]:
    """Absolute addresses that the page links to, each once, in order."""
    seen = _HIDDEN.sub(" ", page)
    base = next(filter(None, (_href(tag[0]) for tag in _BASE.finditer(seen))), None)
    address = base or address
    root = _ROOT.match(address)
    found = {}
    for tag in _LINK.finditer(seen):
        target = _href(tag[0])
        if target is None:
            continue
        if root and target[:1] == "/" and target[1:2] not in ("/", "") and "/." not in target and _SIMPLE(target):
            found[root[0] + target] = None
            continue
        try:
            found[urljoin(address, target)] = None
        except ValueError:  # not an address
            found[target] = None
    return [x for x in found if x]


def _one_line(text: str) -> str:
    return " ".join(text.split())


def _derive(batches):
    for batch in chunks(batches, "block"):
        out = []
        for row in batch.to_pylist():
            status, headers, payload = split_response(row["block"] or b"")
            source, address = row["record_id"] or "", row["target_uri"] or ""
            charset = _CHARSET.search(next((v for k, v in headers if k.lower() == "content-type"), ""))
            content = body(headers, payload)
            try:
                page = content.decode(charset[1] if charset else "utf-8", "replace")
            except LookupError:  # a character set that nobody knows
                page = content.decode("utf-8", "replace")
            title = _TITLE.search(page)
            fields = [("http-status", status), *[("http-header", f"{k}: {v}") for k, v in headers]]
            if title:
                fields.append(("title", html.unescape(title[1])))
            fields += [("outlink", x) for x in links(page, address)]
            blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields)),
                      "conversion": ("text/plain; charset=utf-8", plain_text(page))}
            for kind, (content_type, block) in blocks.items():
                data = block.encode("utf-8", "replace")
                out.append({"warc_type": kind, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {address}')}>",
                            "refers_to": row["record_id"], "target_uri": row["target_uri"], "date": row["date"], "content_type": content_type,
                            "content_length": len(data), "block_digest": digest(data), "source_payload_digest": row["payload_digest"] or digest(payload),
                            "block": data.decode()})
        yield pa.RecordBatch.from_pylist(out, schema=_ARROW)


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records per row of `responses` (record_id, target_uri, date, block, payload_digest).

    block: the stored HTTP response as bytes.  payload_digest: the one that the source record
    carries; where it is null, or the column is missing, the payload's digest is taken.  A null or empty block gives an empty text and
    a metadata record without headers; null ids, addresses and dates stay null.  Bytes that
    the declared character set can't read become U+FFFD.  Repeated rows give repeated records
    with the same ids; further columns are not read.
    """
    given = responses.select(F.col("record_id").cast("string"), F.col("target_uri").cast("string"), F.col("date").cast("string"), F.col("block").cast("binary"),
                             (F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)).cast("string").alias("payload_digest"))
    return given.mapInArrow(_derive, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC 1.1 files, one per partition."""
    def header(name: str, column: str):
        return F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n"))).otherwise("")

    text = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", "warc_type"), header("WARC-Record-ID", "record_id"), header("WARC-Date", "date"),
        header("WARC-Refers-To", "refers_to"), header("WARC-Target-URI", "target_uri"), header("WARC-Block-Digest", "block_digest"),
        header("WARC-Source-Payload-Digest", "source_payload_digest"), header("Content-Type", "content_type"),
        header("Content-Length", "content_length"), F.lit("\r\n"), F.col("block"))
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
