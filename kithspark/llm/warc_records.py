"""Encoding and decoding of individual WARC 1.1 records and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import uuid
import zlib
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from kithspark.llm.zip_files import ArchiveError

GZIP_BITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"
COMPRESSION_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Capture(NamedTuple):
    """A compressed WARC record and its index metadata."""

    data: bytes
    url: str
    digest: str
    is_revisit: bool


def target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is safe in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri(url)} {digest}').urn}>"


def encode(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    time: datetime,
    original: dict | None,
) -> Capture:
    """Encode a response record, or a revisit record if ``original`` (``page_id`` and ``url``) is given."""
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    date = format_warc_date(time)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_head.encode() + BLANK_LINE + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    record = BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    data = zlib.compress(record, COMPRESSION_LEVEL, GZIP_BITS)
    return Capture(data, headers["WARC-Target-URI"], digest, bool(original))


def decode(data: bytes) -> dict:
    """Parse a plain or gzipped record into ``headers`` (lowercased names), ``http_head`` and ``payload``.

    The payload is returned as sent: transfer and content encodings are not decoded.
    """
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_BITS)
    warc_head, _, body = data.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_head.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("no whole WARC record")
    block = body[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return {"headers": headers, "payload": block}
    http_head, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return {
        "headers": headers,
        "http_head": http_head.decode("latin-1"),
        "payload": b"".join(payload),
    }


def format_warc_date(time: datetime) -> str:
    """Format a UTC timestamp for a WARC header."""
    return f"{time.isoformat(timespec='seconds')}Z"


def format_index_line(
    capture: Capture, time: datetime, file_name: str, offset: int
) -> bytes:
    """Format a CDXJ line. The key is the URL with its host reversed, so sorting groups lines by site."""
    host, path = re.fullmatch(
        r"(?:[^/]*://)?([^/?#]*)(.*)", capture.url.lower()
    ).groups()
    fields = {
        "url": capture.url,
        "mime": "warc/revisit" if capture.is_revisit else "text/html",
        "status": "200",
        "digest": capture.digest,
        "length": str(len(capture.data)),
        "offset": str(offset),
        "filename": file_name,
    }
    key = f"{','.join(reversed(host.split('.')))}){path or '/'}"
    return f"{key} {time:%Y%m%d%H%M%S} {json.dumps(fields)}\n".encode()


def parse_index_line(line: bytes) -> dict:
    """Parse a CDXJ line into ``url``, ``timestamp``, ``mime``, ``filename``, ``offset`` and ``length``."""
    try:
        _, timestamp, json_text = line.decode().split(" ", 2)
        fields = json.loads(json_text)
        byte_range = {name: int(fields[name]) for name in ("offset", "length")}
        metadata = {
            name: str(fields.get(name, "")) for name in ("url", "mime", "filename")
        }
    except (ValueError, KeyError, TypeError, OverflowError) as error:
        raise ArchiveError(f"bad index line: {line[:200]!r}") from error
    return {"timestamp": timestamp, **metadata, **byte_range}
