"""Encode and parse WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The standard profile URI for a revisit record whose payload is identical to the original's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 14


class Page(NamedTuple):
    """A captured page. ``date`` is in the form ``2024-01-31T12:00:00Z``."""

    page_id: int | None
    url: str | None
    date: str


class Capture(NamedTuple):
    """A parsed response or revisit record. For both types, the size and digest describe the full payload."""

    page_id: int | None
    url: str
    date: str
    record_type: str
    payload_bytes: int | None
    payload_digest: str
    refers_to: int | None
    offset: int
    length: int
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _encode_record(
        headers, b"software: panelcast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, digest: str, occurrence: int, original: Page | None
) -> bytes:
    """Build a response, or a revisit of ``original`` with no payload. ``occurrence`` distinguishes duplicate pages."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page.page_id, digest, occurrence),
        "WARC-Date": page.date,
        "WARC-Target-URI": percent_encode_url(page.url),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    if not original:
        return _encode_record(headers, http_header + _BLANK_LINE + payload)
    headers |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original.page_id, digest, 0),
        "WARC-Refers-To-Target-URI": percent_encode_url(original.url),
        "WARC-Refers-To-Date": original.date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _encode_record(headers, http_header + _BLANK_LINE)


def percent_encode_url(url: str | None) -> str:
    """Percent-encode all but printable ASCII so the URL cannot break a header line. Defaults to ``about:blank``."""
    return quote(url or "about:blank", safe=string.punctuation)


def read_captures(archive: BinaryIO) -> Iterator[Capture]:
    """Stream an archive's responses and revisits one record at a time. Raises an error if the archive is corrupt."""
    for offset, length, record in _iter_gzip_members(archive):
        version, headers, block = _parse_message(record)
        if not version.startswith("WARC/") or len(block) != int(
            headers["content-length"]
        ) + len(_BLANK_LINE):
            raise ValueError(
                f"The gzip member at byte {offset} is not one whole WARC record."
            )
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        _, http_headers, payload = _parse_message(block[: -len(_BLANK_LINE)])
        if headers["warc-type"] == "response":
            size = len(payload)
            digest = hashlib.sha256(payload).hexdigest()
        else:
            size = _parse_int(http_headers.get("content-length"))
            payload = None
            digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
        page = (
            _parse_int(headers.get("warc-page-id")),
            headers["warc-target-uri"],
            headers["warc-date"],
        )
        refers_to = _parse_int(headers.get("warc-refers-to-page-id"))
        yield Capture(
            *page,
            headers["warc-type"],
            size,
            digest,
            refers_to,
            offset,
            length,
            payload,
        )


def _encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        raw_header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_FORMAT
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into its first line, headers (keyed by lowercase name) and body."""
    raw_header, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = raw_header.decode(errors="replace").split("\r\n")
    headers = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in headers}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            parts.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)
