"""Read and write WARC 1.1 records (ISO 28500), one gzip member each for random access by offset."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that need no percent-encoding in a URI, besides letters, digits and "_.-~".
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(
    page: Mapping, payload: bytes, original: Mapping | None, compression_level: int
) -> bytes:
    """Serialize ``page`` as a gzipped response record, or as a revisit record if ``original`` is given.

    ``original`` is a page with the same payload. Both mappings have ``page_id``, ``url`` and ``date``.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip_member(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE, compression_level
    )


def gzip_member(content: bytes, compression_level: int = 1) -> bytes:
    """Compress ``content`` into a single gzip member."""
    return zlib.compress(content, compression_level, _GZIP_WBITS)


def read_records(archive: bytes) -> Iterator[dict]:
    """Yield an archive's response and revisit records. Raises ``ValueError`` if it is corrupt."""
    for offset, length, record in _iter_gzip_members(archive):
        fields, body = _parse_headers(record)
        record_type = fields.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = _parse_headers(body[: int(fields["content-length"])])
        expected_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if record_type == "revisit":
            payload = None
            size = _parse_optional_int(http_headers.get("content-length"))
            digest = expected_digest
        else:
            size = len(payload)
            digest = payload_digest(payload)
        if len(expected_digest) == len(digest) and expected_digest != digest:
            raise ValueError(f"The payload at byte {offset} does not match its digest.")
        yield {
            "url": fields["warc-target-uri"],
            "date": fields["warc-date"],
            "offset": offset,
            "length": length,
            "record_type": record_type,
            "page_id": _parse_optional_int(fields.get("page-id")),
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
        }


def _iter_gzip_members(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    view, offset = memoryview(archive), 0
    while offset < len(view):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = offset
        try:
            while not decompressor.eof and end < len(view):
                parts.append(decompressor.decompress(view[end : end + _READ_BYTES]))
                end = min(end + _READ_BYTES, len(view))
        except zlib.error as error:
            raise ValueError(f"The record at byte {offset} is damaged.") from error
        if not decompressor.eof:
            raise ValueError(f"The record at byte {offset} is cut off.")
        end -= len(decompressor.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _format_headers(start_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", _URI_SAFE_CHARS)


def _record_id(page: Mapping, digest: str) -> str:
    name = f"{page['url']} {page['date']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
