"""Serialize and parse WARC 1.1 (ISO 28500) records. Each record is a separate gzip member to allow random access."""

import base64
import gzip
import hashlib
import io
import re
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

# HTTP status and content type of every page record written by this module.
STATUS = 200
CONTENT_TYPE = "text/html; charset=utf-8"

# Standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD = re.compile(r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_STATUS = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_LEVEL = 4
_READ_BYTES = 1 << 13

# Maximum number of bytes a record may occupy beyond its declared Content-Length.
_HEAD_BYTES = 16 << 20


def _serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return {
        name.lower(): value
        for name, value in _HEADER_FIELD.findall(header.decode(errors="replace"))
    }, body


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    record = (
        _serialize_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use as a header value, preventing header injection through line breaks."""
    return quote(url or "about:blank", safe=string.punctuation)


def build_warcinfo_record(record_id: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
    }
    return _build_gzip_member(
        fields | {"Content-Type": "application/warc-fields"},
        b"software: formsift\r\nformat: WARC/1.1\r\n",
    )


def build_page_record(page: Mapping, date: str) -> tuple[bytes, str]:
    """Return a page's response record (a revisit if it has an ``original``) and its payload's SHA-1 hex digest."""
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha1(payload).digest()
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = _serialize_headers(
        f"HTTP/1.1 {STATUS} OK",
        {"Content-Type": CONTENT_TYPE, "Content-Length": len(payload)},
    )
    return (
        _build_gzip_member(
            fields, http_headers if original else http_headers + payload
        ),
        digest.hex(),
    )


def _parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is not one."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _parse_payload_digest(fields: Mapping[str, str]) -> str | None:
    algorithm, _, encoded = fields.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        encoded.lower()
        if len(encoded) == 40
        else base64.b32decode(encoded, casefold=True).hex()
    )


def _dechunk_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    A body that is not validly chunked is returned unchanged, because some crawlers dechunk it but keep the header.
    """
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        position = size_line.end() + size + len(b"\r\n")
    return body


def parse_record(record: bytes) -> dict | None:
    """Parse a decompressed response or revisit record. Returns None for other record types.

    For a response, the payload size and digest are computed from the dechunked payload. For a revisit, they are read
    from the headers.
    """
    fields, body = _parse_message(record)
    content_length = _parse_int64(fields.get("content-length"))
    if (
        not record.startswith(b"WARC/1.")
        or content_length is None
        or body[content_length:] != _BLANK_LINE
    ):
        raise ValueError("the gzip member is not one whole record")
    if fields.get("warc-type") not in (RESPONSE, REVISIT):
        return None
    http_headers, payload = (
        _parse_message(body[:content_length])
        if body.startswith(b"HTTP/")
        else ({}, body[:content_length])
    )
    page = {
        "page_id": _parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri", "").strip("<>"),
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to", "").strip("<>") or None,
        "status": (
            int(status_match[1]) if (status_match := _STATUS.match(body)) else None
        ),
        "content_type": http_headers.get("content-type"),
        "content_encoding": http_headers.get("content-encoding"),
        "fields": fields,
    }
    if page["record_type"] == REVISIT:
        return page | {
            "payload_bytes": _parse_int64(http_headers.get("content-length")),
            "payload_digest": _parse_payload_digest(fields),
        }
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        payload = _dechunk_body(payload)
    digest = hashlib.sha1(payload).hexdigest()
    return page | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def has_digest(record: Mapping, digest: str | None) -> bool:
    """Return whether ``digest`` is None or matches a parsed record's computed or declared digest.

    The two can differ because some crawlers hash the body before dechunking it.
    """
    return digest in (
        None,
        record["payload_digest"],
    ) or digest == _parse_payload_digest(record["fields"])


def _read_next_page(archive: BinaryIO) -> dict | None:
    """Parse the gzip member at the current position and seek to its end.

    Decompression stops shortly past the declared Content-Length, so an archive compressed as a single gzip member
    cannot exhaust memory.
    """
    decompressor = zlib.decompressobj(wbits=31)
    record = bytearray()
    content_length = 0
    while not decompressor.eof:
        if len(record) > _HEAD_BYTES + content_length:
            content_length = (
                _parse_int64(
                    _parse_message(record[:_HEAD_BYTES])[0].get("content-length")
                )
                or 0
            )
        if len(record) > _HEAD_BYTES + content_length or not (
            chunk := archive.read(_READ_BYTES)
        ):
            raise ValueError("the gzip member is not one whole record")
        record += decompressor.decompress(chunk)
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return parse_record(bytes(record))


def _find_next_member(archive: BinaryIO, offset: int, end: int) -> int:
    """Return the position of the next gzip magic number from ``offset``, or ``end`` if the search finds none."""
    for start in range(offset, end, _READ_BYTES):
        archive.seek(start)
        if (
            magic_index := archive.read(_READ_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return start + magic_index
    return end


def iter_index_entries(archive: BinaryIO, start: int, end: int) -> Iterator[dict]:
    """Yield index entries for the responses, revisits and corrupt (``DAMAGED``) spans that start in a byte range.

    Each entry has an ``offset`` and ``length``. A corrupt span ends at the next valid record, so only the affected
    records are lost. Other record types are yielded only if they extend past the range, and have no ``record_type``.
    """
    offset = last_valid_end = start
    while offset < end:
        archive.seek(offset)
        try:
            page = _read_next_page(archive)
        except (ValueError, zlib.error):
            offset = _find_next_member(archive, offset + 1, end)
            continue
        if last_valid_end < offset:
            yield {
                "record_type": DAMAGED,
                "offset": last_valid_end,
                "length": offset - last_valid_end,
            }
        if page or archive.tell() > end:
            yield (page or {}) | {
                "offset": offset,
                "length": archive.tell() - offset,
                "payload": None,
            }
        offset = last_valid_end = archive.tell()
    if last_valid_end < end:
        yield {
            "record_type": DAMAGED,
            "offset": last_valid_end,
            "length": end - last_valid_end,
        }
