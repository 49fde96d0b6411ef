"""Decode page text from a raw HTTP payload, handling compression and charset detection."""

import codecs
import re
import zlib
from contextlib import suppress

import pyarrow as pa

# Payloads that decompress beyond this size are reported as errors, so a decompression bomb cannot crash the job.
MAX_PAGE_BYTES = 256 << 20

_CHUNK_BYTES = 1 << 20

# Maps HTTP Content-Encoding values to Arrow codec names.
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}

# Charsets that browsers decode as a superset of the declared one.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}

_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_META_CHARSET = re.compile(rf"<meta\s[^>]*?{_CHARSET.pattern}", _CHARSET.flags)

# A meta charset declaration must appear within this many bytes of the start of the page.
_META_BYTES = 1024


def _decompress_payload(payload: bytes, encoding: str, limit: int) -> bytes:
    """Decompress one layer of content encoding, stopping soon after ``limit`` bytes of output."""
    if encoding == "deflate":
        # Some servers omit the zlib wrapper that the standard requires.
        has_zlib_header = payload[0] & 15 == 8 and int.from_bytes(payload[:2]) % 31 == 0
        stream = zlib.decompressobj(
            zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
        )
        decompressed = stream.decompress(payload, limit + 1)
        if len(decompressed) <= limit and not stream.eof:
            raise EOFError
        return decompressed
    stream = pa.CompressedInputStream(pa.BufferReader(payload), _CODECS[encoding])
    decompressed = bytearray()
    while len(decompressed) <= limit and (chunk := stream.read(_CHUNK_BYTES)):
        decompressed += chunk
    return bytes(decompressed)


def _decode_body(body: bytes, content_type: str) -> str:
    bom_charsets = [
        charset for bom, charset in _BOM_ENCODINGS.items() if body.startswith(bom)
    ]
    meta_charsets = _META_CHARSET.findall(body[:_META_BYTES].decode("latin-1"))
    # Ignore UTF-16 declarations: a page whose meta tag is readable as ASCII cannot be UTF-16.
    meta_charsets = [
        charset for charset in meta_charsets if not charset.lower().startswith("utf-16")
    ]
    for charset in (*_CHARSET.findall(content_type), *bom_charsets, *meta_charsets):
        with suppress(LookupError, ValueError):
            name = codecs.lookup(charset).name
            return body.decode(_CHARSET_SUPERSETS.get(name, name), "replace")
    with suppress(UnicodeDecodeError):
        return body.decode()
    return body.decode("cp1252", "replace")


def decode_page_text(
    payload: bytes | None,
    content_type: str | None,
    content_encoding: str | None,
    limit: int = MAX_PAGE_BYTES,
) -> tuple[bytes | None, str | None]:
    """Return ``(utf8_text, None)``, or ``(None, error)`` with "no payload", "unknown encoding", "damaged" or "too large".

    Uses the first recognized charset from the content type, a byte order mark or a ``meta`` element, in that order.
    Falls back to UTF-8 if the bytes are valid UTF-8, and to Windows-1252 otherwise. Invalid bytes become U+FFFD.
    """
    if payload is None:
        return None, "no payload"
    encodings = [
        encoding
        for encoding in re.findall(r"[^,\s]+", (content_encoding or "").lower())
        if encoding != "identity"
    ]
    for encoding in reversed(encodings):
        if encoding not in (*_CODECS, "deflate"):
            return None, "unknown encoding"
        try:
            payload = payload and _decompress_payload(payload, encoding, limit)
        except (EOFError, OSError, zlib.error):
            return None, "damaged"
        if len(payload) > limit:
            return None, "too large"
    return _decode_body(payload, content_type or "").encode(errors="replace"), None
