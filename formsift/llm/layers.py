"""Decode one layer of encoding from bytes while mapping each decoded byte back to its source span."""

import base64
import bz2
import heapq
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Streams are decompressed in windows of about this size, each overlapping the end of the previous window.
WINDOW_BYTES = 4 << 20
OVERLAP_BYTES = 256 << 10

_PERCENT = re.compile(rb"%[0-9A-Fa-f]{2}")

# Matches backslash escapes, character entities, and UTF-8 encoded full-width ASCII and invisible characters.
# NUL bytes count as invisible, which converts UTF-16 encoded ASCII to plain ASCII.
_UNICODE = re.compile(
    rb"\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|x[0-9A-Fa-f]{2}|[\\/\"'nrt])"
    rb"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon);"
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
    rb"|\x00\x00*|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
)
_CONTROLS = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}

# Sixteen base64 characters encode twelve bytes, the length of the shortest secret including its name.
_BASE64 = re.compile(rb"[\w+/-]{16,}")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
_WRAPPED_LINE = re.compile(rb"\n(?<=[\w+/]{60}\n)|\r\n(?<=[\w+/]{60}\r\n)")

# A secret spans up to three words, as in "token = x", so an escape can affect at most two words beyond its own.
_CONTEXT_WORD = re.compile(rb"[^\s,()<>\[\]!?|]*+")
_CONTEXT = re.compile(
    rb"%s(?:[\s,()<>\[\]!?|]++%s){0,2}" % (_CONTEXT_WORD.pattern, _CONTEXT_WORD.pattern)
)

# Word boundaries are meaningless in escaped binary data, so escapes within this distance are always decoded together.
_CONTEXT_BYTES = 64

# Magic bytes that identify each compression format.
_FORMAT_BY_MAGIC_BYTE = {
    b"\x1f": "gzip",
    b"x": "zlib",
    b"B": "bzip2",
    b"\xfd": "xz",
    b"(": "zstd",
}
_COMPRESSION_MAGIC = re.compile(
    rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00|\(\xb5\x2f\xfd"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, wbits=31),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}

# Except with bzip2, an input chunk this small cannot decompress to more than a few megabytes.
_INPUT_CHUNK_BYTES = 128


class DecodedLayer(NamedTuple):
    """Decoded bytes. ``origin`` maps a decoded byte's position to its source span in the encoded input.

    ``is_cut`` marks a non-final window of a stream, and ``ran_out`` marks the last window of a truncated stream.
    """

    encoding: str
    data: bytes
    origin: Callable[[int], Span]
    is_cut: bool = False
    ran_out: bool = False


def _decode_escape(escape: bytes) -> bytes:
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if escape.startswith(rb"\x"):
        return bytes([int(escape[2:], 16)])
    if escape.startswith((rb"\u", rb"\U")):
        return chr(int(escape[2:].strip(b"{}"), 16)).encode(errors="replace")
    if escape.startswith(b"\\"):
        return _CONTROLS.get(escape[1:], escape[1:])
    normalized = unicodedata.normalize("NFKC", escape.decode())
    return normalized.encode() if normalized.isprintable() else b""


_ESCAPES = {
    "url": (_PERCENT, lambda escape: bytes([int(escape[1:], 16)])),
    "unicode": (_UNICODE, _decode_escape),
    "wrapped lines": (_WRAPPED_LINE, lambda _: b""),
}


def _find_escaped_regions(data: bytes) -> Iterator[Span]:
    """Yield the span of each cluster of escapes of any type, including the surrounding context words."""
    start, end, reversed_data = 0, None, None
    for escape in heapq.merge(
        *(pattern.finditer(data) for pattern, _ in _ESCAPES.values()),
        key=lambda match: match.start()
    ):
        if end is None or escape.start() > end:
            if end is not None:
                yield start, end
            reversed_data = reversed_data or data[::-1]
            start = (
                len(data)
                - _CONTEXT.match(reversed_data, len(data) - escape.start()).end()
            )
            end = 0
            last_word_end = 0
        if escape.end() >= last_word_end:
            # Measure the context from the end of a word so that a long word is scanned only once.
            last_word_end = _CONTEXT_WORD.match(
                data, escape.end() + _CONTEXT_BYTES
            ).end()
            end = _CONTEXT.match(data, last_word_end + _CONTEXT_BYTES).end()
    if end is not None:
        yield start, end


def _unescape_region(
    encoding: str, data: bytes, region: Span
) -> Iterator[DecodedLayer]:
    """Yield the region with its escapes of the given encoding decoded, or nothing if it has none."""
    # Literal segments and escapes alternate; track their boundaries in both the decoded and the source bytes.
    decoded = bytearray()
    decoded_offsets = array("q", [0])
    source_offsets = array("q", region[:1])
    pattern, decode = _ESCAPES[encoding]
    for escape in pattern.finditer(data, *region):
        for segment in (data[source_offsets[-1] : escape.start()], decode(escape[0])):
            decoded += segment
            decoded_offsets.append(len(decoded))
        source_offsets.extend(escape.span())

    def get_source_span(position: int) -> Span:
        index = bisect_right(decoded_offsets, position) - 1
        start = source_offsets[index] + position - decoded_offsets[index]
        return (
            (source_offsets[index], source_offsets[index + 1])
            if index % 2
            else (start, start + 1)
        )

    if len(source_offsets) > 1:
        yield DecodedLayer(
            encoding,
            bytes(decoded) + data[source_offsets[-1] : region[1]],
            get_source_span,
        )


def _base64_source_span(start: int, position: int) -> Span:
    return start + position * 4 // 3, start + position * 4 // 3 + 2


def _decode_base64_runs(data: bytes) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, since a payload may follow other letters with no delimiter."""
    for run in _BASE64.finditer(data):
        for offset in range(4):
            encoded = run[0][offset:].translate(_URL_SAFE)
            decoded = base64.b64decode(encoded + b"A" * (-len(encoded) % 4))[
                : len(encoded) * 3 // 4
            ]
            yield DecodedLayer(
                "base64", decoded, partial(_base64_source_span, run.start() + offset)
            )


def _decompress_chunks(
    encoding: str, stream: memoryview, bytewise_start: int
) -> Iterator[tuple[bytes, int, bool]]:
    """Yield each decompressed chunk, the input bytes consumed so far, and whether the input ended prematurely."""
    decompressor = _DECOMPRESSORS[encoding]()
    limit_args = (WINDOW_BYTES,) if encoding == "bzip2" else ()
    for start, end in pairwise(
        chain(
            range(0, bytewise_start, _INPUT_CHUNK_BYTES),
            range(bytewise_start, len(stream) + 1),
        )
    ):
        chunk = decompressor.decompress(stream[start:end], *limit_args)
        while limit_args and not (decompressor.eof or decompressor.needs_input):
            yield chunk, end, False
            chunk = decompressor.decompress(b"", *limit_args)
        yield chunk, end - len(decompressor.unused_data), end == len(
            stream
        ) and not decompressor.eof
        if decompressor.eof:
            return


def _decompress_until_error(
    encoding: str, stream: memoryview
) -> Iterator[tuple[bytes, int, bool]]:
    """Run ``_decompress_chunks`` up to any corruption, retrying byte by byte so a bad checksum loses no output."""
    consumed, corruption_errors = 0, (
        OSError,
        zlib.error,
        lzma.LZMAError,
        zstandard.ZstdError,
    )
    try:
        for chunk, consumed, is_truncated in _decompress_chunks(
            encoding, stream, len(stream)
        ):
            yield chunk, consumed, is_truncated
    except corruption_errors:
        with suppress(*corruption_errors):
            yield from (
                result
                for result in _decompress_chunks(encoding, stream, consumed)
                if result[1] > consumed
            )


def _decompress_windows(
    encoding: str, data: bytes, start: int
) -> Iterator[DecodedLayer]:
    window, consumed, is_truncated = bytearray(), 0, False
    for chunk, next_consumed, is_truncated in _decompress_until_error(
        encoding, memoryview(data)[start:]
    ):
        if len(window) >= WINDOW_BYTES:
            yield DecodedLayer(
                encoding,
                bytes(window),
                lambda _, end=start + consumed: (start, end),
                is_cut=True,
            )
            del window[:-OVERLAP_BYTES]
        window += chunk
        consumed = next_consumed
    yield DecodedLayer(
        encoding,
        bytes(window),
        lambda _: (start, start + consumed),
        ran_out=is_truncated,
    )


def iter_compressed_streams(data: bytes) -> Iterator[Iterator[DecodedLayer]]:
    """Yield each stream's lazily decompressed windows. A byte's source span covers the stream consumed so far."""
    return (
        _decompress_windows(_FORMAT_BY_MAGIC_BYTE[header[0][:1]], data, header.start())
        for header in _COMPRESSION_MAGIC.finditer(data)
    )


def unwrap(data: bytes) -> Iterator[DecodedLayer]:
    """Yield every layer produced by a single unescaping or base64 decoding step on ``data``."""
    for region in _find_escaped_regions(data):
        for encoding in _ESCAPES:
            yield from _unescape_region(encoding, data, region)
    yield from _decode_base64_runs(data)
