"""All payloads here, the damaged ones and the bombs included, are made up for the tests."""

import gzip
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formsift.llm.page_text import decode_page_text

COMPRESSORS = [
    ("gzip", gzip.compress),
    ("X-GZIP", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda data: zlib.compress(data, wbits=-15)),
    ("br", lambda data: pa.compress(data, "brotli", asbytes=True)),
    ("zstd", lambda data: pa.compress(data, "zstd", asbytes=True)),
]
CHARSETS = [
    "utf-8",
    "utf-16",
    "utf-7",
    "idna",
    "punycode",
    "hex",
    "undefined",
    "shift_jis",
    "nonsense",
]


@settings(deadline=None)
@given(
    st.text(),
    st.lists(st.sampled_from([*COMPRESSORS, ("identity", bytes)]), max_size=3),
)
def test_text_round_trips_through_content_encodings(text, compressors):
    payload = text.encode()
    for _, compress in compressors:
        payload = compress(payload)
    content_encoding = ", ".join(name for name, _ in compressors)
    assert decode_page_text(payload, "text/html; charset=UTF-8", content_encoding) == (
        text.encode(),
        None,
    )


@settings(deadline=None, max_examples=500)
@given(
    st.binary(),
    st.sampled_from(CHARSETS),
    st.sampled_from([None, "compress", *dict(COMPRESSORS)]),
)
def test_arbitrary_bytes_return_valid_utf8_or_error(payload, charset, content_encoding):
    text, error = decode_page_text(
        payload, f"text/html; charset={charset}", content_encoding
    )
    assert (text is None) != (error is None) and (text or b"").decode().encode() == (
        text or b""
    )


@pytest.mark.parametrize(
    "text, encoding, content_type",
    [
        ("café €", "cp1252", 'text/html; Charset="ISO-8859-1"'),
        ("café €", "cp1252", None),
        ("café €", "utf-8", "text/html; charset=nonsense"),
        ("café €", "utf-8-sig", "text/html"),
        ("café €", "utf-16", None),
        ("<meta charset='shift_jis'>日本", "shift_jis", "text/html"),
        (
            '<META http-equiv=Content-Type content="text/html; charset=koi8-r">да',
            "koi8-r",
            None,
        ),
        ("<meta charset=koi8-r>да", "cp1251", "text/html;charset=windows-1251"),
        ("<meta charset=UTF-16>да", "utf-8", None),
    ],
)
def test_uses_first_recognized_charset(text, encoding, content_type):
    assert decode_page_text(text.encode(encoding), content_type, None) == (
        text.encode(),
        None,
    )


@pytest.mark.parametrize("coding, pack", COMPRESSORS)
def test_reports_decompression_bombs_and_truncated_payloads(coding, pack):
    assert decode_page_text(pack(b"a" * 1_000), None, coding, limit=1_000) == (
        b"a" * 1_000,
        None,
    )
    assert decode_page_text(pack(b"a" * 5_000_000), None, coding, limit=1_000) == (
        None,
        "too large",
    )
    assert decode_page_text(pack(bytes(range(256)) * 9)[:-20], None, coding) == (
        None,
        "damaged",
    )
