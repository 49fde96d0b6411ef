"""All credentials here are made up for the tests."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from itertools import product
from urllib.parse import quote_from_bytes, unquote_to_bytes

import pytest
import zstandard

from formsift.llm import layers, secret_scan
from formsift.llm.layers import DecodedLayer
from formsift.llm.queries import secret_findings
from formsift.llm.secret_scan import ScanLimits, scan_for_secrets
from tests.comparing import read_input_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sort_rows, generate_prose

FAKE_AWS_KEY = "AKIA" + "MADEUP00" * 2
HEX_STRING = "0123456789abcdef" * 2

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "base64": base64.b64encode,
    "base64 gzip": lambda data: base64.b64encode(gzip.compress(data)),
}


def reference_secrets(text, group=1):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    findings = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def run_secret_scan(spark, texts):
    rows = scan_for_secrets(documents(spark, list(enumerate(texts)))).collect()
    return [row.secrets for row in sorted(rows)]


def test_plaintext_secret_spans_use_code_point_offsets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀é Token = "{HEX_STRING}" and API_KEY:{FAKE_AWS_KEY}',
        f"password=short secret='sixsix' {FAKE_AWS_KEY[:-1]} {HEX_STRING[:23]} {HEX_STRING.upper()}",
        "token=token=abc ſecret=abcdef to\u212aen=abcdef",
        f"{generate_prose(1, 300_000)} passwd: at.the.end",
    ]
    actual = [
        [secret[:3] for secret in secrets] for secrets in run_secret_scan(spark, texts)
    ]
    assert actual == [reference_secrets(text) for text in texts]
    assert actual[len(EDGE_CASE_TEXTS)] == [
        ("assign", 12, 44),
        ("hex", 12, 44),
        ("assign", 58, 78),
        ("access", 58, 78),
    ]


def test_decodes_all_three_layer_encoding_combinations(spark):
    encoding_chains = list(product(ENCODERS, repeat=3))
    texts = []
    for outer, middle, inner in encoding_chains:
        payload = ENCODERS[outer](
            ENCODERS[middle](
                ENCODERS[inner](f"see see see see see {FAKE_AWS_KEY} here".encode())
            )
        )
        texts.append(f"é {payload.decode()} é")
    for encoding_chain, text, secrets in zip(
        encoding_chains, texts, run_secret_scan(spark, texts)
    ):
        assert " ".join(encoding_chain) in [
            " ".join(secret.encodings) for secret in secrets
        ]
        assert all(
            secret.kind == "access" and 2 <= secret.start < secret.end <= len(text) - 2
            for secret in secrets
        )


def test_span_covers_only_the_encoded_secret(spark):
    base64_secret = base64.b64encode(HEX_STRING[:30].encode()).decode()
    cases = [
        ("password%3D", "ab%63def", " x"),
        ("password%253D", "%2561bcdef", "%20x"),
        ("ｔｏｋｅｎ＝", "ａｂｃｄｅｆ", " x"),
        ("to\u200bken&#61;", "abc\u200bde&#x66;", "\u200b x"),
        (r"{\"secret\": \"", r"\x61bcde\u{66}", r"\"}"),
        ("https://host.test/path/ICAg", base64_secret, "ICAg"),
        ("ICAg" * 15, f"{base64_secret[:16]}\r\n{base64_secret[16:]}", "ICAg"),
    ]
    texts = ["".join(parts) for parts in cases]
    for (_, secret, _), text, secrets in zip(
        cases, texts, run_secret_scan(spark, texts)
    ):
        assert [text[finding.start : finding.end] for finding in secrets] == [secret]


def test_finds_repeated_payloads_for_each_compression_codec(spark):
    codecs = {"zlib": zlib, "bzip2": bz2, "xz": lzma, "zstd": zstandard}
    payloads = [
        base64.urlsafe_b64encode(codec.compress(f"{FAKE_AWS_KEY} ".encode() * 9))
        for codec in codecs.values()
    ]
    for name, secrets in zip(
        codecs,
        run_secret_scan(spark, [f"{payload.decode()} " * 2 for payload in payloads]),
    ):
        assert [secret.encodings for secret in secrets] == [["base64", name]] * 2


def test_scans_valid_prefix_of_corrupt_stream(spark):
    # Deliberately corrupt each stream by inverting or truncating its trailing bytes.
    streams = [
        codec.compress(f"{FAKE_AWS_KEY} {generate_prose(1, 50)}".encode())
        for codec in (gzip, zlib, bz2, lzma)
    ]
    corrupt_streams = [
        stream[:-4] + suffix
        for stream in streams
        for suffix in (bytes(255 - byte for byte in stream[-4:]), b"")
    ]
    findings = run_secret_scan(
        spark, [base64.b64encode(stream).decode() for stream in corrupt_streams]
    )
    assert [[secret.kind for secret in secrets] for secrets in findings] == [
        ["access"]
    ] * 8


def reference_decoded_secret_kinds(data, depth):
    """Yield the secret kinds in the data and its decoded layers, recursing on full copies instead of using a worklist."""
    yield from (kind for kind, *_ in reference_secrets(data.decode("latin-1")))
    if depth:
        decoded_layers = {
            unquote_to_bytes(data),
            re.sub(
                rb"\\u00(..)", lambda escape: bytes.fromhex(escape[1].decode()), data
            ),
        }
        decoded_layers |= {
            base64.b64decode(run + b"A" * (-len(run) % 4))
            for run in re.findall(rb"[A-Za-z0-9+/]{16,}", data)
        }
        decoded_layers |= (
            {zlib.decompressobj(31).decompress(data)}
            if data.startswith(b"\x1f\x8b\x08")
            else set()
        )
        for layer in decoded_layers - {data}:
            yield from reference_decoded_secret_kinds(layer, depth - 1)


def test_random_nested_encodings_match_reference_decoder():
    rng = random.Random(0)
    encoders = [*ENCODERS.values(), lambda data: quote_from_bytes(data).encode()]
    for seed in range(120):
        data = rng.choice(
            [
                FAKE_AWS_KEY,
                HEX_STRING,
                "token  :  'sixsix'",
                "nothing here",
                "secret = short",
            ]
        ).encode()
        for encode in rng.choices(encoders, k=rng.randint(0, 3)):
            data = encode(b"see %s here and there" % data)
        text = f"{generate_prose(seed, 40)} {data.decode()} {generate_prose(seed, 40)}"
        findings = secret_scan._scan_document(text.encode(), ScanLimits())
        assert {kind for kind, *_ in findings} == set(
            reference_decoded_secret_kinds(text.encode(), 6)
        )
        assert all(text[start:end] in data.decode() for _, start, end, _ in findings)


def test_finds_secret_far_from_escape_sequence():
    texts = [
        f"%74oken{' ' * 500}={' ' * 500}{'x' * 900}",
        f"token{' ' * 500}&#61;{' ' * 500}{'x' * 897}%78",
    ]
    for text in texts:
        spans = [
            finding[1:3]
            for finding in secret_scan._scan_document(
                f"{text} end".encode(), ScanLimits()
            )
        ]
        assert (len(text) - 900, len(text)) in spans


def test_finds_keys_at_end_of_and_after_large_payload(spark):
    large_payload, small_payload = (
        ENCODERS["base64 gzip"](b" " * size + FAKE_AWS_KEY.encode()).decode()
        for size in (100_000_000, 0)
    )
    row = scan_for_secrets(
        documents(spark, [(1, f"{large_payload} {small_payload}")])
    ).first()
    assert [(secret.kind, secret.start) for secret in row.secrets] == [
        ("access", 0),
        ("access", len(large_payload) + 1),
    ]
    assert row.unsearched == []


def test_finds_secrets_across_window_boundaries(monkeypatch):
    monkeypatch.setattr(layers, "WINDOW_BYTES", 300)
    monkeypatch.setattr(layers, "OVERLAP_BYTES", 50)
    text = generate_prose(1, 200).encode()
    for offset in range(0, len(text), 7):
        payload = ENCODERS["base64 gzip"](
            b"%s %s %s" % (text[:offset], FAKE_AWS_KEY.encode(), text[offset:])
        )
        assert {
            kind for kind, *_ in secret_scan._scan_document(payload, ScanLimits())
        } == {"access"}
    nested_payload = ENCODERS["base64 gzip"](
        gzip.compress(generate_prose(1, 2_000).encode())
    )
    assert "unsearched" in {
        kind for kind, *_ in secret_scan._scan_document(nested_payload, ScanLimits())
    }


def test_reports_decompression_bomb_and_finds_adjacent_secrets(spark):
    bomb = gzip.compress(gzip.compress(b" " * 80_000_000))
    compressed_keys = gzip.compress(FAKE_AWS_KEY.encode() * 9)
    text = f"{base64.b64encode(bomb + compressed_keys).decode()} {base64.b64encode(compressed_keys).decode()}"
    row = scan_for_secrets(
        documents(spark, [(1, text)]), ScanLimits(spare_bytes=10_000_000)
    ).first()
    assert [(secret.kind, secret.encodings) for secret in row.secrets] == [
        ("access", ["base64", "gzip"])
    ] * 2
    assert [span.encodings for span in row.unsearched] == [["base64", "gzip", "gzip"]]


def test_deeply_nested_escapes_do_not_trigger_full_rescans(monkeypatch):
    text = f"{generate_prose(1, 100_000)} %{'25' * 10}20 {generate_prose(2, 100_000)} &{'amp;' * 40}".encode()
    scanned_sizes = []
    original_matches = secret_scan._matches
    monkeypatch.setattr(
        secret_scan,
        "_matches",
        lambda data: scanned_sizes.append(len(data)) or original_matches(data),
    )
    assert secret_scan._scan_document(text, ScanLimits()) == [] and sum(
        scanned_sizes
    ) < 1.02 * len(text)


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(data):
        yield DecodedLayer("mirror", data[::-1], lambda _: (0, len(data)))

    monkeypatch.setattr(secret_scan, "unwrap", decode_reversed)
    assert secret_scan._scan_document(FAKE_AWS_KEY[::-1].encode(), ScanLimits()) == [
        ("access", 0, 20, ["mirror"])
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, FAKE_AWS_KEY), (1, FAKE_AWS_KEY), (1, FAKE_AWS_KEY)]]
)
def test_returns_one_result_per_input_row(spark, rows):
    actual = (
        scan_for_secrets(documents(spark, rows))
        .selectExpr("doc_id", "size(secrets)")
        .collect()
    )
    assert sort_rows(actual) == [(doc_id, 1) for doc_id, _ in rows]


def test_corpus_findings_match_reference(spark, small_data):
    rows_by_id = {
        row.doc_id: row for row in secret_findings(spark, small_data).collect()
    }
    for document in read_input_rows(small_data, "documents"):
        secrets, row = (
            reference_secrets(document["text"], group=0),
            rows_by_id[document["doc_id"]],
        )
        expected_spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        assert row[1:4] == tuple(
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        )
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )


def test_corpus_findings_span_entire_assignments(spark, tmp_path):
    texts = [
        f'😀é Token = "{HEX_STRING}" and API_KEY:{FAKE_AWS_KEY}',
        "see password%3Dabcdef",
        "token=short",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = "assign:3:44,hex:12:44,assign:50:78,access:58:78"
    digest, empty_digest = (
        hashlib.sha256(spans.encode()).hexdigest() for spans in (expected_spans, "")
    )
    assert [
        row[:6] for row in sorted(secret_findings(spark, str(tmp_path)).collect())
    ] == [
        (0, 2, 1, 1, digest, expected_spans),
        (1, 0, 0, 0, empty_digest, "assign:4:21"),
        (2, 0, 0, 0, empty_digest, ""),
        (3, 0, 0, 0, empty_digest, ""),
    ]
