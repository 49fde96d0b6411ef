"""All pages and archives here, the damaged ones included, are made up for the tests."""

import base64
import gzip
import hashlib
import io
import random
import shutil
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from formsift.llm import warc, warc_records, warc_scan
from formsift.llm.queries import archived_pages
from formsift.llm.warc import WebArchive, coalesce_ranges
from formsift.llm.warc_records import iter_index_entries, parse_record
from formsift.sources.outputs import Version
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.test_faults import fail_first_task_attempt

DATE = datetime(2025, 3, 1, 12, tzinfo=UTC)
WARC_LIKE_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)

PAYLOADS = [
    *EDGE_CASE_TEXTS,
    *["a" * 999, "é" * 500, "b" * 1_000, WARC_LIKE_PAYLOAD * 30] * 3,
    *[generate_prose(1, 300)] * 25,
    *[generate_prose(2, 400_000)] * 2,
    *(generate_prose(seed, 200) for seed in range(3, 30)),
]
URLS = [
    "https://site.test/a?b=1",
    None,
    "",
    "https://site.test/é x\r\nWARC-Type: metadata",
]
PAGES = [
    ((-1) ** n * n << 50, URLS[n % len(URLS)], html) for n, html in enumerate(PAYLOADS)
]


def pages(spark, rows=PAGES):
    df = create_small_table(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return with_conflicting_columns(
        df, "doc_id", "payload", "content", "page", "original", "offset", "file"
    )


def expected_records(rows):
    for page_id, url, html in rows:
        payload = (html or "").encode()
        response_page_id = (
            max(other_id for other_id, _, text in rows if text == html)
            if len(payload) >= 1_000
            else page_id
        )
        type_and_reference = (
            ("response", None)
            if response_page_id == page_id
            else ("revisit", response_page_id)
        )
        yield page_id, url, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference, payload


def collect_records(df):
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return collect_sorted_rows(df.select(*columns))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "crawl 1"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "ARCHIVE_BYTES", 8_000)
        WebArchive.write(pages(spark), str(path), date=DATE)
    return path


def test_records_round_trip_after_archive_is_relocated(spark, folder, tmp_path):
    relocated_dir = shutil.copytree(folder, tmp_path / "moved")
    assert collect_records(
        WebArchive.open(spark, str(relocated_dir)).read()
    ) == sort_rows(expected_records(PAGES))
    assert len(list(relocated_dir.rglob("*.warc.gz"))) > 3


def test_round_trip_preserves_page_html(spark, folder):
    actual_df = (
        WebArchive.open(spark, str(folder)).pages("status = 200").drop("record_id")
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (page_id, url, html or "", None) for page_id, url, html in PAGES
    )


def test_index_points_to_valid_warc_records(spark, folder):
    entries = WebArchive.open(spark, str(folder)).index.collect()
    assert len({entry.record_id for entry in entries}) == len(PAGES)
    for entry in entries:
        with open(entry.file.removeprefix("file:"), "rb") as archive:
            record = gzip.decompress(archive.read()[entry.offset :][: entry.length])
        header, block = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Type"], len(fields)) == (
            "WARC/1.1",
            entry.record_type,
            len(lines),
        )
        assert (int(fields["Content-Length"]), fields["WARC-Date"]) == (
            len(block) - 4,
            "2025-03-01T12:00:00Z",
        )
        assert (
            base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            == entry.payload_digest
        )
        if entry.record_type == "revisit":
            assert (
                fields["WARC-Refers-To"] == f"<{entry.refers_to_record}>"
                and len(block) < 120
            )


def test_revisit_resolves_payload_from_filtered_out_response(spark, folder):
    revisits = [
        record
        for record in expected_records(PAGES)
        if record[4] == "revisit" and record[0] < 0
    ]
    selected_df = WebArchive.open(spark, str(folder)).read(
        "record_type = 'revisit' AND page_id < 0"
    )
    assert collect_records(selected_df) == sort_rows(revisits) and len(revisits) > 10


def test_corrupt_record_raises_only_when_selected(spark, folder, tmp_path):
    archive = WebArchive.open(spark, str(shutil.copytree(folder, tmp_path / "copy")))
    corrupt_entry = archive.index.filter("payload_bytes = 999").first()
    with open(corrupt_entry.file.removeprefix("file:"), "r+b") as file:
        file.seek(corrupt_entry.offset + 20)
        file.write(b"\xff" * 8)
    assert archive.read(f"page_id <> {corrupt_entry.page_id}").count() == len(PAGES) - 1
    with pytest.raises(
        PythonException, match=f"is damaged at byte {corrupt_entry.offset}"
    ):
        archive.read().collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 10, 25, 41, 51, 61, 71, 81, 500)
    ]
    ranges = [
        (start, end, len(range_entries))
        for start, end, range_entries in coalesce_ranges(entries, gap=5, limit=40)
    ]
    assert ranges == [(0, 35, 4), (41, 81, 4), (81, 91, 1), (500, 510, 1)]


def test_scanned_index_matches_written_index(spark, folder):
    scanned = WebArchive.scan(spark, str(folder))
    written = WebArchive.open(spark, str(folder))
    assert collect_sorted_rows(scanned.index.drop("url")) == collect_sorted_rows(
        written.index.drop("url")
    )


def make_gzip_member(record_type, record_id, block, extra_headers=""):
    header = f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Record-ID: <urn:n:{record_id}>\r\nWARC-Target-URI: <u{record_id}>{extra_headers}"
    block = block.encode() if isinstance(block, str) else block
    return gzip.compress(
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n",
        mtime=0,
    )


def test_pages_are_filtered_by_status_and_content_type_and_decoded(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=koi8-r\r\nContent-Encoding: gzip\r\n\r\n"
    members = [
        make_gzip_member(
            "response", 1, http_headers + gzip.compress("привет".encode("koi8-r"))
        ),
        make_gzip_member(
            "revisit",
            2,
            "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n",
            "\r\nWARC-Refers-To: <urn:n:1>",
        ),
        make_gzip_member(
            "revisit", 3, http_headers, "\r\nWARC-Refers-To: <urn:n:elsewhere>"
        ),
        make_gzip_member("response", 4, http_headers + gzip.compress(bytes(5_000))),
        make_gzip_member(
            "response", 5, "HTTP/2 404\r\nContent-Type: text/html\r\n\r\ngone"
        ),
        make_gzip_member(
            "response", 6, "HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\nPNG"
        ),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    actual_df = WebArchive.scan(spark, str(tmp_path)).pages(
        "status = 200 AND content_type LIKE 'text/html%'", 4_999
    )
    expected = [
        ("u1", "привет", None),
        ("u2", "привет", None),
        ("u3", None, "no payload"),
        ("u4", None, "too large"),
    ]
    assert collect_sorted_rows(actual_df.select("url", "html", "problem")) == expected


def test_reads_third_party_archives(spark, tmp_path):
    members = [
        make_gzip_member("request", 0, "GET / HTTP/1.1\r\n\r\n"),
        make_gzip_member("response", 1, "HTTP/1.0 200 OK\r\n\r\nhello"),
        make_gzip_member("revisit", 2, "", "\r\nWARC-Refers-To: <urn:n:1>"),
        make_gzip_member("revisit", 3, "", "\r\nWARC-Refers-To: <urn:n:elsewhere>"),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    records_df = (
        WebArchive.scan(spark, str(tmp_path))
        .read()
        .select("url", "payload_bytes", "payload")
    )
    assert collect_sorted_rows(records_df) == [
        ("u1", 5, b"hello"),
        ("u2", 5, b"hello"),
        ("u3", None, None),
    ]


@pytest.mark.parametrize("read_bytes", [7, 8_192])
def test_corruption_does_not_affect_intact_records(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "_READ_BYTES", read_bytes)
    rng = random.Random(0)
    corruptions = [
        lambda data: data[: len(data) // 2],
        lambda data: data[5:],
        lambda data: data[:40] + b"\x1f\x8b\x08" * 9,
    ]
    for _ in range(40):
        members = [
            make_gzip_member("response", i, generate_prose(i, rng.randrange(1, 300)))
            for i in range(12)
        ]
        corrupt_indices = rng.sample(range(12), rng.randrange(6))
        for i in corrupt_indices:
            members[i] = rng.choice(corruptions)(members[i])
        data, offsets = b"".join(members), [0, *accumulate(map(len, members))]
        entries = list(iter_index_entries(io.BytesIO(data), 0, len(data)))
        actual = [
            (entry["url"], entry["offset"])
            for entry in entries
            if entry["record_type"] != "damaged"
        ]
        assert actual == [
            (f"u{i}", offsets[i]) for i in range(12) if i not in corrupt_indices
        ]
        end_offsets = [entry["offset"] + entry["length"] for entry in entries]
        assert [0, *end_offsets] == [*(entry["offset"] for entry in entries), len(data)]


def make_nested_archive_record(record_type, record_id):
    """Build a record whose block is another archive, stored uncompressed so the inner records appear in the raw bytes."""
    inner_archive = b"".join(
        make_gzip_member("response", f"inner{i}", generate_prose(i, 60))
        for i in range(8)
    )
    header = f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: u{record_id}\r\nContent-Length: {len(inner_archive)}\r\n\r\n"
    return gzip.compress(
        header.encode() + inner_archive + b"\r\n\r\n", compresslevel=0, mtime=0
    )


@pytest.mark.parametrize(
    "scan_bytes, broadcast_bytes", [(512, 1 << 20), (1_777, 0), (1 << 26, 1 << 20)]
)
def test_index_is_independent_of_scan_range_boundaries(
    spark, tmp_path, monkeypatch, scan_bytes, broadcast_bytes
):
    monkeypatch.setattr(warc_scan, "SCAN_BYTES", scan_bytes)
    monkeypatch.setattr("formsift.llm.joins.BROADCAST_BYTES", broadcast_bytes)
    segments = [
        ("damaged", None, b"j" * 512),
        ("response", "u1", make_gzip_member("response", 1, generate_prose(1, 900))),
        ("response", "u2", make_nested_archive_record("response", 2)),
        ("damaged", None, b"\x1f\x8b\x08 junk" * 300),
        (None, "u3", make_nested_archive_record("resource", 3)),
        *(
            ("revisit", f"u{i}", make_gzip_member("revisit", i, ""))
            for i in range(4, 14)
        ),
        (
            "damaged",
            None,
            make_gzip_member("response", 14, generate_prose(14, 600))[:-3],
        ),
    ]
    expected = []
    for name, file_segments in {
        "a.warc.gz": segments,
        "b.warc.gz": segments[::-1],
        "empty.warc.gz": [],
    }.items():
        (tmp_path / name).write_bytes(b"".join(data for *_, data in file_segments))
        offsets = accumulate((len(data) for *_, data in file_segments), initial=0)
        expected += [
            (name, offset, len(data), record_type, url)
            for (record_type, url, data), offset in zip(file_segments, offsets)
            if record_type
        ]
    index_df = WebArchive.scan(spark, str(tmp_path)).index
    actual_df = index_df.selectExpr(
        "substring_index(file, '/', -1)", "`offset`", "length", "record_type", "url"
    )
    assert collect_sorted_rows(actual_df) == expected


def test_scan_inside_long_record_stops_at_range_end():
    archive = io.BytesIO(
        make_gzip_member("response", 1, generate_prose(1, 100_000)) * 2
    )
    assert list(iter_index_entries(archive, 100, 300)) == [
        {"record_type": "damaged", "offset": 100, "length": 200}
    ]
    assert archive.tell() < 20_000 < len(archive.getvalue()) / 4


def test_bigint_overflow_is_read_as_null(spark, tmp_path):
    revisit = make_gzip_member(
        "revisit",
        1,
        f"HTTP/1.1 200 OK\r\nContent-Length: {1 << 63}\r\n\r\n",
        f"\r\nPage-ID: {1 << 63}",
    )
    assert WebArchive.scan(spark, str(tmp_path)).index.collect() == []
    (tmp_path / "other.warc.gz").write_bytes(revisit)
    index_df = WebArchive.scan(spark, str(tmp_path)).index
    assert collect_sorted_rows(index_df.select("url", "page_id", "payload_bytes")) == [
        ("u1", None, None)
    ]


def test_multi_record_gzip_member_is_rejected_without_full_decompression(monkeypatch):
    monkeypatch.setattr(warc_records, "_HEAD_BYTES", 1_000)
    record = gzip.decompress(make_gzip_member("response", 1, generate_prose(1, 40_000)))
    assert (
        warc_records._read_next_page(io.BytesIO(gzip.compress(record)))["url"] == "u1"
    )
    archive = io.BytesIO(gzip.compress(record * 10))
    with pytest.raises(ValueError, match="not one whole record"):
        warc_records._read_next_page(archive)
    assert archive.tell() < len(archive.getvalue()) / 5


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            "3\r\nhel\r\nA;name=x\r\nlo\r\n0\r\n\r\n!\r\n0\r\nTrailer: x\r\n\r\n",
            "hello\r\n0\r\n\r\n!",
        ),
        ("0\r\n\r\n", ""),
        ("<p>no chunks</p>", "<p>no chunks</p>"),
        ("ff\r\ncut off", "ff\r\ncut off"),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    record = make_gzip_member(
        "response", 1, f"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n{body}"
    )
    assert parse_record(gzip.decompress(record))["payload"] == payload.encode()


def test_reads_chunked_responses_and_skips_corrupt_ranges(spark, tmp_path):
    body = "2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
    digest_header = (
        f"\r\nWARC-Payload-Digest: sha1:{hashlib.sha1(body.encode()).hexdigest()}"
    )
    response = make_gzip_member(
        "response",
        1,
        f"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n{body}",
        digest_header,
    )
    revisit = make_gzip_member(
        "revisit", 2, "", f"\r\nWARC-Refers-To: <urn:n:1>{digest_header}"
    )
    (tmp_path / "other.warc.gz").write_bytes(
        response + b"junk" + revisit + response[:30]
    )
    archive = WebArchive.scan(spark, str(tmp_path))
    assert collect_sorted_rows(archive.read().select("url", "payload")) == [
        ("u1", b"hello"),
        ("u2", b"hello"),
    ]
    assert collect_sorted_rows(archive.damage().drop("file")) == [
        (len(response), 4),
        (len(response + revisit) + 4, 30),
    ]


def test_duplicate_rows_and_null_ids_are_written_as_separate_records(
    spark, as_on_a_large_corpus
):
    rows = [(page_id, "u", "c" * 1_000) for page_id in (None, 7, 7, 3, None)] + [
        (None, None, None)
    ] * 2
    records_df = (
        WebArchive.write(pages(spark, rows))
        .read()
        .select("page_id", "record_type", "refers_to", "payload_bytes")
    )
    revisits = [(page_id, "revisit", 7, 1_000) for page_id in (None, None, 3, 7)]
    assert collect_sorted_rows(records_df) == sort_rows(
        [*revisits, (7, "response", None, 1_000), *[(None, "response", None, 0)] * 2]
    )


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path, monkeypatch):
    original_write = Version.write
    monkeypatch.setattr(
        Version,
        "write",
        lambda version, name, table: original_write(
            version, name, fail_first_task_attempt(table)
        ),
    )
    archive = WebArchive.write(pages(spark, PAGES[:30]), str(tmp_path))
    assert collect_records(archive.read()) == sort_rows(expected_records(PAGES[:30]))
    assert WebArchive.scan(spark, str(tmp_path)).index.count() == 30


def test_empty_input_returns_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
