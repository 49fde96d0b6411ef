"""The CSV files here, the malformed ones included, are made up for the tests."""

import csv
import gzip
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formsift.plans import ingest, streams
from formsift.sources import csv_source
from formsift.sources.csv_files import read_uploads
from formsift.sources.csv_ranges import FileRange
from formsift.sources.csv_source import list_files
from formsift.sources.inputs import FileInputs
from tests.comparing import collect_sorted_rows
from tests.test_exports import HEADER, RECORD, write_files

FIELDS = st.text('a,"\n\r é', max_size=6)


def write_file_with_mtime(directory, name, content, mtime):
    write_files(directory, {name: content})
    os.utime(directory / name, (mtime, mtime))


def make_csv_export(*ids):
    return "\n".join([HEADER, *(f"{respondent_id},3" for respondent_id in ids)])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(FIELDS, min_size=2, max_size=3)),
    st.integers(1, 30),
    st.integers(1, 9),
)
def test_each_record_is_read_once_for_any_range_size(
    tmp_path_factory, records, range_bytes, chunk_bytes
):
    path = tmp_path_factory.getbasetemp() / "ranges.csv"
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(records)
    size, actual, in_quotes = (
        path.write_bytes(f"\N{BYTE ORDER MARK}\n{buffer.getvalue()[:-2]}".encode()),
        [],
        False,
    )
    for start in range(0, size, range_bytes):
        file_range = FileRange(str(path), size, 0, start, start + range_bytes)
        range_records = [
            record
            for batch in file_range.records(in_quotes, chunk_bytes)
            for record in batch
        ]
        range_stats = file_range.survey(chunk_bytes)
        count, in_quotes = range_stats[3:] if in_quotes else range_stats[1:3]
        assert count == len(range_records)
        actual += range_records
    assert [
        next(csv.reader(io.StringIO(record.decode(), newline=""))) for record in actual
    ] == records


def test_list_files_accepts_files_directories_and_globs(tmp_path):
    write_files(
        tmp_path / "in/site",
        {"a [1].csv": "a", "b.txt": "", "_SUCCESS": "", ".b.txt.crc": ""},
    )
    assert list(list_files(f"{tmp_path}/in/")) == ["site/a [1].csv", "site/b.txt"]
    assert list(list_files(f"file:{tmp_path}/in/s*/*.csv")) == ["site/a [1].csv"]
    assert list(list_files(f"file://{tmp_path}/in/site/a [1].csv")) == ["a [1].csv"]


def test_file_id_depends_on_line_order_but_not_range_size(spark, tmp_path, monkeypatch):
    def compute_file_id(lines, range_bytes):
        monkeypatch.setattr(csv_source, "RANGE_BYTES", range_bytes)
        uploads_df = read_uploads(
            spark, write_files(tmp_path, {"site.csv": "".join(lines)})
        )
        return collect_sorted_rows(uploads_df.select("file_id").distinct())

    lines = [f"{letter * 65_535}\n" for letter in "abc"]
    assert (
        compute_file_id(lines, 10_000)
        == compute_file_id(lines, 1 << 20)
        != compute_file_id(lines[::-1], 1 << 20)
    )


def test_loads_corrected_file_and_skips_already_ingested_file(spark, tmp_path):
    def ingest_and_count(content, mtime):
        write_file_with_mtime(tmp_path / "in", "site.csv", content, mtime)
        inputs = FileInputs(spark, exports=str(tmp_path / "in"))
        streamed_df = streams.stream_ingest_files(
            spark, {}, str(tmp_path / "stream"), inputs.exports
        )
        assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
            ingest.ingest_response_files(spark, inputs, str(tmp_path / "batch"))
        )
        return streamed_df.count()

    assert ingest_and_count(f"7,short\n{HEADER}\n{RECORD}\n{RECORD}\n", mtime=100) == 0
    assert ingest_and_count(f"{HEADER}\n7,short\n{RECORD}\n{RECORD}\n", mtime=200) == 3
    # A change that preserves size and mtime can only be detected by reading the file.
    assert ingest_and_count(f"{HEADER}\n8,short\n{RECORD}\n{RECORD}\n", mtime=200) == 3


def test_compressed_file_is_not_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_source, "RANGE_BYTES", 100)
    (tmp_path / "site.csv.gz").write_bytes(
        gzip.compress(make_csv_export(*range(500)).encode())
    )
    loaded_df = ingest.ingest_large_export(spark, {}, str(tmp_path / "site.csv.gz"))
    assert collect_sorted_rows(loaded_df.select("record_no", "id")) == list(
        enumerate(range(500), 1)
    )


def test_file_modified_after_listing_raises(spark, tmp_path):
    listing = list_files(write_files(tmp_path, {"site.csv": make_csv_export(1)}))
    with pytest.raises(OSError, match="changed while it was being read"):
        read_uploads(
            spark,
            write_files(tmp_path, {"site.csv": make_csv_export(1, 2)}),
            until=listing,
        )
