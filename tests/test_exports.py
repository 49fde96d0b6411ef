"""The CSV files here, the malformed ones included, are made up for the tests."""

import csv
import io
import random
import re

import pytest

from formsift.plans import ingest, streams
from formsift.plans.features import (
    files_to_feature_table,
    response_features,
    upsert_response_features,
)
from formsift.sources import csv_source
from formsift.sources.csv_files import read_uploads
from formsift.sources.exports import MISSING_MARKERS, read_all_loaded
from formsift.sources.inputs import FileInputs
from formsift.sources.outputs import resolve_output
from tests.comparing import collect_sorted_rows, read_input_rows

HEADER = "id,Q1,Q2,Q3,Q4,Q5,Q6,Q7,Q8,Label"
RECORD = '1,3,5-Mar,"Week day lunch,At a party",$10-15,Home Alone,Cola,"Friends,Siblings",A little (mild),Pizza'

EDGE_CASE_FILES = [
    f"{HEADER}\n{RECORD}\n{RECORD}",
    f'\N{BYTE ORDER MARK}"who, then?",{HEADER[3:]}\r\n\r\n{RECORD},extra\r\n\r\n7,short\r\n',
    f'\n\n{HEADER}\n2,"""",c:\\,"two\r\n\r\nlines","N/A", N/A ,"a ""b"", c",12" pie,"",None\n',
    f'{HEADER}\n{"9" * 19},nan\n{"9" * 18}\n-1\n 1\n,,,,,,,,,\n""\n,,,,,,,,,,\n',
    HEADER + '\n3,"' + 'long, ""quoted"" text\n' * 5_000 + '",end\n',
    HEADER,
    f"{HEADER},more\n{RECORD}\n",
    "a,b\n1,2\n",
    "\N{BYTE ORDER MARK}\r\n",
    "",
    None,
]


@pytest.fixture(scope="module")
def uploads(small_data):
    edge_cases = [
        {"file_id": n, "file_name": "same name.csv", "content": content}
        for n, content in enumerate(EDGE_CASE_FILES)
    ]
    return edge_cases + read_input_rows(small_data, "response_files")


def parse_csv_records(upload):
    text = (upload["content"] or "").removeprefix("\N{BYTE ORDER MARK}")
    return [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]


def expected_accepted_rows(uploads):
    rows = []
    for upload in uploads:
        header, *records = parse_csv_records(upload)
        for record_no, record in enumerate(records, 1):
            if len(header) == 10 and len(record) <= 10:
                padded = record + [""] * (10 - len(record))
                respondent_id = (
                    int(padded[0]) if re.fullmatch("[0-9]{1,18}", padded[0]) else None
                )
                answers = [
                    None if field in MISSING_MARKERS else field for field in padded[1:]
                ]
                rows.append((upload["file_id"], record_no, respondent_id, *answers))
    return sorted(rows)


def write_files(directory, contents):
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes((content or "").encode())
    return str(directory)


@pytest.fixture
def small_splits(monkeypatch):
    monkeypatch.setattr(csv_source, "RANGE_BYTES", 150)


def test_quoted_fields_are_parsed_across_split_boundaries(
    spark, tmp_path, small_splits
):
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    fragments = [
        "a",
        "é",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\N{BYTE ORDER MARK}",
        f"\n{RECORD}\n",
    ]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(10)]
        for _ in range(600)
    ]
    records[300][4], records[400][4] = (
        f"{RECORD}\n" * 1_000,
        "1,looks,like,records\n" * 3_000,
    )
    csv.writer(buffer).writerows(
        [HEADER.split(","), *records, ["long"] * 11, ["7", "last"]]
    )
    content = (
        "\n" * 400
        + buffer.getvalue()
        + EDGE_CASE_FILES[2].removeprefix(f"\n\n{HEADER}")
    )
    path = write_files(tmp_path / "in", {"all.csv": content}) + "/all.csv"
    assert read_uploads(spark, path).count() > 1_000
    loaded_df = ingest.ingest_large_export(spark, {}, path, str(tmp_path / "out"))
    assert collect_sorted_rows(loaded_df) == [
        row[1:] for row in expected_accepted_rows([{"file_id": 0, "content": content}])
    ]
    quarantine_df = read_all_loaded(
        resolve_output(spark, str(tmp_path / "out"))
    ).quarantine
    assert collect_sorted_rows(quarantine_df.select("record_no", "reason")) == [
        (601, "too_many_fields")
    ]


def test_file_is_reingested_only_when_changed(spark, tmp_path):
    def ingest_and_get_keys(directory, content):
        inputs = FileInputs(
            spark,
            exports=write_files(tmp_path / directory, {"site.csv": content}) + "/*.csv",
        )
        return [
            row[:2]
            for row in collect_sorted_rows(
                ingest.ingest_response_files(spark, inputs, str(tmp_path / "out"))
            )
        ]

    initial_keys = ingest_and_get_keys("here", EDGE_CASE_FILES[0])
    assert (
        len(initial_keys) == 2
        and ingest_and_get_keys("moved/else where", EDGE_CASE_FILES[0]) == initial_keys
    )
    assert (
        len(
            set(
                ingest_and_get_keys("here", f"{EDGE_CASE_FILES[0]}\n{RECORD}\n{RECORD}")
            )
        )
        == 2 + 4
    )


def test_file_responses_are_location_independent_and_support_upserts(
    spark, small_data, tmp_path
):
    files = {
        "north.csv": EDGE_CASE_FILES[0],
        "south.csv": EDGE_CASE_FILES[0],
        "west.csv": EDGE_CASE_FILES[1],
    }
    inputs, relocated_inputs = (
        FileInputs(spark, small_data, write_files(tmp_path / directory, files))
        for directory in ("a", "b/c")
    )
    rows = collect_sorted_rows(inputs["responses"])
    assert (
        rows == collect_sorted_rows(relocated_inputs["responses"])
        and len({row[0] for row in rows}) == 5
    )
    row_ids = {row[0] for row in rows} | {
        row["row_id"] for row in read_input_rows(small_data, "submissions")
    }
    assert collect_sorted_rows(
        upsert_response_features(spark, inputs, batches=1).select("row_id")
    ) == sorted(zip(row_ids))


def test_restarted_stream_ingests_new_files(spark, tmp_path):
    source_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "output")
    source_dir.mkdir()
    (source_dir / "first.csv").write_text(EDGE_CASE_FILES[0])
    assert (
        streams.stream_ingest_files(spark, {}, output_dir, str(source_dir)).count() == 2
    )
    (source_dir / "sent again [2].csv").write_text(EDGE_CASE_FILES[0])
    (source_dir / "narrow.csv").write_text("a,b\n")
    loaded_df = streams.stream_ingest_files(spark, {}, output_dir, str(source_dir))
    assert loaded_df.count() == 4
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        ingest.ingest_response_files(spark, FileInputs(spark, exports=str(source_dir)))
    )
    (source_dir / "nothing.csv").touch()
    assert (
        streams.stream_ingest_files(spark, {}, output_dir, str(source_dir)).count() == 4
    )
    quarantine_df = read_all_loaded(
        resolve_output(spark, output_dir)
    ).quarantine.select("file_name", "reason")
    assert collect_sorted_rows(quarantine_df) == [
        ("narrow.csv", "wrong_width"),
        ("nothing.csv", "empty"),
    ]
