"""Structural validation and ingestion of raw CSV exports.

An upload is a row of ``file_id``, ``file_name`` and ``content``. Uploads read from files instead have
one row per byte range of the file at ``path`` (see ``csv_files``), so they can be of any size.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions.delimited import split_csv_fields, split_csv_records, unquote
from formsift.functions.text import is_one_of
from formsift.operators.ordering import add_row_numbers
from formsift.operators.sizing import skew_safe_left_join
from formsift.questionnaire import EXPORT_COLUMNS
from formsift.sources import csv_files
from formsift.sources.csv_source import list_files
from formsift.sources.outputs import (
    Output,
    Version,
    qualify_path,
    read_file,
    write_file,
)
from formsift.sources.tables import FORM_COLUMNS, repartition_small_scan

# Strings that spreadsheets and statistics tools use for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Composite key that identifies a record across all uploads.
RECORD_KEY = ("file_id", "record_no")

# Number of input splits equivalent to the largest file that fits in a row (2 GB).
_SPLITS_PER_FILE = 16

_WIDTH = len(EXPORT_COLUMNS)
_KINDS = ("header", "response", "quarantine")
_RECORD_SCHEMA = f"file_id bigint, file_name string, record_no bigint, {FORM_COLUMNS}, reason string, text string"

# Number of low bits of ``row_id`` that hold the record number. The high bits hold the file number.
_RECORD_BITS = 36


def _read_complete_records(uploads: DataFrame) -> DataFrame:
    """Read inline or file-backed uploads into the format of ``csv_files.read_complete_records``."""
    if "path" in uploads.columns:
        return csv_files.read_complete_records(uploads)
    files = repartition_small_scan(uploads, "file_id").select(
        "file_id", "file_name", split_csv_records(F.col("content")).alias("records")
    )
    return files.withColumns(
        {"header": F.get("records", 0), "n_before": F.lit(0), "is_first": F.lit(True)}
    )


def split_records(uploads: DataFrame) -> DataFrame:
    """Explode uploads into one row per record. Record 0 is the header, and the only row for an invalid file."""
    n_header_fields = F.col("n_header_fields")
    is_valid = F.col("n_header_fields") == _WIDTH
    status = (
        F.when(n_header_fields == 0, "empty")
        .when(is_valid, "ok")
        .otherwise("wrong_width")
    )
    records = F.posexplode(
        F.when(is_valid, F.col("records")).when(F.col("is_first"), F.array("header"))
    )
    return (
        _read_complete_records(uploads)
        .withColumn(
            "n_header_fields",
            F.zeroifnull(F.array_size(split_csv_fields(F.col("header")))),
        )
        .select(
            "file_id",
            "file_name",
            status.alias("status"),
            n_header_fields,
            "n_before",
            records.alias("record_no", "text"),
        )
        .withColumn("record_no", F.col("record_no") + F.col("n_before"))
        .drop("n_before")
    )


def _split_and_repartition(uploads: DataFrame) -> DataFrame:
    """Apply ``split_records`` and repartition across all cores to avoid skew from one large upload.

    The shuffle is skipped for byte ranges, and for inputs so large that no upload can exceed one core's share.
    """
    records = split_records(uploads)
    if "path" in uploads.columns:
        return records
    cores = uploads.sparkSession.sparkContext.defaultParallelism
    n_splits = uploads.rdd.getNumPartitions()
    return (
        records
        if n_splits >= cores * _SPLITS_PER_FILE
        else records.repartition(max(cores, n_splits), *RECORD_KEY)
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Report each file's ``status`` and header field count, plus total, short and long record counts if it is valid."""
    n_fields = F.col("width")
    records = _split_and_repartition(uploads).withColumn(
        "width", F.array_size(split_csv_fields(F.col("text")))
    )
    conditions = {
        "n_records": F.col("record_no") > 0,
        "n_short": n_fields < _WIDTH,
        "n_long": n_fields > _WIDTH,
    }
    return records.groupBy("file_id", "status", "n_header_fields").agg(
        *[
            F.when(F.col("status") == "ok", F.count_if(condition)).alias(name)
            for name, condition in conditions.items()
        ]
    )


def parse_records(
    records: DataFrame, missing_markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Classify records by ``kind`` (see ``LoadedRecords``) and map response fields to columns by position.

    Records with too few fields are null-padded. Those with too many are quarantined, as the extra field is ambiguous.
    """
    status = F.col("status")
    record_no = F.col("record_no")
    reason = F.when(status != "ok", status).when(
        F.array_size("fields") > _WIDTH, "too_many_fields"
    )
    kind = (
        F.when(reason.isNotNull(), "quarantine")
        .when(record_no == 0, "header")
        .otherwise("response")
    )
    records = records.withColumn("fields", split_csv_fields(F.col("text"))).withColumns(
        {"reason": reason, "kind": kind}
    )

    is_response = F.col("kind") == "response"
    values = F.transform(
        F.transform("fields", unquote),
        lambda text: F.when(~is_one_of(text, missing_markers), text),
    )
    parsed_df = records.withColumn("values", F.when(is_response, values)).select(
        "file_id",
        "file_name",
        record_no.cast("bigint"),
        *[
            F.get("values", position).alias(name)
            for position, name in enumerate(EXPORT_COLUMNS)
        ],
        "reason",
        F.when(~is_response, F.col("text")).alias("text"),
        "kind",
    )
    return parsed_df.withColumn(
        "id",
        F.when(F.col("id").rlike(r"\A[0-9]{1,18}\z"), F.col("id").try_cast("bigint")),
    )


@dataclass(frozen=True)
class LoadedRecords:
    """Parsed upload records, written in a single pass and partitioned by ``kind``."""

    records: DataFrame

    @property
    def responses(self) -> DataFrame:
        """The accepted records, numbered from 1 within their file."""
        return self.records.filter(F.col("kind") == "response").select(
            *RECORD_KEY, *EXPORT_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        """The quarantined records, with their ``reason`` and raw ``text``. Record 0 represents an entire file."""
        return self.records.filter(F.col("kind") == "quarantine").select(
            *RECORD_KEY, "file_name", "reason", "text"
        )

    @property
    def file_ids(self) -> DataFrame:
        """The IDs of all processed uploads, whether accepted or rejected."""
        return self.records.filter(
            (F.col("kind") != "response") & (F.col("record_no") == 0)
        ).select("file_id")


def write_records(uploads: DataFrame, version: Version) -> LoadedRecords:
    """Parse the uploads and write them to the version's ``records`` table."""
    return LoadedRecords(
        version.write(
            "records",
            parse_records(_split_and_repartition(uploads)),
            partition_by=["kind"],
        )
    )


def load_uploads(uploads: DataFrame, output: Output) -> LoadedRecords:
    """Parse the uploads into a new version of ``output``."""
    with output.new_version() as version:
        return write_records(uploads, version)


def read_all_loaded(output: Output) -> LoadedRecords:
    """Read the records from all versions of an output that ``load_new_uploads`` appends to."""
    partitions = (
        output.read_all(f"records/kind={kind}", _RECORD_SCHEMA).withColumn(
            "kind", F.lit(kind)
        )
        for kind in _KINDS
    )
    return LoadedRecords(reduce(DataFrame.union, partitions))


def filter_new_uploads(uploads: DataFrame, output: Output) -> DataFrame:
    """Drop uploads already processed in any version of ``output``, so they are not parsed again."""
    return (
        uploads.join(read_all_loaded(output).file_ids, "file_id", "left_anti")
        if output.versions()
        else uploads
    )


def load_new_uploads(uploads: DataFrame, output: Output) -> LoadedRecords:
    """Append unprocessed uploads to ``output`` and return all loaded records."""
    load_uploads(filter_new_uploads(uploads, output), output)
    return read_all_loaded(output)


def load_new_files(path: str, output: Output) -> LoadedRecords:
    """Load CSV files like ``load_new_uploads``, without opening those whose size and mtime match the previous run."""
    spark = output.spark
    path = qualify_path(output.spark, path)
    previous_listing = None
    if (versions := output.versions_since("listing.json")) and versions[0].has(
        "listing.json"
    ):
        previous_listing = json.loads(
            read_file(spark, f"{versions[0].path}/listing.json")
        ).get(path)
    listing = list_files(path)
    with output.new_version() as version:
        write_records(
            filter_new_uploads(
                csv_files.read_uploads(spark, path, previous_listing, listing), output
            ),
            version,
        )
        write_file(
            spark, f"{version.path}/listing.json", json.dumps({path: listing}).encode()
        )
    return read_all_loaded(output)


def with_row_ids(records: DataFrame) -> DataFrame:
    """Convert accepted records to ``responses``, keyed by a unique bigint ``row_id`` that increases within a file."""
    record_counts = records.groupBy("file_id").agg(F.count("*").alias("n_records"))
    numbered_df = skew_safe_left_join(
        records,
        add_row_numbers(record_counts, ["file_id"], "file_no"),
        ["file_id"],
        "n_records",
    )
    row_id = F.col("file_no") * (1 << _RECORD_BITS) + F.col("record_no")
    return numbered_df.select(row_id.alias("row_id"), *EXPORT_COLUMNS)
