"""Ingestion and export jobs: load CSV exports and keyword workbooks, and write responses partitioned by label."""

from pyspark.sql import DataFrame, SparkSession

from formsift.operators.labels import filter_labelled
from formsift.questionnaire import QUESTIONS
from formsift.sources.by_label import write_by_label
from formsift.sources.csv_files import read_uploads
from formsift.sources.exports import (
    LoadedRecords,
    audit_uploads,
    load_new_files,
    load_new_uploads,
    write_records,
)
from formsift.sources.inputs import FileInputs
from formsift.sources.outputs import resolve_output
from formsift.sources.tables import Tables, read_table
from formsift.sources.workbooks import load_workbooks


def _load_exports(
    spark: SparkSession, data: Tables, output: str | None
) -> LoadedRecords:
    if isinstance(data, FileInputs) and data.exports:
        return load_new_files(data.exports, resolve_output(spark, output))
    return load_new_uploads(
        read_table(spark, data, "response_files"), resolve_output(spark, output)
    )


def response_file_audit(spark: SparkSession, data: Tables) -> DataFrame:
    """Audit each CSV export before loading, checking its header and for records with too few or too many fields."""
    return audit_uploads(read_table(spark, data, "response_files"))


def ingest_response_files(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into one response table, and quarantine malformed files and records with a reason.

    Each upload is loaded only once, so the job can be rerun as new files arrive. A modified file
    resent under the same name counts as a new upload.
    """
    return _load_exports(spark, data, output).responses


def ingest_large_export(
    spark: SparkSession, data: Tables, file: str, output: str | None = None
) -> DataFrame:
    """Load a single CSV file of any size, numbering records in file order and quarantining malformed input.

    The file is read in parallel, even if its quoted fields contain line breaks.
    """
    with resolve_output(spark, output).new_version() as version:
        loaded = write_records(read_uploads(spark, file), version)
        if loaded.file_ids.count() != 1:
            raise ValueError(
                f"{file} is not one file; ingest_response_files loads any number of them"
            )
    return loaded.responses.drop("file_id")


def quarantined_records(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Load the CSV exports and return the quarantined files and records for the collection sites to resend."""
    return _load_exports(spark, data, output).quarantine


def read_keyword_workbooks(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Write the three keyword lists from each workbook, and quarantine invalid workbooks with a reason."""
    return load_workbooks(
        read_table(spark, data, "keyword_workbooks"), resolve_output(spark, output)
    )


def export_by_label(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Write the labelled responses partitioned by label, so that ``read_label`` can read a single partition."""
    labelled = filter_labelled(read_table(spark, data, "responses")).select(
        "row_id", "label", *QUESTIONS
    )
    return write_by_label(labelled, resolve_output(spark, output))
