"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence
from os import PathLike
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formsift.questionnaire import QUESTIONS

FORM_COLUMNS = f"id bigint, {', '.join(f'{question} string' for question in QUESTIONS)}, label string"

SCHEMAS = {
    "responses": f"row_id bigint, {FORM_COLUMNS}",
    "submissions": (
        f"submission_id bigint, received_at timestamp_ntz, submitted_at timestamp_ntz, row_id bigint, {FORM_COLUMNS}"
    ),
    "response_files": "file_id bigint, file_name string, content string",
    "keyword_lists": "dictionary string, pos bigint, keyword string",
    "keyword_workbooks": "workbook_id bigint, file_name string, content binary",
    "stop_words": "word string",
    "network_weights": "tensor string, out_index bigint, in_index bigint, weight double",
    "forest_nodes": (
        "tree bigint, node bigint, feature_index bigint, threshold double, "
        "left_node bigint, right_node bigint, class_weights array<double>"
    ),
    "model_scores": "score_id bigint, model string, row_id bigint, split string, label string, logits array<double>",
    "trial_log": (
        "trial_id bigint, study_id bigint, study_kind string, hidden int, rate double, epochs int, batch_size int, "
        "run int, train_accuracy double, validation_accuracy double, test_accuracy double"
    ),
}


class TableSource(Protocol):
    """Protocol for looking up tables by name, implemented by e.g. a dict of DataFrames or ``FileInputs``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


# Query input: either a directory containing ``<name>.parquet`` for each table, or a ``TableSource``.
Tables = str | TableSource


def read_table(spark: SparkSession, source: Tables, name: str) -> DataFrame:
    """Read one of the input tables defined in ``SCHEMAS``."""
    if isinstance(source, (str, PathLike)):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    return source[name]


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer partitions than cores.

    Intended for scans followed by expensive per-row work. Large inputs are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_responses(spark: SparkSession, source: Tables) -> DataFrame:
    """Read the responses with enough partitions to parse them on all cores."""
    return repartition_small_scan(read_table(spark, source, "responses"), "row_id")


def read_submissions(spark: SparkSession, source: Tables) -> DataFrame:
    """Read the submissions, deduplicated by ``submission_id``."""
    return repartition_small_scan(
        read_table(spark, source, "submissions"), "submission_id"
    ).dropDuplicates(["submission_id"])


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as settings or a label order."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
