"""Parallel reader for CSV files of any size, including files with multiline quoted fields.

Whether a byte range starts inside quotes depends on all preceding ranges. The data source scans each range for both
cases, and running totals over those summaries resolve its actual quote state and first record number. A second pass
then reads the records. Only the summaries are shuffled: one small row per several megabytes of input.
"""

import json
import math
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formsift.operators.sizing import measure
from formsift.sources import csv_source
from formsift.sources.csv_ranges import CHUNK_BYTES, FileRange
from formsift.sources.csv_source import (
    OPEN_COST_BYTES,
    MAX_TASK_BYTES,
    CsvExports,
    FileListing,
    list_files,
)
from formsift.sources.outputs import qualify_path

_RECORD_RUN_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "records": pa.list_(pa.binary()),
        "header": pa.binary(),
        "n_before": pa.int64(),
        "is_first": pa.bool_(),
    }
)


def _reader_options(spark: SparkSession, path: str) -> dict[str, object]:
    spark.dataSource.register(CsvExports)
    cores = spark.sparkContext.defaultParallelism
    return {
        "format": CsvExports.name(),
        "path": path,
        "cores": cores,
        "range_bytes": csv_source.RANGE_BYTES,
    }


def stream_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Stream range summaries for new or modified files. Pass each micro-batch to ``ranges_to_uploads``."""
    return spark.readStream.load(**_reader_options(spark, qualify_path(spark, path)))


def read_uploads(
    spark: SparkSession,
    path: str,
    since: FileListing | None = None,
    until: FileListing | None = None,
) -> DataFrame:
    """Read a file, glob or directory tree through ``ranges_to_uploads``, skipping files unchanged from ``since``."""
    path = qualify_path(spark, path)
    listings = {
        "since": json.dumps(since or {}),
        "until": json.dumps(list_files(path) if until is None else until),
    }
    changed_path = F.min(F.when(F.col("digest").isNull(), F.col("path")))
    ranges = measure(
        spark.read.load(**_reader_options(spark, path), **listings), lost=changed_path
    )
    if ranges.totals["lost"]:
        raise OSError(f"{ranges.totals['lost']} changed while it was being read")
    return ranges_to_uploads(ranges.table)


def ranges_to_uploads(ranges: DataFrame) -> DataFrame:
    """Return each range with ``file_id``, ``file_name``, quote state ``starts_inside`` and record offset ``n_before``.

    The file ID hashes the relative path and an order-sensitive content digest, so it is stable when the file is
    touched or its directory is moved, and changes with the content. Files modified during the scan are dropped,
    because the next listing will pick them up.
    """
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A range either resets the quote state to a fixed value, preserves it or flips it.
    open_if_outside = F.col("open_if_outside")
    open_if_inside = F.col("open_if_inside")
    n_flips = F.col("n_flips")
    last_reset = F.last(
        F.when(open_if_outside == open_if_inside, open_if_outside + n_flips),
        ignorenulls=True,
    ).over(preceding_window)
    n_records = F.when(F.col("starts_inside"), F.col("n_if_inside")).otherwise(
        F.col("n_if_outside")
    )
    is_complete = F.bool_and(F.col("digest").isNotNull()).over(file_window)
    digest = F.bit_xor("digest").over(file_window)
    return (
        ranges.withColumn(
            "n_flips",
            F.zeroifnull(
                F.count_if(open_if_outside > open_if_inside).over(preceding_window)
            ),
        )
        .withColumn("starts_inside", (F.zeroifnull(last_reset) + n_flips) % 2 == 1)
        .withColumn("n_before", F.zeroifnull(F.sum(n_records).over(preceding_window)))
        .withColumn("file_id", F.when(is_complete, F.xxhash64("file_name", digest)))
        .where(F.col("file_id").isNotNull())
        .select("file_id", "file_name", *FileRange._fields, "starts_inside", "n_before")
    )


def _read_record_runs(
    piece_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        file_range = FileRange(*map(row.get, FileRange._fields))
        metadata = row | {
            "header": file_range.header(),
            "is_first": file_range.start == 0,
        }
        for records in file_range.records(row["starts_inside"], piece_bytes):
            yield pa.RecordBatch.from_pylist(
                [metadata | {"records": records}], _RECORD_RUN_SCHEMA
            )
            metadata |= {
                "n_before": metadata["n_before"] + len(records),
                "is_first": False,
            }
        if metadata["is_first"]:
            yield pa.RecordBatch.from_pylist(
                [metadata | {"records": []}], _RECORD_RUN_SCHEMA
            )
        if not file_range.is_current():
            raise OSError(f"{file_range.path} changed while it was being read")


def read_complete_records(uploads: DataFrame) -> DataFrame:
    """Return batches of consecutive ``records`` with ``file_id``, ``file_name``, ``header`` and offset ``n_before``.

    ``is_first`` is true for exactly one row per file, including files with no records.
    """
    ranges = measure(
        uploads, size=F.sum(F.least("end", "size") - F.col("start") + OPEN_COST_BYTES)
    )
    cores = uploads.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(ranges.n_rows, cores),
        math.ceil((ranges.totals["size"] or 0) / MAX_TASK_BYTES),
    )
    read_partition = partial(
        _read_record_runs, min(CHUNK_BYTES, csv_source.RANGE_BYTES)
    )
    batches = ranges.table.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_RUN_SCHEMA)
    )
    return batches.withColumns(
        {
            "records": batches["records"].cast("array<string>"),
            "header": batches["header"].cast("string"),
        }
    )
