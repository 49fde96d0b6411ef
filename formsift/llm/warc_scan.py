"""Build an index for unindexed WARC files by splitting each into byte ranges that are scanned in parallel.

A task cannot tell whether its range starts mid-record, so it seeks to the first valid record and marks the skipped
bytes as corrupt. A record that crosses a range boundary then overrides whatever later tasks found inside it: spans
wrongly marked as corrupt, and nested records from a crawled archive stored uncompressed in its payload.
"""

import io
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formsift.llm.joins import join_unique, materialize
from formsift.llm.warc_records import DAMAGED, iter_index_entries
from formsift.sources.outputs import release_materialized
from formsift.sources.storage import resolve_filesystem

# Approximate number of bytes scanned per task. A task indexes the records that start in its ranges.
SCAN_BYTES = 64 << 20

_BUFFER_BYTES = 4 << 20
_BATCH_ROWS = 4096


def _scan_ranges(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_range(file: str, start: int, end: int) -> Iterator[dict]:
        file_system, path = resolve_filesystem(file)
        with file_system.open_input_file(path) as raw_file, io.BufferedReader(
            raw_file, _BUFFER_BYTES
        ) as archive:
            yield from (
                entry | {"file": file}
                for entry in iter_index_entries(archive, start, end)
            )

    index_entries = chain.from_iterable(
        scan_range(**byte_range)
        for batch in batches
        for byte_range in batch.to_pylist()
    )
    while rows := list(islice(index_entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _plan_scan_ranges(files: DataFrame) -> DataFrame:
    """Split files into byte ranges (``file``, ``start``, ``end``) and repartition them across tasks."""
    file_sizes = materialize(
        files.select("path", "length").where("length > 0"),
        size=F.zeroifnull(F.sum("length")),
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(file_sizes.n_rows, parallelism),
        math.ceil(file_sizes.totals["size"] / SCAN_BYTES),
    )
    range_starts = file_sizes.table.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(SCAN_BYTES)))
    )
    end = F.least(F.col("start") + SCAN_BYTES, "length")
    return range_starts.select(
        F.col("path").alias("file"), "start", end.alias("end")
    ).repartition(n_tasks)


def _drop_overlapping_entries(entries: DataFrame) -> DataFrame:
    """Drop entries covered by a record from an earlier range. Partial overlaps are trimmed and marked ``DAMAGED``."""
    end = F.col("offset") + F.col("length")
    first_range = F.expr(f"`offset` div {SCAN_BYTES}")
    last_range = F.expr(f"(`offset` + length - 1) div {SCAN_BYTES}")
    spanned_ranges = entries.where(first_range < last_range).withColumn(
        "number", F.explode(F.sequence(first_range + 1, last_range))
    )
    coverage = spanned_ranges.groupBy(
        F.concat_ws(" ", "number", "file").alias("range")
    ).agg(F.max(end).alias("covered"))
    joined = join_unique(
        entries.withColumn("range", F.concat_ws(" ", first_range, "file")),
        materialize(coverage),
        "range",
        "left",
    )
    start = F.greatest("offset", "covered")
    record_type = F.when(start > F.col("offset"), DAMAGED).otherwise(
        F.col("record_type")
    )
    trimmed = joined.withColumns(
        {"record_type": record_type, "offset": start, "length": end - start}
    )
    return trimmed.where("length > 0 AND record_type IS NOT NULL").select(
        entries.columns
    )


def _merge_corrupt_spans(entries: DataFrame) -> DataFrame:
    """Merge corrupt spans that were split at range boundaries. At most two rows per range are shuffled."""
    offset = F.col("offset")
    end = F.col("offset") + F.col("length")
    is_boundary_span = (F.col("record_type") == DAMAGED) & (
        (offset % SCAN_BYTES == 0) | (end % SCAN_BYTES == 0)
    )
    file_window = Window.partitionBy("file").orderBy("offset")
    fragments = entries.where(is_boundary_span).withColumn(
        "begins", ~offset.eqNullSafe(F.lag(end).over(file_window))
    )
    with_span_ids = fragments.withColumn(
        "stretch", F.count_if("begins").over(file_window)
    )
    span_groups = with_span_ids.groupBy("file", "record_type", "stretch")
    merged_spans = span_groups.agg(
        F.min(offset).alias("offset"), F.sum("length").alias("length")
    ).drop("stretch")
    return entries.where(~is_boundary_span).unionByName(
        merged_spans, allowMissingColumns=True
    )


def scan_index(files: DataFrame, schema: StructType) -> DataFrame:
    """Build a materialized index with the given schema for the archives in ``files`` (``path``, ``length``)."""
    raw_entries = materialize(
        _plan_scan_ranges(files).mapInArrow(
            partial(_scan_ranges, to_arrow_schema(schema)), schema
        )
    ).table
    index = materialize(
        _merge_corrupt_spans(_drop_overlapping_entries(raw_entries))
    ).table
    release_materialized(raw_entries)
    return index
