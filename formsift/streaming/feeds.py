"""Streaming sources: a landing directory, or a stored table replayed to backfill a job."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.sources.outputs import Output
from formsift.sources.tables import SCHEMAS

REPLAY_BATCHES = 2


def deduplicate_stream(stream: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream by key. No watermark is used because duplicates can arrive arbitrarily late.

    Spark shuffles all duplicates of a row to the task that holds the state for its key. To limit
    skew from hot keys, duplicates within each Arrow batch are dropped before the shuffle.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[
            np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]
        ] = True
        return pa.array(is_first)

    return stream.filter(
        is_first_in_batch.asNondeterministic()(key_col)
    ).dropDuplicates([key_col])


def stream_table_folder(
    spark: SparkSession, name: str, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream an input table from Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table_as_stream(
    df: DataFrame, name: str, staging: Output, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table in roughly ``n_batches`` micro-batches. Restarts reuse the files in ``staging``."""
    if not staging.versions():
        rows_per_file = max(1, math.ceil(df.count() / n_batches))
        with staging.new_version() as version:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{version.path}/feed"
            )
    version = staging.latest()
    n_files = len(version.read("feed", SCHEMAS[name])._jdf.inputFiles())
    return stream_table_folder(
        staging.spark,
        name,
        f"{version.path}/feed",
        max(1, math.ceil(n_files / n_batches)),
    )
