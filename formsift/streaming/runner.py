"""Write streams to an output directory with exactly-once semantics.

Progress is checkpointed in ``<output>/checkpoint``. By default a query processes the available data and
returns, which suits scheduled jobs. Set ``trigger_interval``, e.g. "1 minute", to keep it running instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from formsift.session import is_local, small_files_conf, with_defaults
from formsift.sources.outputs import Output, Version, scratch_scope

_CHECKPOINT_DIR = "checkpoint"

# Deduplication retains every id, so store its state on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# Without this, a restarted query on a Python data source would stop after replaying the interrupted batch.
_AVAILABLE_NOW_CONF = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": True}


def _run_streaming_query(
    writer: DataStreamWriter, output: Output, trigger_interval: str | None
) -> None:
    spark = output.spark
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # Unlike batch jobs, streams cannot coalesce small shuffle partitions, and each opens and commits a state store.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    with with_defaults(
        spark, _ROCKSDB_STATE_STORE_CONF | _AVAILABLE_NOW_CONF | shuffle_conf
    ), small_files_conf(spark):
        query = writer.option(
            "checkpointLocation", (output / _CHECKPOINT_DIR).path
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_stream(
    stream: DataFrame,
    output: Output,
    name: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to the Parquet table ``<output>/<name>``, and return the table."""
    path = f"{output.path}/{name}"
    writer = stream.writeStream.format("parquet").option("path", path)
    _run_streaming_query(
        writer.partitionBy(*partition_by) if partition_by else writer,
        output,
        trigger_interval,
    )
    return output.spark.read.schema(stream.schema).parquet(path)


def merge_stream(
    stream: DataFrame,
    output: Output,
    merge_fn: Callable[[DataFrame, Version], None],
    trigger_interval: str | None = None,
) -> None:
    """Call ``merge_fn`` on each micro-batch to write a new version of ``output``.

    Batch n becomes version n + 1, reserving version 0 for the initial state. A batch replayed after a
    restart is skipped if its version is already committed. Scratch tables are scoped to their batch.
    """
    if not (output / _CHECKPOINT_DIR).exists() and any(
        version.number for version in output.versions()
    ):
        raise ValueError(
            f"{output.path} holds results but no checkpoint, so new batches would pass for finished ones"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Even a skipped batch must be evaluated once for the streaming state to advance.
        batch.persist().count()
        try:
            if all(version.number <= batch_id for version in output.versions()):
                with scratch_scope(output.spark), output.new_version(
                    batch_id + 1
                ) as version:
                    merge_fn(batch, version)
        finally:
            batch.unpersist()

    _run_streaming_query(
        stream.writeStream.foreachBatch(process_batch), output, trigger_interval
    )
