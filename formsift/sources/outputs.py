"""Versioned output directories with atomic commits, and scratch tables on shared storage.

A job writes its Parquet tables to a new subdirectory and then writes a commit marker for it::

    <output>/000002-5f3a9c1e/features/part-*.parquet
    <output>/000002-5f3a9c1e/feature_names/part-*.parquet
    <output>/_finished/000002-5f3a9c1e

Readers only see committed subdirectories, so a job can be interrupted at any point and rerun.
Output is never overwritten or deleted. An output directory supports one application at a time.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formsift.session import is_local
from formsift.sources.storage import resolve_filesystem
from formsift.sources.tables import create_small_table

_MARKER_DIR = "_finished"
_MARKER_PATTERN = re.compile(rf"/{_MARKER_DIR}/(([0-9]+)-[0-9a-f]+)")
_WILDCARD = re.compile(r"[*?\[\]{}]")

# Spark local property that identifies a thread's ``scratch_scope``. Child threads inherit it.
_SCOPE_KEY = "formsift.scratch.scope"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves identically in every task."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape wildcard characters so readers do not interpret the path as a glob."""
    return _WILDCARD.sub(r"\\\g<0>", path)


def _glob_as_text(spark: SparkSession, base_dir: str, pattern: str) -> str:
    """Return the paths matching a glob as a single string, which keeps the number of Py4J calls constant."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    return spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a new file to any file system that Spark can access."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file written by ``write_file``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _write(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    table.write.parquet(path, partitionBy=list(partition_by) or None)
    return table.sparkSession.read.schema(table.schema).parquet(path)


BatchConverter = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _write_converted(
    table: DataFrame, converter: BatchConverter, schema: StructType, path: str
) -> DataFrame:
    spark = table.sparkSession
    arrow_schema = to_arrow_schema(schema)
    output_dir = qualify_path(spark, path)
    if _exists(spark, output_dir):
        raise FileExistsError(output_dir)
    try:
        file_system, fs_path = resolve_filesystem(output_dir)
        file_system.create_dir(fs_path)
    except (OSError, pa.ArrowException):
        return _write(table.mapInArrow(converter, schema), path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write to a hidden temp file and rename it once complete. Task retries overwrite the same final path."""
        (task_fs, task_fs_path), temp_name = (
            resolve_filesystem(output_dir),
            f"_{uuid.uuid4().hex}",
        )
        with pq.ParquetWriter(
            f"{task_fs_path}/{temp_name}", arrow_schema, task_fs
        ) as writer:
            for batch in converter(batches):
                writer.write_batch(batch.cast(arrow_schema))
        task_fs.move(
            f"{task_fs_path}/{temp_name}",
            f"{task_fs_path}/part-{TaskContext.get().partitionId():05d}.parquet",
        )
        return iter(())

    table.mapInArrow(write_partition, "nothing int").collect()
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Version:
    """A set of tables that are committed together."""

    spark: SparkSession
    path: str
    number: int

    def write(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        return _write(table, f"{self.path}/{name}", partition_by)

    def write_converted(
        self, name: str, table: DataFrame, converter: BatchConverter, schema: StructType
    ) -> DataFrame:
        """Write ``table.mapInArrow(converter, schema)`` and read it back. Input partitions must be deterministic.

        If Arrow can access the directory, each task writes its batches directly, which is much faster for long arrays.
        """
        return _write_converted(table, converter, schema, f"{self.path}/{name}")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table from this version. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(
            f"{self.path}/{name}"
        )

    def has(self, name: str) -> bool:
        """Return whether this version contains the table."""
        return _exists(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class Output:
    """A job's output directory, whose numbered versions are either full snapshots or incremental appends."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Output":
        return Output(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the output directory exists, with or without committed versions."""
        return _exists(self.spark, self.path)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = _MARKER_PATTERN.findall(
            _glob_as_text(self.spark, self.path, f"{_MARKER_DIR}/*")
        )
        committed = [
            Version(self.spark, f"{self.path}/{name}", int(number))
            for name, number in markers
        ]
        return sorted(committed, key=lambda version: (version.number, version.path))

    def versions_since(self, name: str) -> list[Version]:
        """Return the committed versions starting at the latest that contains the table, or all if none does."""
        versions = self.versions()
        return versions[
            next(
                (i for i in reversed(range(len(versions))) if versions[i].has(name)), 0
            ) :
        ]

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no finished output")
        return versions[-1]

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a snapshot table from the latest version."""
        return self.latest().read(name, schema)

    def read_all(
        self, name: str, schema: str, versions: Sequence[Version] | None = None
    ) -> DataFrame:
        """Read an incremental table from all or the given versions in one scan. It is empty if none contains it."""
        versions = self.versions() if versions is None else versions
        dirs_with_table = set(
            re.findall(
                rf"([^/]+)/{re.escape(name)}[,}}]",
                _glob_as_text(self.spark, self.path, f"*/{name}"),
            )
        )
        paths = [
            f"{version.path}/{name}"
            for version in versions
            if version.path.rpartition("/")[2] in dirs_with_table
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_table(self.spark, [], schema)
        )

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if number is None:
            number = max((version.number for version in self.versions()), default=0) + 1
        name = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        yield Version(self.spark, f"{self.path}/{name}", number)
        write_file(self.spark, f"{self.path}/{_MARKER_DIR}/{name}")

    def write(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit a single-table version and return a DataFrame backed by the written files."""
        with self.new_version() as version:
            return version.write(name, table, partition_by)


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def scratch_folder(spark: SparkSession) -> str:
    """This application's part of the shared folder that the session names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="formsift-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/formsift-{sc.applicationId}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under ``scratch_folder``."""
    return f"{scratch_folder(spark)}/{name}-{uuid.uuid4().hex}"


def scoped_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that is deleted when the current ``scratch_scope`` exits."""
    scope = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    return scratch_path(spark, f"{scope}/{name}" if scope else name)


def resolve_output(spark: SparkSession, path: str | None) -> Output:
    """Return the output at ``path``, falling back to a new scratch directory if no path is given."""
    return Output(spark, path.rstrip("/") if path else scratch_path(spark, "output"))


def materialize(table: DataFrame) -> DataFrame:
    """Compute a table once and truncate its lineage, using shared storage so the result survives executor loss."""
    path = scoped_path(table.sparkSession, "table")
    materialized_df = _write(table, path)
    materialized_df._scratch_path = path
    return materialized_df


def _broadcasts_by_scope(spark: SparkSession) -> dict[str, list[Broadcast]]:
    """Return the broadcast registry, stored on the SparkContext because module globals can be serialized to tasks."""
    return vars(spark.sparkContext).setdefault("_scratch_broadcasts", {})


def scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value for a lazy plan. It is unpersisted when the ``scratch_scope`` exits and refetched if needed."""
    broadcast = spark.sparkContext.broadcast(value)
    if scope := spark.sparkContext.getLocalProperty(_SCOPE_KEY):
        _broadcasts_by_scope(spark).setdefault(scope, []).append(broadcast)
    return broadcast


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Release everything materialized in the block on exit. Collect results or write them to an output first.

    Scopes can be nested, and concurrent threads can each have their own.
    """
    sc = spark.sparkContext
    scope = f"scope-{uuid.uuid4().hex}"
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    sc.setLocalProperty(_SCOPE_KEY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope)
        for broadcast in _broadcasts_by_scope(spark).pop(scope, ()):
            broadcast.unpersist()
        if _get_checkpoint_dir(spark):
            file_system, hadoop_path = _resolve_hadoop_path(
                spark, f"{scratch_folder(spark)}/{scope}"
            )
            file_system.delete(hadoop_path, True)


def release_materialized(*tables: DataFrame | None) -> None:
    """Delete the scratch files of tables that are no longer needed. Tables not from ``materialize`` are ignored."""
    for table in tables:
        if table is not None and (path := vars(table).pop("_scratch_path", None)):
            file_system, hadoop_path = _resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)
