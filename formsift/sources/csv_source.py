"""The ``csv_exports`` batch and streaming data source, which summarizes the byte ranges of CSV files.

A *listing* maps each file's relative path to its size and modification time. It serves as the stream offset, and
a batch contains only the files added or modified between two listings. Unlike Spark's built-in file sources, this
source therefore detects files re-uploaded under the same name, as well as zero-byte files.

Options: ``path`` (a file, directory or glob), ``range_bytes``, and the ``since`` and ``until`` listings (batch only).
"""

import json
import re
import sys
from collections.abc import Iterator, Mapping
from fnmatch import fnmatchcase

from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from formsift.sources.csv_ranges import (
    COMPRESSED_SUFFIXES,
    CHUNK_BYTES,
    FileRange,
    RangeSummary,
)
from formsift.sources.storage import resolve_filesystem

RANGE_BYTES = 8 << 20

# Size threshold for packing ranges into a task, and the estimated cost in bytes of opening a file.
MAX_TASK_BYTES = 64 << 20
OPEN_COST_BYTES = 256 << 10

_WILDCARD = re.compile(r"[*?\[]")

FileListing = dict[str, list[int]]


def _split_glob_path(path: str) -> tuple[str, list[str]]:
    """Split a path into its base directory and a glob pattern for each remaining segment."""
    segments = path.rstrip("/").split("/")
    glob_index = next(
        (i for i, segment in enumerate(segments) if _WILDCARD.search(segment)),
        len(segments),
    )
    file_system, fs_path = resolve_filesystem(path)
    file_type = file_system.get_file_info(fs_path).type
    if file_type == fs.FileType.File:
        return "/".join(segments[:-1]), [_WILDCARD.sub(r"[\g<0>]", segments[-1])]
    return (
        ("/".join(segments), [])
        if file_type == fs.FileType.Directory
        else ("/".join(segments[:glob_index]), segments[glob_index:])
    )


def list_files(path: str) -> FileListing:
    """List the files matching a qualified path. As in Spark, names starting with a dot or underscore are skipped."""
    base_dir, patterns = _split_glob_path(path)
    file_system, fs_path = resolve_filesystem(base_dir)
    listing = {}
    for file_info in file_system.get_file_info(
        fs.FileSelector(fs_path, recursive=True)
    ):
        segments = file_info.path.partition(f"{fs_path}/")[2].split("/")
        matches = len(segments) >= len(patterns) and all(
            map(fnmatchcase, segments, patterns)
        )
        if (
            file_info.is_file
            and matches
            and not any(segment.startswith(("_", ".")) for segment in segments)
        ):
            listing["/".join(segments)] = [file_info.size, file_info.mtime_ns or 0]
    return dict(sorted(listing.items()))


class _RangeReader:
    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._cores = int(options.get("cores", 1))
        self._range_bytes = int(options.get("range_bytes", RANGE_BYTES))

    def _between(self, since: FileListing, until: FileListing) -> list[InputPartition]:
        base_dir, _ = _split_glob_path(self._path)
        changed_files = {
            name: metadata
            for name, metadata in until.items()
            if since.get(name) != metadata
        }
        target_bytes = min(
            MAX_TASK_BYTES,
            sum(size + OPEN_COST_BYTES for size, _ in changed_files.values())
            / self._cores,
        )
        tasks, task_bytes = [[]], 0
        for name, (size, modified) in changed_files.items():
            range_bytes = (
                sys.maxsize if name.endswith(COMPRESSED_SUFFIXES) else self._range_bytes
            )
            for start in range(0, max(size, 1), range_bytes):
                if task_bytes >= target_bytes:
                    tasks.append([])
                    task_bytes = 0
                tasks[-1].append(
                    (
                        name,
                        f"{base_dir}/{name}",
                        size,
                        modified,
                        start,
                        start + range_bytes,
                    )
                )
                task_bytes += min(range_bytes, size - start) + OPEN_COST_BYTES * (
                    start == 0
                )
        return list(map(InputPartition, tasks))

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        """Yield one row per range. Summary fields are null if the file was modified or deleted after listing."""
        for name, *range_fields in partition.value:
            file_range = FileRange(*range_fields)
            summary = file_range.is_current() and file_range.survey(
                min(CHUNK_BYTES, self._range_bytes)
            )
            yield name, *file_range, *(
                summary
                if summary and file_range.is_current()
                else [None] * len(RangeSummary._fields)
            )


class _BatchReader(_RangeReader, DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._since = options.get("since", "{}")
        self._until = options.get("until")

    def partitions(self) -> list[InputPartition]:
        until = json.loads(self._until) if self._until else list_files(self._path)
        return self._between(json.loads(self._since), until)


class _StreamReader(_RangeReader, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        return {"files": list_files(self._path)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._between(start["files"], end["files"])


class CsvExports(DataSource):
    """Data source with one row per byte range: ``file_name`` plus the ``FileRange`` and ``RangeSummary`` fields."""

    @classmethod
    def name(cls) -> str:
        return "csv_exports"

    def schema(self) -> str:
        bigint_fields = (*FileRange._fields[1:], *RangeSummary._fields)
        return ", ".join(
            [
                "file_name string",
                "path string",
                *(f"{name} bigint" for name in bigint_fields),
            ]
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options)
