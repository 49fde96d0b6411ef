"""Indexed WARC archives, which allow reading any subset of pages without a full scan.

Tasks write ``.warc.gz`` files and emit each record's file, offset, length, URL and digest, which are stored as a
Parquet index. Reads filter the index, sort the matching entries by offset, and coalesce nearby records into a single
byte-range read. Tasks access the archives through Arrow filesystems.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formsift.llm.corpus import KeyedDocuments, null_to_empty
from formsift.llm.joins import join_skewed, join_unique, materialize
from formsift.llm.page_text import MAX_PAGE_BYTES, decode_page_text
from formsift.llm.warc_records import (
    CONTENT_TYPE,
    DAMAGED,
    RESPONSE,
    REVISIT,
    STATUS,
    has_digest,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from formsift.llm.warc_scan import scan_index
from formsift.sources.outputs import qualify_path, resolve_output
from formsift.sources.storage import resolve_filesystem

# Tasks roll over to a new archive at this size, as recommended by the WARC standard.
ARCHIVE_BYTES = 1 << 30

# Records within GAP_BYTES of each other are coalesced into reads of about RANGE_BYTES.
GAP_BYTES = 64 << 10
RANGE_BYTES = 4 << 20

# Tasks flush a batch once they have buffered this much.
_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 4096

_RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, refers_to_record string, status int, content_type string, content_encoding string"
)
_CONTENT_COLUMNS = (
    "payload",
    "payload_bytes",
    "payload_digest",
    "content_type",
    "content_encoding",
)
_LOCATION_COLUMNS = ("file", "offset", "length")
_INDEX_SCHEMA = f"{_RECORD_SCHEMA}, file string, offset bigint, length bigint"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _record_id(date: str) -> Column:
    """Derive a deterministic UUID from the page and date, so that a retried task writes the same records."""
    hex_digest = F.md5(F.concat_ws(" ", F.lit(date), "key", "url"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _with_originals(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_id``, ``payload`` and, for duplicate payloads, the ``original`` page."""
    keyed = KeyedDocuments.of(
        pages.select(F.col("page_id").alias("doc_id"), "url", "html")
    ).ids(["url", "html"])
    page = F.struct(
        F.col("doc_id").alias("page_id"), "url", _record_id(date).alias("record_id")
    )
    payload = null_to_empty("html").cast("binary")
    is_large = F.octet_length(null_to_empty("html")) >= min_revisit_bytes
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    content_hash = F.when(is_large, F.unhex(F.sha2(payload, 256)))
    hashed_pages = keyed.select(
        "key",
        page.alias("page"),
        payload.alias("payload"),
        content_hash.alias("content"),
    )

    # Keys increase with IDs, but rows with a null ID have the largest keys, so use those only as a fallback.
    original_key = F.coalesce(
        F.max(F.when(F.col("doc_id").isNotNull(), F.col("key"))), F.max("key")
    )
    groups = (
        keyed.where(is_large)
        .groupBy(content_hash.alias("content"))
        .agg(original_key.alias("key"), F.count("*").alias("count"))
    )
    duplicates = materialize(groups.where("count > 1"))
    if not duplicates.n_rows:
        return hashed_pages.select(
            "page.*",
            "payload",
            F.lit(None).cast(hashed_pages.schema["page"].dataType).alias("original"),
        )
    originals = materialize(
        join_unique(hashed_pages.select("key", "page"), duplicates, "key").select(
            "content", "count", "page.*"
        )
    )
    # Give each small page a unique join key to avoid skew from null keys all landing in one task.
    hashed_pages = hashed_pages.withColumn(
        "content", F.coalesce("content", F.col("page.record_id").cast("binary"))
    )
    original = F.when(
        F.col("record_id") != F.col("page.record_id"),
        F.struct("page_id", "url", "record_id"),
    )
    return join_skewed(hashed_pages, originals, "content", "left").select(
        "page.*", "payload", original.alias("original")
    )


def _append_records(
    archive: pa.NativeFile, pages: Iterable[dict], date: str, limit: int
) -> Iterator[dict]:
    """Write pages until the archive reaches ``limit`` bytes, yielding an index entry for each."""
    for page in pages:
        (record, digest), original = (
            build_page_record(page, date),
            page["original"] or {},
        )
        yield {
            **{name: page[name] for name in ("page_id", "url", "record_id")},
            "record_type": REVISIT if original else RESPONSE,
            "payload_bytes": len(page["payload"]),
            "payload_digest": digest,
            "refers_to": original.get("page_id"),
            "refers_to_record": original.get("record_id"),
            "status": STATUS,
            "content_type": CONTENT_TYPE,
            "offset": archive.tell(),
            "length": archive.write(record),
        }
        if archive.tell() >= limit:
            return


def _write_archives(
    schema: pa.Schema,
    folder: str,
    date: str,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to archives and yield batches of index entries.

    Each file is written to a temporary path and renamed to a digest of its entries once complete, so a retried task
    cannot corrupt an archive.
    """
    (file_system, path), pages = resolve_filesystem(folder), _rows(batches)
    for first_page in pages:
        file_system.create_dir(path)
        temp_path = f"{path}/_{uuid.uuid4().hex}.open"
        hasher = hashlib.sha256()
        index_batches = []
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            archive.write(
                build_warcinfo_record(
                    uuid.uuid5(uuid.NAMESPACE_URL, first_page["record_id"]).urn, date
                )
            )
            index_entries = _append_records(
                archive, chain([first_page], pages), date, limit
            )
            while batch := list(islice(index_entries, _BATCH_ROWS)):
                hasher.update(repr(batch).encode())
                index_batches.append(pa.RecordBatch.from_pylist(batch, schema))
        filename = f"{hasher.hexdigest()[:32]}.warc.gz"
        file_system.move(temp_path, f"{path}/{filename}")
        for batch in index_batches:
            yield batch.set_column(
                schema.get_field_index("file"), "file", pa.repeat(filename, len(batch))
            )


def coalesce_ranges(
    entries: Iterable[dict], gap: int, limit: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Yield ``(start, end, entries)`` per byte range to read. Entries must be from one file, sorted by ``offset``."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        offset = entry["offset"]
        if range_entries and (
            offset - end > gap
            or offset - start >= limit
            or len(range_entries) == _BATCH_ROWS
        ):
            yield start, end, range_entries
            range_entries = []
        start = start if range_entries else offset
        end = offset + entry["length"]
        range_entries.append(entry)
    if range_entries:
        yield start, end, range_entries


def _fetch_records(
    entries: Iterable[dict], gap: int, limit: int
) -> Iterator[tuple[dict, dict]]:
    """Yield each index entry with the record it points to, verifying the payload digest."""
    for file, file_entries in groupby(entries, itemgetter("file")):
        file_system, path = resolve_filesystem(file)
        with file_system.open_input_file(path) as archive:
            for start, end, range_entries in coalesce_ranges(file_entries, gap, limit):
                data = archive.read_at(end - start, start)
                for (offset, length), record_entries in groupby(
                    range_entries, itemgetter("offset", "length")
                ):
                    try:
                        record = parse_record(
                            gzip.decompress(
                                data[offset - start : offset - start + length]
                            )
                        )
                    except (EOFError, OSError, ValueError, zlib.error) as error:
                        raise ValueError(
                            f"{file} is damaged at byte {offset}: {error}"
                        ) from error
                    for entry in record_entries:
                        if not record or not has_digest(
                            record, entry["payload_digest"]
                        ):
                            raise ValueError(
                                f"{file} does not hold the indexed payload at byte {offset}"
                            )
                        yield entry, record


def _read_ranges(
    schema: pa.Schema,
    taken: Iterable[str],
    gap: int,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of index entries, populating the columns in ``taken`` from the records they point to."""
    rows, buffered_bytes = [], 0
    for entry, record in _fetch_records(_rows(batches), gap, limit):
        rows.append(entry | {name: record.get(name) for name in taken})
        buffered_bytes += len(record.get("payload", b"")) + entry["length"]
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _decode_pages(
    schema: pa.Schema, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode payloads and rebatch by decoded size, which may be a thousand times the payload size."""
    pages, buffered_size = [], 0
    for record in _rows(batches):
        html, problem = decode_page_text(
            record.pop("payload"),
            record["content_type"],
            record["content_encoding"],
            limit,
        )
        pages.append(record | {"html": html, "problem": problem})
        buffered_size += len(html or b"")
        if buffered_size >= _BATCH_BYTES or len(pages) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(pages, schema)
            pages, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(pages, schema)


@dataclass(frozen=True)
class WebArchive:
    """A set of WARC files accessed through an index.

    ``index`` has one row per response or revisit: ``page_id``, ``url``, ``record_id``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` (SHA-1), a revisit's target (``refers_to``, ``refers_to_record``), the HTTP
    ``status``, ``content_type`` and ``content_encoding``, and the record's ``file``, ``offset`` and ``length``.
    """

    index: DataFrame

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        output: str | None = None,
        min_revisit_bytes: int = 1000,
        date: datetime | None = None,
    ) -> "WebArchive":
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new version of ``output``.

        The payload is the UTF-8 encoded HTML, of any length, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a response, and the others become
        revisits of it. Null IDs rank lowest, and duplicate rows each get their own record.

        URLs are percent-encoded in headers, with ``about:blank`` for a missing URL; the index stores them unchanged.
        Other columns are ignored regardless of name. Empty input produces no files and an empty index. Only digests
        are shuffled, unless the list of duplicate payloads is too large to broadcast.
        """
        spark = pages.sparkSession
        schema = StructType.fromDDL(_INDEX_SCHEMA)
        date = (
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        folder = resolve_output(spark, output)
        with folder.new_version() as version:
            archive_dir = qualify_path(spark, f"{version.path}/archives")
            write_partition = partial(
                _write_archives,
                to_arrow_schema(schema),
                archive_dir,
                date,
                ARCHIVE_BYTES,
            )
            version.write(
                "index",
                _with_originals(pages, date, min_revisit_bytes).mapInArrow(
                    write_partition, schema
                ),
            )
        return cls.open(spark, folder.path)

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> "WebArchive":
        """Open the latest version committed by ``write``, even if the folder has since been moved."""
        version = resolve_output(spark, output).latest()
        file_path = F.concat(
            F.lit(qualify_path(spark, f"{version.path}/archives") + "/"), "file"
        )
        return cls(version.read("index", _INDEX_SCHEMA).withColumn("file", file_path))

    @classmethod
    def scan(cls, spark: SparkSession, folder: str) -> "WebArchive":
        """Index ``.warc.gz`` files from any crawler, split by byte range. Each record must be gzipped separately.

        Corrupt or truncated records do not fail the scan; they are reported by ``damage``.
        """
        files = spark.read.load(
            folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        return cls(scan_index(files, StructType.fromDDL(_INDEX_SCHEMA)))

    def damage(self) -> DataFrame:
        """Return the ``file``, ``offset`` and ``length`` of each span in which ``scan`` found no valid record."""
        return self.index.where(F.col("record_type") == DAMAGED).select(
            *_LOCATION_COLUMNS
        )

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Read the records whose index rows match ``condition``, as archived, including their ``payload``.

        A revisit gets the payload of the response it refers to, even if that response was not selected, or null if the
        response is not in these archives. A corrupt record or a digest mismatch with the index raises an error.
        """
        schema = StructType.fromDDL(f"{_RECORD_SCHEMA}, payload binary")

        def fetch_columns(entries: DataFrame, taken: Iterable[str]) -> DataFrame:
            read_partition = partial(
                _read_ranges, to_arrow_schema(schema), taken, GAP_BYTES, RANGE_BYTES
            )
            return entries.sortWithinPartitions("file", "offset").mapInArrow(
                read_partition, schema
            )

        bytes_by_type = dict(
            self.index.where(condition).groupBy("record_type").sum("length").collect()
        )

        def read_by_type(record_type: str) -> DataFrame:
            entries = self.index.where(condition).where(
                F.col("record_type") == record_type
            )
            # Index entries are far smaller than their records, so default partitioning would put too many in one task.
            n_ranges = bytes_by_type.get(record_type, 0) // RANGE_BYTES + 1
            n_tasks = max(
                min(n_ranges, entries.sparkSession.sparkContext.defaultParallelism),
                n_ranges // 16,
            )
            locations = entries.select("url", "payload_digest", *_LOCATION_COLUMNS)
            partitioned = locations.repartition(
                n_tasks, "file", F.floor(F.col("offset") / RANGE_BYTES)
            )
            return fetch_columns(
                partitioned, [name for name in schema.names if name != "url"]
            )

        if REVISIT not in bytes_by_type:
            return read_by_type(RESPONSE)
        revisits = materialize(read_by_type(REVISIT).drop("payload")).table
        referenced_ids = materialize(revisits.groupBy("refers_to_record").count())
        responses = self.index.where(F.col("record_type") == RESPONSE)
        locations = responses.select(
            F.col("record_id").alias("refers_to_record"), *_LOCATION_COLUMNS
        )
        locations = join_unique(
            locations, referenced_ids, "refers_to_record"
        ).dropDuplicates(["refers_to_record"])
        joined = join_skewed(
            revisits, materialize(locations.drop("count")), "refers_to_record", "left"
        )
        resolved = fetch_columns(joined.where("file IS NOT NULL"), _CONTENT_COLUMNS)
        unresolved = joined.where("file IS NULL").drop(*_LOCATION_COLUMNS)
        return (
            read_by_type(RESPONSE)
            .unionByName(resolved)
            .unionByName(unresolved, allowMissingColumns=True)
        )

    def pages(
        self, condition: Column | str = "true", max_bytes: int = MAX_PAGE_BYTES
    ) -> DataFrame:
        """Read the matching records as pages: ``page_id``, ``url``, ``record_id``, ``html`` and ``problem``.

        Payloads are decompressed and decoded according to their headers (see ``decode_page_text``). If a payload is
        missing, corrupt, in an unknown encoding or decompresses to more than ``max_bytes``, its row is kept with a
        null ``html`` and the reason in ``problem``.
        """
        schema = StructType.fromDDL(
            "page_id bigint, url string, record_id string, html string, problem string"
        )
        records = self.read(condition).select(
            *schema.names[:3], "payload", "content_type", "content_encoding"
        )
        return records.mapInArrow(
            partial(_decode_pages, to_arrow_schema(schema), max_bytes), schema
        )
