"""Executor-side scanning and reading of a single byte range of a CSV file.

A range owns the lines that start within it and the records that start on those lines. It cannot determine on its own
whether its first line continues a quoted field, so it is scanned for both cases first and read once the state is known.
"""

import hashlib
import io
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from formsift.sources.storage import resolve_filesystem

# Chunk size used when splitting lines into records.
CHUNK_BYTES = 1 << 18

# A file's digest is the XOR of hashes over blocks of this size, so it is independent of range boundaries.
_DIGEST_BYTES = 1 << 16

# Compressed files are not splittable and must be read from the start as a single range.
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".lz4", ".zst")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()

# A quote opens a quoted field only at the start of the field. Inside one, quotes are escaped by doubling.
_RECORD_PATTERN = re.compile(
    rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
)
_BLANK_RECORD_OR_REST = re.compile(
    rb"[ \t]*+\r?\n|(%s|.++)" % _RECORD_PATTERN.pattern, re.DOTALL
)


class RangeSummary(NamedTuple):
    """A range's partial digest, plus its record count and final quote state for each initial quote state."""

    digest: int
    n_if_outside: int
    open_if_outside: int
    n_if_inside: int
    open_if_inside: int


def _split_records(
    lines: bytes, starts_in_quotes: bool
) -> tuple[bytes, list[bytes], bool]:
    """Return the previous record's continuation, the new records, and whether the lines end inside quotes."""
    records = list(
        filter(
            None,
            _BLANK_RECORD_OR_REST.findall(b'"' + lines if starts_in_quotes else lines),
        )
    )
    ends_in_quotes = bool(records) and not _RECORD_PATTERN.fullmatch(records[-1])
    return (
        (records[0][1:], records[1:], ends_in_quotes)
        if starts_in_quotes
        else (b"", records, ends_in_quotes)
    )


def _read_lines(file: BinaryIO, size: int) -> bytes:
    """Read the complete lines that start within the next ``size`` bytes."""
    lines = file.read(size)
    if lines and not lines.endswith(b"\n"):
        lines += file.readline().removesuffix(b"\n") + b"\n"
    return lines


class FileRange(NamedTuple):
    """The byte range from ``start`` to ``end`` of the file version identified by ``size`` and ``modified``."""

    path: str
    size: int
    modified: int
    start: int
    end: int

    def is_current(self) -> bool:
        """Return whether the file's size and modification time are unchanged."""
        file_system, path = resolve_filesystem(self.path)
        file_info = file_system.get_file_info(path)
        return (file_info.size, file_info.mtime_ns or 0) == (self.size, self.modified)

    @contextmanager
    def _opened(self, offset: int) -> Iterator[BinaryIO]:
        file_system, path = resolve_filesystem(self.path)
        opener = (
            file_system.open_input_stream
            if path.endswith(COMPRESSED_SUFFIXES)
            else file_system.open_input_file
        )
        with io.BufferedReader(
            opener(path), min(self.end - self.start + _DIGEST_BYTES, 4 << 20)
        ) as file:
            if offset:
                file.seek(min(offset, self.size))
            yield file

    def _runs(
        self, starts_in_quotes: bool, chunk_bytes: int, finish: bool
    ) -> Iterator[tuple[bytes, list[bytes], bool]]:
        """Apply ``_split_records`` to each chunk. With ``finish``, read past the range to complete its last record."""
        with self._opened(max(self.start - 1, 0)) as file:
            offset, in_quotes, has_record = (
                self.start and self.start - 1 + len(file.readline()),
                starts_in_quotes,
                False,
            )
            while offset < self.end and (
                lines := _read_lines(file, min(chunk_bytes, self.end - offset))
            ):
                continuation, records, in_quotes = _split_records(
                    lines if offset else lines.removeprefix(_BYTE_ORDER_MARK), in_quotes
                )
                offset, has_record = offset + len(lines), has_record or bool(records)
                yield continuation, records, in_quotes
            while (
                finish
                and has_record
                and in_quotes
                and (lines := _read_lines(file, chunk_bytes))
            ):
                continuation, next_records, in_quotes = _split_records(lines, True)
                in_quotes = in_quotes and not next_records
                yield continuation, [], in_quotes

    def records(
        self, starts_in_quotes: bool, chunk_bytes: int
    ) -> Iterator[list[bytes]]:
        """Yield batches of records without line endings. An unclosed quote consumes the rest of the file."""
        partial_record = []
        for continuation, records, in_quotes in self._runs(
            starts_in_quotes, chunk_bytes, finish=True
        ):
            if partial_record:
                partial_record.append(continuation)
                if records or not in_quotes:
                    records, partial_record = [b"".join(partial_record), *records], []
            if in_quotes and records:
                partial_record = [records.pop()]
            if records:
                yield [record[:-1].removesuffix(b"\r") for record in records]
        if partial_record:
            yield [b"".join(partial_record)[:-1]]

    def header(self) -> bytes | None:
        """Return the first record of the file."""
        return next(
            self._replace(start=0, end=sys.maxsize).records(False, 1 << 10), [None]
        )[0]

    def survey(self, chunk_bytes: int) -> RangeSummary:
        """Scan the range and return the summary used to resolve quote states and record offsets across ranges."""
        block_offsets = range(
            self.start + -self.start % _DIGEST_BYTES, self.end, _DIGEST_BYTES
        )
        digest = 0
        stats = []
        with self._opened(block_offsets.start) as file:
            for offset, block in zip(
                block_offsets, iter(lambda: file.read(_DIGEST_BYTES), b"")
            ):
                digest ^= int.from_bytes(
                    hashlib.sha256(b"%d:%s" % (offset, block)).digest()[:8], signed=True
                )
        for starts_in_quotes in (False, True) if self.start else (False,):
            n_records, in_quotes = 0, starts_in_quotes
            for _, records, in_quotes in self._runs(
                starts_in_quotes, chunk_bytes, finish=False
            ):
                n_records += len(records)
            stats += n_records, int(in_quotes)
        return RangeSummary(digest, *stats[:2], *stats[-2:])
