"""Scan documents for credentials, including those inside nested URL, Unicode, base64 and compression layers."""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formsift.llm.arrays import split_batches
from formsift.llm.corpus import select_id_and_text
from formsift.llm.layers import DecodedLayer, Span, iter_compressed_streams, unwrap

# Maps each kind of secret to a pattern that captures it and the minimum length of the capture group.
# The kinds are values assigned to a sensitive key name, cloud access keys and long hex strings.
PATTERNS = {
    "assign": (
        re.compile(
            rb"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)"
        ),
        6,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f]{24,})"), 24),
}

_UNSEARCHED = "unsearched"
_KINDS = (*PATTERNS, _UNSEARCHED)
_SPAN_SCHEMA = "start bigint, end bigint, encodings array<string>"
_SCHEMA = f"doc_id bigint, secrets array<struct<kind string, {_SPAN_SCHEMA}>>, unsearched array<struct<{_SPAN_SCHEMA}>>"

DecodingSteps = tuple[DecodedLayer, ...]


class ScanLimits(NamedTuple):
    """Limits that stop the scan of one payload, such as a nested decompression bomb, without affecting the others.

    A payload's streams may decompress to ``inflation`` times its size, twice the maximum ratio of one gzip layer. The
    payload and each stream window may decode to ``expansion`` times their size. ``spare_bytes`` is added to both limits.
    """

    inflation: int = 2048
    expansion: int = 32
    spare_bytes: int = 64 << 20


def _matches(data: bytes) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(data)
            if len(match[1]) >= min_length
        )


def _to_document_span(span: Span, steps: DecodingSteps) -> Span:
    """Map a span in a decoded layer back through its decoding steps to the original document."""
    start, end = span
    for step in reversed(steps):
        start = step.origin(start)[0]
        end = step.origin(end - 1)[1]
    return start, end


class _Worklist:
    """Worklist that scans a document's decoded layers until no new ones appear.

    Layers are deduplicated by content and start offset in the document. A payload that decodes to itself, or is
    reachable by several decoding paths, is therefore scanned once, while copies at other offsets are still scanned.
    """

    def __init__(self, guard: ScanLimits, with_names: bool):
        self._guard = guard
        self._group = 0 if with_names else 1
        self._seen = set()

    def _new(
        self, layers: Iterable[DecodedLayer], steps: DecodingSteps
    ) -> Iterator[tuple[bytes, DecodingSteps]]:
        for layer in (layer for layer in layers if layer.data):
            child_steps = (*steps, layer._replace(data=b""))
            dedup_key = _to_document_span((0, 1), child_steps)[
                0
            ], xxhash.xxh3_128_digest(layer.data)
            if dedup_key not in self._seen:
                self._seen.add(dedup_key)
                yield layer.data, child_steps

    def _search_payload(
        self, size: int, layers: deque, streams: deque
    ) -> Iterator[tuple[str, Span, DecodingSteps]]:
        """Scan layers breadth-first. Stream windows are read round-robin, and only when no layer is queued."""
        inflation, expansion, spare_bytes = self._guard
        inflate_budget = inflation * size + spare_bytes
        decode_budget = expansion * size + spare_bytes
        while layers or streams:
            if layers:
                data, steps = layers.popleft()
                yield from (
                    (kind, match.span(self._group), steps)
                    for kind, match in _matches(data)
                )
                streams.extend(
                    (windows, steps) for windows in iter_compressed_streams(data)
                )
                for decoded, child_steps in self._new(unwrap(data), steps):
                    if (decode_budget := decode_budget - len(decoded)) < 0:
                        yield _UNSEARCHED, (0, len(decoded)), child_steps
                    else:
                        layers.append((decoded, child_steps))
                continue
            windows, steps = streams.popleft()
            window = next(windows)
            inflate_budget = inflate_budget - len(window.data)
            decode_budget = expansion * len(window.data) + spare_bytes
            if window.data and (
                inflate_budget < 0
                or window.ran_out
                and any(step.is_cut for step in steps)
            ):
                yield _UNSEARCHED, (0, 1), (*steps, window)
            if inflate_budget >= 0:
                layers.extend(self._new([window], steps))
                streams.extend([(windows, steps)] if window.is_cut else [])

    def search(self, document: bytes) -> Iterator[tuple[str, Span, DecodingSteps]]:
        """Yield each finding with its span in the innermost layer. Top-level payloads are scanned independently."""
        yield from (
            (kind, match.span(self._group), ()) for kind, match in _matches(document)
        )
        for payload in list(self._new(unwrap(document), ())):
            yield from self._search_payload(len(payload[0]), deque([payload]), deque())
        for windows in iter_compressed_streams(document):
            yield from self._search_payload(
                len(document), deque(), deque([(windows, ())])
            )


def _scan_document(
    document: bytes, guard: ScanLimits, with_names: bool = False
) -> list[tuple]:
    findings = {}
    for kind, span, steps in _Worklist(guard, with_names).search(document):
        (start, end), encodings = _to_document_span(span, steps), [
            step.encoding for step in steps
        ]
        key = start, _KINDS.index(kind), end
        findings[key] = min(findings.get(key, encodings), encodings, key=len)
    char_offsets = {0: 0}
    for prev_offset, offset in pairwise(
        sorted({0, *(bound for start, _, end in findings for bound in (start, end))})
    ):
        char_offsets[offset] = char_offsets[prev_offset] + len(
            document[prev_offset:offset].decode(errors="ignore")
        )
    return [
        (_KINDS[kind], char_offsets[start], char_offsets[end], encodings)
        for (start, kind, end), encodings in sorted(findings.items())
    ]


def _scan_batches(
    schema: pa.Schema,
    guard: ScanLimits,
    with_names: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        documents = batch["text"].cast(pa.large_binary()).to_pylist()
        batch_findings = [
            _scan_document(document, guard, with_names) for document in documents
        ]
        secrets = [
            [finding for finding in findings if finding[0] != _UNSEARCHED]
            for findings in batch_findings
        ]
        unsearched = [
            [finding[1:] for finding in findings if finding[0] == _UNSEARCHED]
            for findings in batch_findings
        ]
        yield pa.record_batch([batch["doc_id"], secrets, unsearched], schema)


def scan_for_secrets(
    docs: DataFrame, guard: ScanLimits = ScanLimits(), with_names: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``secrets`` and ``unsearched`` for every row, without a shuffle.

    Each secret has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and the ``encodings`` decoded
    to reach it (outermost first, empty for plaintext). Secrets are sorted by start, then kind. A secret inside a
    compressed stream gets the span of the part of the stream read so far. An assignment's span covers its value, or
    the full match starting at the key name if ``with_names`` is set.

    Text length and nesting depth are unbounded. ``unsearched`` lists the spans of payloads that exceeded the ``guard``
    limits and of streams truncated by an outer stream's window, so that neither is mistaken for clean.

    Null and empty texts have no secrets. Ids are passed through unchanged, including nulls and duplicates. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    schema = StructType.fromDDL(_SCHEMA)
    return select_id_and_text(docs).mapInArrow(
        partial(_scan_batches, to_arrow_schema(schema), guard, with_names), schema
    )
