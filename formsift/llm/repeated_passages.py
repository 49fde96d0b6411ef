"""Exact substring deduplication: remove passages that occur earlier in the corpus, using a sharded suffix array.

Suffixes are partitioned by the seed of their leading bytes (see ``pieces``), so all suffixes starting with the same
window land in one shard. Each shard sorts its suffixes with the difference-cover algorithm and compares adjacent
prefixes to find the first occurrence of each window. All other occurrences are duplicates. Three optimizations keep
the shards small without changing the result:

- A segment with a unique seed has nothing to be compared with, so its text is never shuffled.
- Identical segments are deduplicated to the earliest one, map-side where possible.
- Segments whose seed is too frequent for one shard are split again using longer seeds.

Each run of first occurrences is packed into one integer: start * 256 + number of windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import (
    BATCH_BYTES,
    to_binary_array,
    byte_view,
    sizes_to_offsets,
    slice_by_size,
    run_offsets,
    split_batches,
    split_ranges,
    is_run_start,
)
from formsift.llm.corpus import KeyedDocuments
from formsift.llm.joins import join_skewed, join_unique, materialize
from formsift.llm.pieces import MAX_WINDOWS, split_into_segments
from formsift.llm.suffix_array import first_occurrences
from formsift.operators.sizing import MeasuredTable

# Maximum total bytes of the segments sharing one seed. An average shard is an eighth of this size.
SHARD_BYTES = 1 << 19

_RUN_RADIX = MAX_WINDOWS + 1
_PASSAGE_SCHEMA = "key bigint, start bigint, text binary"


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the given ranges and their offsets in the result."""
    view = memoryview(data)
    joined = b"".join(
        [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return np.frombuffer(joined, np.uint8), sizes_to_offsets(ends - starts)


def _segment_passages(
    length: int, seed_length: int, with_text: bool, passages: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments, one per output row. Long passages are processed in chunks."""
    for batch in passages:
        data, offsets = byte_view(batch["text"])
        rows, starts, ends = split_ranges(
            offsets[:-1], offsets[1:] - length + 1, BATCH_BYTES
        )
        keys = batch["key"].to_numpy()[rows]
        positions = batch["start"].to_numpy()[rows] + starts - offsets[rows]
        for chunk_slice in slice_by_size(ends - starts + length):
            chunks, chunk_offsets = _gather_byte_ranges(
                data, starts[chunk_slice], ends[chunk_slice] + length - 1
            )
            segments = split_into_segments(chunks, chunk_offsets, length, seed_length)
            start = (
                positions[chunk_slice][segments.owners]
                + segments.starts
                - chunk_offsets[segments.owners]
            )
            if with_text:
                texts = _gather_byte_ranges(
                    chunks, segments.starts, segments.ends + length - 1
                )
                extra_cols = {"start": start, "text": to_binary_array(*texts)}
            else:
                extra_cols = {
                    "run": start * _RUN_RADIX + segments.ends - segments.starts,
                    "uses": segments.recurs + 1,
                }
            yield pa.record_batch(
                {
                    "seed": segments.seeds,
                    "key": keys[chunk_slice][segments.owners],
                    **extra_cols,
                }
            )


def _collect_runs_by_document(runs: DataFrame, output_col: str) -> MeasuredTable:
    return materialize(
        runs.repartition("key")
        .groupBy("key")
        .agg(F.collect_list("run").alias(output_col))
    )


def _find_unique_seed_runs(
    texts: DataFrame, length: int, seed_length: int
) -> DataFrame:
    """Return ``key`` and ``run`` for the segments whose seed occurs only once in the corpus."""
    schema = "seed bigint, key bigint, run bigint, uses bigint"
    segments = texts.withColumn("start", F.lit(0)).mapInArrow(
        partial(_segment_passages, length, seed_length, False), schema
    )
    location_aggs = F.min("key").alias("key"), F.min("run").alias("run")
    seeds = segments.groupBy("seed").agg(F.sum("uses").alias("uses"), *location_aggs)
    return seeds.filter("uses = 1").select("key", "run")


def _find_uncovered_windows(
    sizes: np.ndarray, runs: pa.ListArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each range of windows not covered by that text's runs."""
    offsets = sizes_to_offsets(np.maximum(sizes - length + 1, 0) + 1)
    text_indices = np.repeat(np.arange(len(sizes)), runs.value_lengths().fill_null(0))
    # Use global offsets, with a one-window sentinel run after each text so that gaps never merge across texts.
    all_runs = np.sort(
        np.append(
            runs.flatten().to_numpy() + offsets[text_indices] * _RUN_RADIX,
            (offsets[1:] - 1) * _RUN_RADIX + 1,
        )
    )
    starts = np.append(0, (all_runs // _RUN_RADIX + all_runs % _RUN_RADIX)[:-1])
    ends = all_runs // _RUN_RADIX
    starts, ends = starts[starts < ends], ends[starts < ends]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return text_indices, starts - offsets[text_indices], ends - offsets[text_indices]


def _extract_candidate_passages(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passages that may contain a duplicate window or its first occurrence."""
    for batch in split_batches(batches, 8 * BATCH_BYTES):
        data, offsets = byte_view(batch["text"])
        rows, starts, ends = _find_uncovered_windows(
            np.diff(offsets), batch["lone"], length
        )
        texts = to_binary_array(
            *_gather_byte_ranges(
                data, offsets[rows] + starts, offsets[rows] + ends + length - 1
            )
        )
        yield pa.record_batch(
            {"key": batch["key"].take(rows), "start": starts, "text": texts}
        )


def _find_first_runs_by_shard(
    segments: DataFrame, length: int, n_shards: int
) -> DataFrame:
    def find_first_runs(shard: pa.Table) -> pa.Table:
        # Sort segments in corpus order so that the first occurrence in the shard is also the first in the corpus.
        shard = shard.sort_by([("key", "ascending"), ("start", "ascending")])
        data, offsets = byte_view(shard["text"])
        first_positions = first_occurrences(data, offsets, length)
        rows = np.searchsorted(offsets, first_positions, "right") - 1
        run_bounds = run_offsets(
            first_positions - np.arange(len(first_positions)) + rows
        )
        rows = rows[run_bounds[:-1]]
        starts = (
            shard["start"].to_numpy()[rows]
            + first_positions[run_bounds[:-1]]
            - offsets[rows]
        )
        return pa.table(
            {
                "key": shard["key"].take(rows),
                "run": starts * _RUN_RADIX + np.diff(run_bounds),
            }
        )

    shards = segments.select(
        F.pmod(F.xxhash64("seed"), F.lit(n_shards)).alias("shard"),
        "key",
        "start",
        "text",
    )
    return shards.groupBy("shard").applyInArrow(
        find_first_runs, "key bigint, run bigint"
    )


def _find_first_occurrence_runs(
    passages: DataFrame, length: int, seed_lengths: list[int], shard_bytes: int
) -> DataFrame:
    """Return ``key`` and ``run`` for the first occurrence of each window in the passages."""
    run_dfs = []
    for seed_length in seed_lengths:
        segments = passages.mapInArrow(
            partial(_segment_passages, length, seed_length, True),
            f"seed bigint, {_PASSAGE_SCHEMA}",
        )
        earliest = segments.groupBy("seed", "text").agg(
            F.min(F.struct("key", "start")).alias("place")
        )
        distinct = materialize(earliest.select("seed", "place.*", "text"))
        seeds = distinct.table.groupBy("seed").agg(
            F.count("*").alias("count"), F.sum(F.length("text")).alias("size")
        )
        # A seed as long as the window identifies a single window, so it has few distinct segments.
        skewed_seeds = materialize(
            seeds.filter((F.col("size") > shard_bytes) & F.lit(seed_length < length))
        )
        unskewed_segments = join_skewed(
            distinct.table, skewed_seeds, "seed", "left_anti"
        )
        run_dfs.append(
            _find_first_runs_by_shard(
                unskewed_segments, length, distinct.n_bytes * 8 // shard_bytes + 1
            )
        )
        if not skewed_seeds.n_rows:
            break
        passages = join_skewed(distinct.table, skewed_seeds, "seed", "left_semi").drop(
            "seed"
        )
    return reduce(DataFrame.unionByName, run_dfs)


def _remove_duplicate_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 8 * BATCH_BYTES):
        data, offsets = byte_view(batch["text"])
        rows, starts, ends = _find_uncovered_windows(
            np.diff(offsets), batch["firsts"], length
        )
        ends += length - 1
        is_span_start = is_run_start(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        retained, _ = _gather_byte_ranges(
            data,
            np.append(0, offsets[rows] + ends),
            np.append(offsets[rows] + starts, len(data)),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                retained, offsets - sizes_to_offsets(ends - starts)[span_offsets]
            ),
        }
        yield pa.record_batch(columns)


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed UTF-8 byte ``spans`` and the ``kept`` bytes for every row.

    A byte is removed if it lies in a substring of ``length`` bytes that also starts earlier, either in a document
    with a smaller id or in the same document (overlaps included). Substrings never cross document boundaries and are
    matched against the original input. Spans are maximal, sorted and ``end``-exclusive. They may split a multibyte
    character, so ``kept`` is binary.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Among duplicate rows, one is
    treated as the earliest, and rows with a null id sort last.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    documents = KeyedDocuments.of(docs.select("doc_id", "text"))
    seed_lengths = sorted(
        {max(1, length * percent // 100) for percent in (32, 72, 90, 100)}
    )
    unique_runs = _collect_runs_by_document(
        _find_unique_seed_runs(documents.texts(), length, seed_lengths[0]), "lone"
    )
    texts = join_unique(documents.texts(), unique_runs, "key", "left")
    passages = materialize(
        texts.mapInArrow(partial(_extract_candidate_passages, length), _PASSAGE_SCHEMA)
    ).table
    shared_runs = _collect_runs_by_document(
        _find_first_occurrence_runs(passages, length, seed_lengths, shard_bytes),
        "shared",
    )

    joined = join_unique(
        join_unique(documents.ids(["text"]), unique_runs, "key", "left"),
        shared_runs,
        "key",
        "left",
    )
    first_runs = F.concat(
        F.coalesce("lone", F.array()), F.coalesce("shared", F.array())
    ).alias("firsts")
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return joined.select("doc_id", "text", first_runs).mapInArrow(
        partial(_remove_duplicate_spans, length), schema
    )
