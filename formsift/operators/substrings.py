"""Substring joins between texts and keywords, where both tables can be arbitrarily large.

Keywords are processed in sorted batches. Each batch is broadcast as a keyword filter of bounded size: the keyword
hashes, plus a Bloom filter over the keywords and their prefixes of 1, 2, 4, ... bytes. At each offset in a text, a task
probes increasingly long substrings until the Bloom filter rejects the prefix. Only substrings that match a keyword hash
are emitted, so shuffle size scales with the number of matches rather than with text length. A join on the candidate
substrings then removes false positives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions.scrambling import GOLDEN_GAMMA, mix
from formsift.operators.ordering import add_row_numbers
from formsift.operators.sizing import SMALL_TABLE_BYTES, skew_safe_left_join, measure
from formsift.sources.outputs import materialize

# Maximum keywords per batch. A keyword filter uses 16 bytes per keyword.
SIEVE_KEYWORDS = SMALL_TABLE_BYTES // 16

# Approximate number of text bytes a task hashes, and of substrings it probes, at a time.
_CHUNK = 1 << 16

_SUBSTRING_KEY = ["_batch", "dictionary", "keyword"]

Batches = Iterator[pa.RecordBatch]


class _SubstringHasher:
    """Hash substrings using prefix sums over the concatenated ``_bytes`` column, seeded by each row's ``_seed``."""

    def __init__(self, rows: pa.RecordBatch):
        strings = rows["_bytes"].to_pylist()
        self.rows = rows
        self.data = b"".join(strings)
        self.sizes = np.array(list(map(len, strings)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._seeds = rows["_seed"].to_numpy().view(np.uint64)
        bases = int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 1 << 64)
        powers, self._inverses = (
            np.cumprod(np.full(len(self.data) + 1, base, np.uint64)) for base in bases
        )
        self._sums = np.cumsum(
            (np.frombuffer(b"\0" + self.data, np.uint8) + np.uint64(1)) * powers
        )

    def hashes(
        self, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        return mix(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
            + self._seeds[row_indices]
        )


def _prepare_for_hashing(table: DataFrame, column: str, *keep: str) -> DataFrame:
    prepared_df = table.select(
        *keep,
        F.xxhash64("dictionary").alias("_seed"),
        F.col(column).cast("binary").alias("_bytes"),
    )
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return (
        prepared_df.repartition(parallelism)
        if prepared_df.rdd.getNumPartitions() < parallelism // 2
        else prepared_df
    )


def _iter_string_chunks(parts: Batches) -> Iterator[_SubstringHasher]:
    for record_batch in parts:
        chunk_ids = (
            np.cumsum(
                [len(string) + 1 for string in record_batch["_bytes"].to_pylist()]
            )
            // _CHUNK
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(record_batch)]
        ):
            yield _SubstringHasher(record_batch[start:end])


def _bloom_positions(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and a mask of up to three bits for each hash."""
    one = np.uint64(1)
    masks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks.view(np.int64)


def _build_keyword_filter(
    keywords: DataFrame, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Bloom filter, sorted hashes and distinct byte lengths for one batch of keywords."""

    def compute_bloom_bits(parts: Batches) -> Batches:
        for hasher in _iter_string_chunks(parts):
            lengths = 1 << np.arange(int(hasher.sizes.max()).bit_length() + 1)
            row_indices, levels = np.nonzero(hasher.sizes[:, None] > lengths // 2)
            hashes = hasher.hashes(
                row_indices,
                hasher.starts[row_indices],
                np.minimum(lengths[levels], hasher.sizes[row_indices]),
            )
            yield pa.record_batch(
                list(_bloom_positions(np.unique(hashes), n_words)), ["word", "bits"]
            )

    def hash_keywords(parts: Batches) -> Batches:
        for hasher in _iter_string_chunks(parts):
            hashes = hasher.hashes(
                np.arange(len(hasher.sizes)), hasher.starts, hasher.sizes
            )
            yield pa.record_batch(
                {
                    "hashes": [hashes.view(np.int64)],
                    "lengths": [np.unique(hasher.sizes)],
                }
            )

    prepared_df = _prepare_for_hashing(keywords, "keyword")
    words = np.zeros(n_words, np.int64)
    word_masks = (
        prepared_df.mapInArrow(compute_bloom_bits, "word bigint, bits bigint")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    hashed_keywords = prepared_df.mapInArrow(
        hash_keywords, "hashes array<bigint>, lengths array<bigint>"
    ).toArrow()
    hashes, lengths = (
        column.combine_chunks().flatten().to_numpy()
        for column in hashed_keywords.columns
    )
    return words, np.sort(hashes.view(np.uint64)), np.unique(lengths)


def _probe_keyword_filter(
    hasher: _SubstringHasher,
    words: np.ndarray,
    keyword_hashes: np.ndarray,
    lengths: np.ndarray,
) -> list[set[bytes]]:
    """Return, for each text, the set of substrings that match a keyword hash."""

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = _bloom_positions(hashes, len(words))
        return words.take(word_indices) & masks == masks

    candidates = [{b""} if lengths[0] == 0 else set() for _ in hasher.sizes]
    row_indices = np.repeat(np.arange(len(hasher.sizes)), hasher.sizes)
    starts = np.arange(len(hasher.data))
    ends, prefix_len = hasher.starts + hasher.sizes, 1
    while len(starts):
        bytes_left = ends[row_indices] - starts
        active = np.flatnonzero(
            (bytes_left >= prefix_len)
            & might_contain(
                hasher.hashes(row_indices, starts, np.minimum(bytes_left, prefix_len))
            )
        )
        row_indices = row_indices[active]
        starts = starts[active]
        bytes_left = bytes_left[active]
        probe_lengths = lengths[
            slice(
                *np.searchsorted(
                    lengths,
                    [prefix_len, min(2 * prefix_len, bytes_left.max(initial=0) + 1)],
                )
            )
        ]
        step = max(1, _CHUNK // max(1, len(starts)))
        for sizes in (
            probe_lengths[offset : offset + step, None]
            for offset in range(0, len(probe_lengths), step)
        ):
            hashes = hasher.hashes(row_indices, starts, np.minimum(bytes_left, sizes))
            size, start_indices = np.nonzero(
                might_contain(hashes) & (sizes <= bytes_left)
            )
            hits = (
                keyword_hashes.take(
                    np.searchsorted(keyword_hashes, hashes[size, start_indices]),
                    mode="clip",
                )
                == hashes[size, start_indices]
            )
            size = sizes[size[hits], 0]
            start_indices = start_indices[hits]
            for row_index, start, end in zip(
                row_indices[start_indices].tolist(),
                starts[start_indices].tolist(),
                (starts[start_indices] + size).tolist(),
            ):
                candidates[row_index].add(hasher.data[start:end])
        prefix_len *= 2
    return candidates


def _search_keyword_batch(
    texts: DataFrame, keywords: DataFrame, n_words: int
) -> DataFrame:
    """Return ``_text``, ``dictionary`` and candidate ``_pieces`` for texts with a hash match in this keyword batch."""
    keyword_filter = texts.sparkSession.sparkContext.broadcast(
        _build_keyword_filter(keywords, n_words)
    )

    def probe_partition(parts: Batches) -> Batches:
        for hasher in _iter_string_chunks(
            parts if len(keyword_filter.value[1]) else ()
        ):
            candidates = pa.array(
                list(map(sorted, _probe_keyword_filter(hasher, *keyword_filter.value))),
                pa.list_(pa.binary()),
            )
            yield hasher.rows.select(["_text", "dictionary"]).append_column(
                "_pieces", candidates
            )

    try:
        schema = "_text bigint, dictionary string, _pieces array<binary>"
        candidates_df = (
            _prepare_for_hashing(texts, "text", "_text", "dictionary")
            .mapInArrow(probe_partition, schema)
            .filter(F.size("_pieces") > 0)
        )
        return materialize(
            candidates_df.withColumn("_pieces", F.col("_pieces").cast("array<string>"))
        )
    finally:
        keyword_filter.destroy()


def _find_candidates(
    texts: DataFrame, keywords: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the texts with a ``_text`` ID, the distinct keywords with their ``_batch``, and each batch's candidates."""
    texts = texts.dropna(subset=["dictionary", "text"])
    texts = materialize(texts.withColumn("_text", F.monotonically_increasing_id()))
    numbered = add_row_numbers(
        keywords.select(_SUBSTRING_KEY[1:]).dropna().distinct(),
        _SUBSTRING_KEY[1:],
        "_batch",
    )
    batched_keywords = numbered.table.withColumn(
        "_batch", F.expr(f"int(_batch div {SIEVE_KEYWORDS})")
    )
    candidate_dfs = []
    for batch_id, offset in enumerate(
        range(0, max(numbered.n_rows, 1), SIEVE_KEYWORDS)
    ):
        n_words = max(_CHUNK, min(SIEVE_KEYWORDS, numbered.n_rows - offset))
        candidates_df = _search_keyword_batch(
            texts, batched_keywords.filter(F.col("_batch") == batch_id), n_words
        )
        candidate_dfs.append(candidates_df.withColumn("_batch", F.lit(batch_id)))
    return texts, batched_keywords, reduce(DataFrame.union, candidate_dfs)


def _explode_candidates(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.withColumn("keyword", F.explode("_pieces")).drop("_pieces")


def find_contained_keywords(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Like ``substring_join``, but return one row per matching text, with its columns and distinct ``keywords``."""
    texts, batched_keywords, candidates_df = _find_candidates(texts, keywords)
    false_positives = measure(
        _explode_candidates(candidates_df)
        .select(_SUBSTRING_KEY)
        .distinct()
        .join(batched_keywords, _SUBSTRING_KEY, "left_anti")
    )
    if false_positives.n_rows:
        candidates_df = (
            _explode_candidates(candidates_df)
            .join(false_positives.table, _SUBSTRING_KEY, "left_anti")
            .withColumn("_pieces", F.array("keyword"))
        )
    keywords_by_text = (
        candidates_df.repartition("_text")
        .groupBy("_text")
        .agg(F.flatten(F.collect_list("_pieces")).alias("keywords"))
    )
    return texts.hint("merge").join(keywords_by_text, "_text").drop("_text")


def substring_join(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Inner join ``texts`` to ``keywords`` where ``dictionary`` is equal and ``text`` contains ``keyword``.

    Keywords are matched literally, including inside words and overlapping other matches. An empty keyword matches every
    text, and nulls never match. Duplicate rows are matched independently, so aggregate identical texts into counts
    first where possible.
    """
    keywords = materialize(keywords)
    texts, batched_keywords, candidates_df = _find_candidates(texts, keywords)
    exploded_df = _explode_candidates(candidates_df)
    counts = exploded_df.groupBy(_SUBSTRING_KEY).agg(F.count("*").alias("_count"))
    matched_keywords = measure(
        keywords.join(batched_keywords.join(counts, _SUBSTRING_KEY), _SUBSTRING_KEY[1:])
    )
    matches = skew_safe_left_join(
        exploded_df, matched_keywords, _SUBSTRING_KEY, "_count"
    ).filter(F.col("_count").isNotNull())
    matches = matches.select("_text", *keywords.drop("dictionary").columns)
    return texts.hint("merge").join(matches, "_text").drop("_text")
