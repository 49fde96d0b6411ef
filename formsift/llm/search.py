"""Rank all documents for each query item using an integer variant of BM25.

This is a reverse search: the items are indexed rather than the documents. Their inverted index is broadcast, and
each task streams its documents' term counts through it while maintaining a top-k heap per item. Tasks emit only the
heaps and one count per term, so the corpus is never shuffled or persisted.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import (
    to_binary_array,
    byte_view,
    sizes_to_offsets,
    slice_by_size,
    expand_ranges,
    run_offsets,
    split_batches,
)
from formsift.llm.corpus import KeyedDocuments, select_id_and_text
from formsift.llm.expressions import ascii_lower
from formsift.llm.joins import materialize
from formsift.models.shards import shared
from formsift.operators.sizing import MeasuredTable, arrow_at_most
from formsift.operators.statistics import top_per_group
from formsift.sources.tables import create_small_table

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Memory limit for the index and heaps of one block of items, excluding its largest item.
BLOCK_BYTES = 64 << 20

# Task memory used by one index or heap entry, excluding its text.
_ENTRY_BYTES = 128

# Number of postings and scores a task accumulates at a time.
_WORK_ENTRIES = 1 << 20

# Heaps are first merged in groups of this many tasks, so that no single task receives all of them.
_MERGED_TASKS = 1024

# Sentinel term ids for the corpus totals, which are aggregated alongside the per-term counts.
_DOCUMENTS, _TERMS = -1, -2

_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class RankingConfig(NamedTuple):
    """Number of results per item, and the BM25 parameters k1 (in tenths) and b (in hundredths)."""

    top: int = 20
    saturation: int = 12
    length_share: int = 25


class _TermCounts(NamedTuple):
    """Document lengths in terms, and the ``count`` per ``document`` and indexed ``term``, sorted in that order."""

    lengths: np.ndarray
    document: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _count_terms(texts: pa.Array, numbers: dict[bytes, int]) -> _TermCounts:
    data, offsets = byte_view(texts)
    in_term = _IS_TERM_BYTE[data]
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    is_start = in_term & ~prev_in_term[:-1]
    lengths = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
    lowered = _LOWERCASE_TABLE[data[in_term]]
    terms = to_binary_array(
        lowered, np.append(np.flatnonzero(is_start[in_term]), len(lowered))
    ).dictionary_encode()
    id_lookup = np.array(
        [
            numbers.get(term, -1)
            for term in terms.dictionary.to_numpy(zero_copy_only=False)
        ],
        np.int64,
    )
    term_ids = id_lookup[terms.indices.to_numpy()]
    stride = max(len(numbers), 1)
    pairs = np.repeat(np.arange(len(texts)) * stride, lengths) + term_ids
    pairs, counts = np.unique(pairs[term_ids >= 0], return_counts=True)
    return _TermCounts(lengths, *np.divmod(pairs, stride), counts)


def _count_document_frequencies(
    index: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = index.value["numbers"]
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for batch in split_batches(batches):
        counts = _count_terms(batch["text"], vocabulary)
        np.add.at(totals, counts.term, 1)
        totals[[_DOCUMENTS, _TERMS]] += (
            np.count_nonzero(counts.lengths),
            counts.lengths.sum(),
        )
    terms = np.append(np.flatnonzero(totals[:-2]), [_DOCUMENTS, _TERMS])
    yield pa.record_batch({"term": terms, "count": totals[terms]})


class _TopKHeaps:
    """One bounded min-heap of top documents per item. Once a heap is full, a new entry must outrank its root."""

    def __init__(self, n_items: int, size: int):
        self._heaps = [[] for _ in range(n_items)]
        self._size = size
        self._floors = np.ones(n_items, np.int64)

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Add a document-by-item score matrix, pushing only each item's top k scores that meet its threshold."""
        documents, items = np.nonzero(scores >= self._floors)
        has_ids = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        ids = doc_ids.fill_null(0).to_numpy()
        # Bitwise NOT ranks smaller ids higher and, unlike negation, cannot overflow.
        entries = np.column_stack(
            [items, scores[documents, items], has_ids[documents], ~ids[documents]]
        )
        entries = entries[np.lexsort(entries.T[::-1])]
        bounds = run_offsets(entries[:, 0])
        top_indices = expand_ranges(
            np.maximum(bounds[:-1], bounds[1:] - self._size), bounds[1:]
        )
        for item, *entry in entries[top_indices].tolist():
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                heap, entry
            )
            if len(heap) == self._size:
                self._floors[item] = heap[0][0]

    def rows(self, keys: np.ndarray) -> pa.RecordBatch:
        score, has_id, doc_id = (
            np.array([entry for heap in self._heaps for entry in heap], np.int64)
            .reshape(-1, 3)
            .T
        )
        item_keys = np.repeat(keys, list(map(len, self._heaps)))
        return pa.record_batch(
            {
                "key": item_keys,
                "doc_id": pa.array(~doc_id, mask=has_id == 0),
                "score": score,
            }
        )


def _find_top_documents(
    index: Broadcast,
    corpus: Broadcast,
    ranking: RankingConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary, keys, starts, items, query_tf = index.value.values()
    (idf, n_documents, n_terms), heaps = corpus.value, _TopKHeaps(
        len(keys), ranking.top
    )
    for batch in split_batches(batches):
        lengths, document, term, tf = _count_terms(batch["text"], vocabulary)
        # Use Python integers: on a large corpus the product overflows 64 bits even though the quotient does not.
        norms = (
            ranking.length_share
            * n_documents
            * lengths.astype(object)
            // max(n_terms, 1)
        ).astype(np.int64)
        norms += 100 - ranking.length_share
        term_scores = idf[term] * (
            1_000_000_000 * tf // (1000 * tf + ranking.saturation * norms[document])
        )
        n_postings = starts[term + 1] - starts[term]
        doc_offsets = np.searchsorted(document, np.arange(len(batch) + 1))
        for doc_slice in slice_by_size(
            np.diff(sizes_to_offsets(n_postings)[doc_offsets]) + len(keys),
            _WORK_ENTRIES,
        ):
            tf_slice = slice(doc_offsets[doc_slice.start], doc_offsets[doc_slice.stop])
            postings = expand_ranges(starts[term[tf_slice]], starts[term[tf_slice] + 1])
            cells = (
                np.repeat(
                    (document[tf_slice] - doc_slice.start) * len(keys),
                    n_postings[tf_slice],
                )
                + items[postings]
            )
            scores = np.zeros((doc_slice.stop - doc_slice.start, len(keys)), np.int64)
            np.add.at(
                scores.ravel(),
                cells,
                np.repeat(term_scores[tf_slice], n_postings[tf_slice])
                * query_tf[postings],
            )
            heaps.offer(scores, batch["doc_id"][doc_slice])
    yield heaps.rows(keys)


def _build_inverted_index(postings: pa.Table) -> dict:
    """Return the term ids, the item keys, and the postings (items and term frequencies) with per-term offsets."""
    terms = (
        postings["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    )
    keys, items = np.unique(postings["key"].to_numpy(), return_inverse=True)
    order = np.argsort(terms.indices.to_numpy(), kind="stable")
    return {
        "numbers": {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        },
        "keys": keys,
        "starts": sizes_to_offsets(np.bincount(terms.indices.to_numpy())),
        "items": items[order],
        "repeats": postings["count"].to_numpy()[order],
    }


def _search_block(
    docs: DataFrame, postings: pa.Table, ranking: RankingConfig
) -> DataFrame:
    """Search for one block of items in two corpus scans: one to count document frequencies and one to score."""
    spark = docs.sparkSession
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    with shared(spark, _build_inverted_index(postings)) as index:
        counts_df = docs.select("text").mapInArrow(
            partial(_count_document_frequencies, index), "term bigint, count bigint"
        )
        totals = np.zeros(len(index.value["numbers"]) + 2, np.int64)
        terms, counts = arrow_at_most(
            counts_df.groupBy("term").sum("count"), len(totals), "terms"
        ).columns
        totals[terms.to_numpy()] = counts.to_numpy()
        *doc_freqs, n_terms, n_documents = totals.tolist()
        idf = np.array(
            [
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * freq + 1)))
                for freq in doc_freqs
            ]
        )
        with shared(spark, (idf, n_documents, n_terms)) as corpus:
            score_partition = partial(_find_top_documents, index, corpus, ranking)
            heaps = docs.mapInArrow(
                score_partition, "key bigint, doc_id bigint, score bigint"
            )
            if docs.rdd.getNumPartitions() > _MERGED_TASKS:
                merge_groups = heaps.withColumn(
                    "team", F.floor(F.spark_partition_id() / _MERGED_TASKS)
                )
                heaps = top_per_group(
                    merge_groups, ["key", "team"], order, ranking.top
                ).select(heaps.columns)
            return materialize(top_per_group(heaps, ["key"], order, ranking.top)).table


def _partition_postings(postings: MeasuredTable, top: int) -> Iterator[pa.Table]:
    """Hash-partition the postings by item, adding blocks until the largest measured size fits ``BLOCK_BYTES``."""
    size = (F.sum(F.octet_length("term") + _ENTRY_BYTES) + top * _ENTRY_BYTES).alias(
        "size"
    )
    item_sizes, n_blocks = postings.gathered().groupBy("key").agg(size), 1
    while True:
        block_id = F.pmod(F.xxhash64("key"), F.lit(n_blocks))
        block_sizes = item_sizes.groupBy(block_id).agg(
            (F.sum("size") - F.max("size")).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= BLOCK_BYTES:
            return filter(
                len,
                (
                    postings.table.filter(block_id == i).toArrow()
                    for i in range(n_blocks)
                ),
            )
        n_blocks = math.ceil(1.1 * n_blocks * max_size / BLOCK_BYTES)


def search(
    docs: DataFrame, items: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the top documents per (``item_id``, ``text``) row.

    Terms are extracted from the full text, with A-Z lowercased. Given N documents with at least one term and L terms
    in total, a term with document frequency df has weight w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n
    terms has length norm m = 100 - b + bnN div L. Its score is the sum of w (10^9 tf div (1000 tf + k1 m)) over the
    item's terms, repeats included, where tf is the term frequency in the document.

    Only positive scores are ranked, so null and empty texts never match on either side, and empty input returns no
    rows. Ties are broken by ascending id, nulls last. Duplicate rows count as separate documents or items. Other
    columns are ignored regardless of name. If the items exceed ``BLOCK_BYTES``, they are searched block by block.
    """
    if (
        ranking.top < 1
        or ranking.saturation < 0
        or not 0 <= ranking.length_share <= 100
    ):
        raise ValueError(f"not a ranking: {ranking}")
    keyed_items = KeyedDocuments.of(
        items.select(F.col("item_id").alias("doc_id"), "text")
    )
    terms = F.explode(
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), 0)
    ).alias("term")
    postings = materialize(
        keyed_items.texts().select("key", terms).groupBy("key", "term").count()
    )
    empty_df = create_small_table(
        docs.sparkSession, [], "key bigint, doc_id bigint, score bigint, place int"
    )
    results = [
        _search_block(select_id_and_text(docs), block, ranking)
        for block in _partition_postings(postings, ranking.top)
    ]
    ranked = keyed_items.with_id_of(
        reduce(DataFrame.union, results or [empty_df]), "key", "item_id"
    )
    return ranked.select("item_id", F.col("place").alias("rank"), "doc_id", "score")
