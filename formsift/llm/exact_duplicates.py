"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of bytes b[0], b[1], ... is their length and the sum of b[i] * base**i modulo each of several primes.
A chunk starting at byte n contributes its own sum times base**n, so the chunks of a very large document can be hashed
in parallel and summed. The result does not depend on the chunk size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import to_binary_array, byte_view, slice_by_size, split_ranges
from formsift.llm.corpus import KeyedDocuments, null_to_empty
from formsift.llm.joins import join_skewed, join_unique, salted_join, materialize

CHUNK_BYTES = 1 << 15

# (base, prime) pairs. The primes are below 2**31 so that sums of products fit in 64 bits.
POLYNOMIALS = (
    (1_103_515_245, 2_147_483_647),
    (742_938_285, 2_147_483_629),
    (1_343_714_438, 2_147_483_587),
)

Polynomials = Sequence[tuple[int, int]]

_TERMS_SCHEMA = (
    "key bigint, start bigint, n_bytes bigint, chunk binary, terms array<bigint>"
)


def normalize_spaces(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks into one space. Null becomes an empty string."""
    return F.regexp_replace(
        null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def _chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``text`` into one row per chunk, with ``start``, ``chunk`` and the full text's ``n_bytes``."""
    for batch in batches:
        data, offsets = byte_view(batch["text"])
        sizes = np.diff(offsets)
        row_idx, starts, _ = split_ranges(
            np.zeros_like(sizes), np.maximum(sizes, 1), chunk_bytes
        )
        bounds = np.append(offsets[row_idx] + starts, len(data))
        rows = batch.drop_columns("text").take(row_idx)
        for name, column in (
            ("start", starts),
            ("n_bytes", sizes[row_idx]),
            ("chunk", to_binary_array(data, bounds)),
        ):
            rows = rows.append_column(name, pa.array(column))
        yield from (rows[span] for span in slice_by_size(np.diff(bounds), 4 << 20))


def _compute_powers(polynomials: Polynomials, min_count: int) -> np.ndarray:
    """Compute at least the first ``min_count`` powers of each base, modulo its prime."""
    powers = np.ones((len(polynomials), 1), np.int64)
    primes = np.array(polynomials)[:, 1:]
    while (n_computed := powers.shape[1]) < min_count:
        shift = np.array(
            [[pow(base, n_computed, prime)] for base, prime in polynomials]
        )
        powers = np.hstack([powers, powers * shift % primes])
    return powers


def _compute_hash_terms(
    polynomials: Polynomials, powers: np.ndarray, chunks: pa.RecordBatch
) -> pa.Array:
    """Compute each chunk's contribution to the fingerprint of its text."""
    data, offsets = byte_view(chunks["chunk"])
    starts = chunks["start"].to_numpy()
    primes = np.array(polynomials)[:, 1]
    sums = [
        powers[:, : end - start] @ data[start:end]
        for start, end in pairwise(offsets.tolist())
    ]
    terms = np.array(sums, np.int64).reshape(-1, len(primes)) % primes
    for row in np.flatnonzero(starts):
        terms[row] = (
            terms[row]
            * [pow(base, int(starts[row]), prime) for base, prime in polynomials]
            % primes
        )
    return pa.ListArray.from_arrays(
        np.arange(len(terms) + 1) * len(primes), terms.ravel()
    )


def _hash_short_texts(
    polynomials: Polynomials, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash single-chunk texts before the shuffle, and emit the chunks of longer texts unhashed."""
    powers = _compute_powers(polynomials, chunk_bytes)
    for rows in _chunks(chunk_bytes, batches):
        is_short = rows["n_bytes"].to_numpy() <= chunk_bytes
        short_rows = rows.filter(is_short)
        long_rows = rows.filter(~is_short)
        hashed = short_rows.drop_columns("chunk").append_column(
            "chunk", pa.nulls(len(short_rows), pa.binary())
        )
        yield hashed.append_column(
            "terms", _compute_hash_terms(polynomials, powers, short_rows)
        )
        yield long_rows.append_column(
            "terms", pa.nulls(len(long_rows), pa.list_(pa.int64()))
        )


def _hash_chunks(
    polynomials: Polynomials, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    powers = _compute_powers(polynomials, chunk_bytes)
    for batch in batches:
        hashed = batch.filter(batch["chunk"].is_null())
        unhashed = batch.filter(batch["chunk"].is_valid())
        yield hashed.select(["key", "n_bytes", "terms"])
        yield unhashed.select(["key", "n_bytes"]).append_column(
            "terms", _compute_hash_terms(polynomials, powers, unhashed)
        )


def polynomial_fingerprints(
    texts: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return each ``key`` with the ``fingerprint`` of its ``text``: the byte length, then one sum per polynomial."""
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError("chunk_bytes must be from 1 to 2**24")
    terms = (
        texts.select("key", "text")
        .mapInArrow(partial(_hash_short_texts, polynomials, chunk_bytes), _TERMS_SCHEMA)
        .repartition("key", "start")
        .mapInArrow(
            partial(_hash_chunks, polynomials, chunk_bytes),
            "key bigint, n_bytes bigint, terms array<bigint>",
        )
    )
    sums = [
        F.sum(F.col("terms")[i]) % prime for i, (_, prime) in enumerate(polynomials)
    ]
    return terms.groupBy("key").agg(
        F.array(F.max("n_bytes"), *sums).alias("fingerprint")
    )


def _compare_with_representatives(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return ``key``, ``leader`` and whether their texts are ``equal`` in every chunk. Assumes equal text lengths."""
    schema = "key bigint, leader bigint, start bigint, n_bytes bigint, chunk binary"
    chunks = materialize(
        texts.select("key", "leader", "text").mapInArrow(
            partial(_chunks, chunk_bytes), schema
        )
    ).table
    expected = chunks.filter("key = leader").select(
        "leader", "start", F.col("chunk").alias("expected")
    )
    pairs = salted_join(chunks.filter("key <> leader"), expected, ["leader", "start"])
    return pairs.groupBy("key", "leader").agg(
        F.bool_and(F.col("chunk") == F.col("expected")).alias("equal")
    )


def _find_duplicates(
    documents: KeyedDocuments, chunk_bytes: int, polynomials: Polynomials
) -> DataFrame:
    """Return the ``key`` of each duplicate of an earlier document, with its group's smallest key as ``leader``."""
    text = normalize_spaces("text")
    fingerprints = polynomial_fingerprints(
        documents.texts().withColumn("text", text), chunk_bytes, polynomials
    )
    pending = materialize(fingerprints).gathered()
    confirmed = []
    while True:
        groups = pending.groupBy("fingerprint").agg(
            F.min("key").alias("leader"), F.count("*").alias("count")
        )
        members = materialize(
            join_skewed(
                pending, materialize(groups.filter("count > 1")), "fingerprint"
            ).select("key", "leader")
        )
        texts = join_unique(documents.texts(), members, "key").withColumn("text", text)
        compared = materialize(
            _compare_with_representatives(texts, chunk_bytes),
            n_unequal=F.count_if(~F.col("equal")),
        )
        confirmed.append(compared.gathered().filter("equal").select("key", "leader"))
        if not compared.totals["n_unequal"]:
            return reduce(DataFrame.unionByName, confirmed)
        # After a hash collision, texts that differ from their representative may still be duplicates of each other.
        pending = compared.table.filter("NOT equal").select(
            "key", F.col("leader").alias("fingerprint")
        )


def group_exact_duplicates(
    docs: DataFrame,
    keep: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the columns in ``keep`` for every row.

    Texts are duplicates if they are identical after ``normalize_spaces``; a matching fingerprint is never enough.
    Each group keeps the row with the smallest id. Null text is treated as empty. Repeated rows count as duplicates,
    so only one is kept, and a row with a null id is kept only if no row in its group has an id.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    documents = KeyedDocuments.of(
        docs.select("doc_id", "text", F.struct("doc_id", *keep).alias("carried"))
    )
    duplicates = _find_duplicates(documents, chunk_bytes, polynomials)
    sizes = materialize(
        duplicates.groupBy("leader").agg((F.count("*") + 1).alias("count"))
    )
    members = duplicates.unionByName(
        sizes.table.select(F.col("leader").alias("key"), "leader")
    )
    rows = join_unique(
        documents.ids(["carried"]),
        materialize(join_skewed(members, sizes, "leader")),
        "key",
        "left",
    )
    rows = documents.with_id_of(
        rows.withColumn("leader", F.coalesce("leader", "key")), "leader", "keep_id"
    )
    return rows.select(
        "doc_id",
        "keep_id",
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (F.col("key") == F.col("leader")).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in keep),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, unchanged and with all their columns."""
    documents = KeyedDocuments.of(docs)
    return documents.without(_find_duplicates(documents, chunk_bytes, polynomials))
