"""Prune document pairs that overlap but cannot reach the similarity threshold, without comparing them.

This is prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). With shingles
sorted by ascending document frequency, the overlap of two documents is bounded by either one's suffix starting at
their rarest shared shingle. A document therefore only needs to be grouped under shingles with a long enough suffix.
Boilerplate shingles are the most frequent and sort last, where the suffix is too short unless the documents really
are near-duplicates.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formsift.llm.arrays import split_batches
from formsift.llm.hyperminhash import shingle_sets
from formsift.llm.joins import join_skewed, materialize


def _explode_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes, offsets = shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        keys = batch["key"].to_numpy().repeat(sizes)
        yield pa.record_batch(
            {
                "key": keys,
                "n_shingles": sizes.repeat(sizes),
                "shingle": hashes.view(np.int64),
            }
        )


def group_by_rare_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``group``, ``key`` and ``is_anchor`` for each candidate group a document belongs to.

    The input must have a unique ``key`` and a ``text`` column. Any two documents with a Jaccard similarity of at
    least ``threshold`` share a group in which one is an anchor.
    """
    schema = "key bigint, n_shingles bigint, shingle bigint"
    shingles = texts.select("key", "text").mapInArrow(
        partial(_explode_shingles, width), schema
    )
    stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("key")).alias("roster")
    )
    # All shingles of a passage occur in the same documents, so keep one representative.
    passages = stats.filter("count > 1").groupBy("count", "roster")
    passages = materialize(
        passages.agg(
            F.min("shingle").alias("shingle"), F.count("*").alias("length")
        ).drop("roster")
    )

    suffix_length = F.sum("length").over(
        Window.partitionBy("key").orderBy(F.desc("count"), F.desc("shingle"))
    )
    # A pair with similarity t shares at least a fraction t of its larger set and 2t / (1 + t) of its smaller one.
    scaled_min_overlap = F.col("n_shingles") * threshold.numerator
    is_anchor = (
        F.col("left") * (threshold.denominator + threshold.numerator)
        >= 2 * scaled_min_overlap
    )
    return (
        join_skewed(shingles, passages, "shingle")
        .withColumn("left", suffix_length)
        .filter(F.col("left") * threshold.denominator >= scaled_min_overlap)
        .select(F.col("shingle").alias("group"), "key", is_anchor.alias("is_anchor"))
    )
