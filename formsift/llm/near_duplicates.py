"""Near-duplicate detection: HyperMinHash LSH bands generate candidate edges, and full shingle sets verify them.

Documents with identical shingle sets share one representative. Documents that match in a band of registers share
a bucket. Pairs are never materialized: each bucket's members are first compared with its smallest key, which resolves
most buckets, and then the members outside a bucket's largest component are compared with all the others.
Both passes run in tiles of bounded size, so a bucket of any size is checked in full, across many tasks.

Pages generated from one template fill buckets without being similar enough to match. The members of such oversized
buckets are first regrouped by their rarest shingles (see ``rare_shingles``), which splits them without losing edges.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import (
    to_binary_array,
    byte_view,
    sizes_to_offsets,
    expand_ranges,
    run_offsets,
    split_batches,
)
from formsift.llm.components import connected_components
from formsift.llm.corpus import KeyedDocuments
from formsift.llm.hyperminhash import (
    BUCKETS,
    estimate_jaccard,
    shingle_sets,
    compute_sketches,
)
from formsift.llm.joins import join_skewed, join_unique, salted_join, materialize
from formsift.llm.rare_shingles import group_by_rare_shingles
from formsift.operators.sizing import MeasuredTable

# Maximum false negative rate of the banding, or of the Jaccard estimate, for a pair exactly at the threshold.
MISS_RATE = 1e-6

# Approximate size in bytes of one side of a tile. A document's weight is the size of its text plus its sketch.
TILE_BYTES = 1 << 20

# A bucket is oversized if its probes fill more tile sides than this, since each side replicates all its members.
LARGE_BUCKET_TILE_SIDES = 4

_SKETCH_SCHEMA = (
    "key bigint, n_shingles bigint, weight bigint, digest binary, registers binary"
)
_MEMBER_COLUMNS = ("group", "key", "weight", "component")


def band_width(threshold: float) -> int:
    """Return the most registers per band that miss a pair at the threshold with probability at most ``MISS_RATE``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= MISS_RATE
        ),
        default=1,
    )


def min_jaccard_estimate(threshold: float) -> float:
    """Return the ``MISS_RATE`` quantile of the estimate for a pair at the threshold, given binomial register matches."""
    probabilities = (
        math.comb(BUCKETS, k) * threshold**k * (1 - threshold) ** (BUCKETS - k)
        for k in range(BUCKETS + 1)
    )
    return (sum(tail <= MISS_RATE for tail in accumulate(probabilities)) - 1) / BUCKETS


def _sketch_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes, offsets = shingle_sets(batch["text"], width)
        columns = {
            "key": batch["key"],
            "n_shingles": np.diff(offsets),
            "weight": np.diff(byte_view(batch["text"])[1]) + 2 * BUCKETS,
            "digest": [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "registers": to_binary_array(
                compute_sketches(hashes, offsets), np.arange(len(batch) + 1) * BUCKETS
            ),
        }
        yield pa.record_batch(columns)


def _find_candidate_buckets(sketches: DataFrame, width: int) -> DataFrame:
    """Return ``key``, ``weight``, ``bucket`` and its smallest key as ``pivot`` for members of non-singleton buckets."""
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS // width - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", 2 * width * F.col("band") + 1, 2 * width)
    )
    members = bands.select("key", "weight", bucket.alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.min("key").alias("pivot"),
        F.bit_xor(F.xxhash64("key")).alias("roster"),
    )
    # Near-duplicates collide in many bands, so deduplicate buckets that have the same members.
    distinct_buckets = (
        buckets.where("count > 1")
        .groupBy("count", "pivot", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_skewed(
        members, materialize(distinct_buckets.drop("roster")), "bucket"
    ).drop("count")


def _find_edges_in_tile(
    tile: pa.Table, width: int, threshold: Fraction, min_estimate: float
) -> Iterator[tuple[int, int]]:
    """Yield enough verified edges to preserve the connectivity of all probe-to-target matches in the tile."""
    keys, sizes, components, is_probe, is_target = (
        tile[name].to_numpy().copy()
        for name in ("key", "n_shingles", "component", "is_probe", "is_target")
    )
    registers = byte_view(tile["registers"])[0].view("<u2").reshape(-1, BUCKETS)
    shingles = None
    for probe in np.flatnonzero(is_probe):
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (components != components[probe]))
        targets = targets[
            estimate_jaccard(
                registers[probe], sizes[probe], registers[targets], sizes[targets]
            )
            >= min_estimate
        ]
        if not len(targets):
            continue
        if shingles is None:
            hashes, offsets = shingle_sets(tile["text"], width)
            shingles, unique_hashes = pd.factorize(hashes)
        in_probe = np.zeros(len(unique_hashes), bool)
        in_probe[shingles[offsets[probe] : offsets[probe + 1]]] = True
        is_shared = in_probe[
            shingles[expand_ranges(offsets[targets], offsets[targets + 1])]
        ]
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[targets])[:-1], dtype=np.int64
        )
        union = sizes[probe] + sizes[targets] - intersection
        matches = targets[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[probe]
        yield from ((keys[probe], key) for key in keys[matches[first_indices]])


def _assign_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign each group's members to tiles so that every probe shares a tile with every other member.

    Members are hashed into blocks, probe blocks first. A tile pairs a probe block with itself or a later block.
    """
    probe_weight = F.sum(F.when(F.col("is_probe"), F.col("weight")).otherwise(0))
    groups = members.groupBy("group").agg(
        F.count("*").alias("count"),
        F.ceil(probe_weight / tile_bytes).alias("probe_blocks"),
        F.ceil((F.sum("weight") - probe_weight) / tile_bytes).alias("other_blocks"),
    )
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    block = F.col("block")
    key_hash = F.xxhash64("key")
    member_block = F.when(F.col("is_probe"), F.pmod(key_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(key_hash, other_blocks)
    )
    n_partners = F.when(F.col("is_probe"), probe_blocks + other_blocks).otherwise(
        probe_blocks
    )
    assigned = join_skewed(members, materialize(groups), "group").withColumn(
        "block", member_block
    )
    return assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).select(
        F.xxhash64(
            "group", F.least(block, "partner"), F.greatest(block, "partner")
        ).alias("tile"),
        "key",
        "weight",
        "component",
        (block <= F.col("partner")).alias("is_probe"),
        (block >= F.col("partner")).alias("is_target"),
    )


def _find_verified_edges(
    members: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: Fraction,
    tile_bytes: int,
) -> DataFrame:
    """Return verified edges between each group's probes and its members in other components."""
    min_estimate = min_jaccard_estimate(float(threshold))

    def find_bundle_edges(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by([("tile", "ascending"), ("key", "ascending")])
        tiles = (
            bundle[start:end]
            for start, end in pairwise(run_offsets(bundle["tile"].to_numpy()).tolist())
        )
        edges = np.array(
            [
                edge
                for tile in tiles
                for edge in _find_edges_in_tile(tile, width, threshold, min_estimate)
            ],
            np.int64,
        )
        return pa.table(list(edges.reshape(-1, 2).T), ["node", "component"])

    # Most tiles hold only two or three documents, so batch several into each UDF call.
    tiles = materialize(_assign_tiles(members, tile_bytes), weight=F.sum("weight"))
    bundle = F.pmod("tile", F.lit((tiles.totals["weight"] or 0) * 16 // tile_bytes + 1))
    tile_docs = salted_join(
        tiles.gathered().drop("weight"), candidates, ["key"]
    ).withColumn("bundle", bundle)
    return tile_docs.groupBy("bundle").applyInArrow(
        find_bundle_edges, "node bigint, component bigint"
    )


def _build_star_groups(members: DataFrame) -> DataFrame:
    """Build one group per pivot, with the pivot as its only probe."""
    return (
        members.select(F.col("pivot").alias("group"), "key", "weight")
        .distinct()
        .withColumns(
            {"component": F.col("key"), "is_probe": F.col("key") == F.col("group")}
        )
    )


def _with_components(
    df: DataFrame, components: MeasuredTable, key_column: str
) -> DataFrame:
    """Add the ``component`` of the document in ``key_column``, or its own key if it is connected to no earlier one."""
    joined = join_skewed(
        df.withColumn("node", F.col(key_column)), components, "node", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "node")).drop("node")


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that still span multiple components, with probes that cover every missing edge.

    Only edges incident to a member marked ``is_anchor`` are needed, so either the anchors or the members outside
    the group's largest component can serve as probes. The smaller set is used.
    """
    members = materialize(members).gathered()
    component_stats = members.groupBy("group", "component").agg(
        F.count("*").alias("size"), F.count_if("is_anchor").alias("n")
    )
    groups = component_stats.groupBy("group").agg(
        F.sum("size").alias("count"),
        F.sum("n").alias("n_anchors"),
        F.max(F.struct("size", "component")).alias("largest"),
    )
    unresolved = groups.where("count > largest.size AND n_anchors > 0").selectExpr(
        "group",
        "count",
        "largest.component AS largest",
        "n_anchors < count - largest.size AS few_anchors",
    )
    is_probe = F.when(F.col("few_anchors"), F.col("is_anchor")).otherwise(
        F.col("component") != F.col("largest")
    )
    return join_skewed(members, materialize(unresolved), "group").select(
        *_MEMBER_COLUMNS, is_probe.alias("is_probe")
    )


def _split_large_buckets(
    groups: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: Fraction,
    tile_bytes: int,
) -> DataFrame:
    """Return unresolved groups in which members of oversized buckets are paired only if they share a rare shingle."""
    probe_weights = (
        groups.where("is_probe").groupBy("group").agg(F.sum("weight").alias("weight"))
    )
    oversized = materialize(
        probe_weights.where(
            F.col("weight") > LARGE_BUCKET_TILE_SIDES * tile_bytes
        ).select("group")
    )
    if not oversized.n_rows:
        return groups
    groups = materialize(groups).table
    oversized_members = materialize(
        join_skewed(groups, oversized, "group", "left_semi")
        .select("key", "weight", "component")
        .distinct()
    )
    texts = join_unique(candidates, oversized_members, "key", "left_semi")
    regrouped = join_unique(
        group_by_rare_shingles(texts, width, threshold), oversized_members, "key"
    )
    # The new groups cover all edges among the regrouped members, so any remaining edge has an endpoint outside that set.
    non_anchors = join_unique(groups, oversized_members, "key", "left_semi").select(
        *_MEMBER_COLUMNS, F.lit(False).alias("is_anchor")
    )
    anchors = join_unique(groups, oversized_members, "key", "left_anti").select(
        *_MEMBER_COLUMNS, F.lit(True).alias("is_anchor")
    )
    return _find_unresolved_groups(
        non_anchors.unionByName(anchors).unionByName(regrouped)
    )


def _find_duplicate_components(
    documents: KeyedDocuments, width: int, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and ``component``, the smallest key in its connected component."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    raw_sketches = materialize(
        documents.texts().mapInArrow(partial(_sketch_batches, width), _SKETCH_SCHEMA)
    )
    by_digest = raw_sketches.gathered().where("n_shingles > 0").groupBy("digest")
    duplicate_sets = materialize(
        by_digest.agg(F.min("key").alias("first"), F.count("*").alias("count")).where(
            "count > 1"
        )
    )
    sketches = join_skewed(
        raw_sketches.table, duplicate_sets, "digest", "left"
    ).withColumn("first", F.coalesce("first", "key"))

    members = materialize(
        _find_candidate_buckets(
            sketches.where("n_shingles > 0 AND key = first"), band_width(threshold)
        )
    ).gathered()
    candidate_keys = materialize(members.select("key").distinct())
    candidate_sketches = join_unique(
        raw_sketches.table.select("key", "n_shingles", "registers"),
        candidate_keys,
        "key",
    )
    candidates = materialize(
        join_unique(documents.texts(), candidate_keys, "key").join(
            candidate_sketches.hint("merge"), "key"
        )
    ).table

    compare_args = (
        candidates,
        width,
        Fraction(threshold).limit_denominator(1_000_000),
        tile_bytes,
    )
    components = connected_components(
        _find_verified_edges(_build_star_groups(members), *compare_args)
    )
    non_pivots = _with_components(
        members.where("key <> pivot").withColumnRenamed("bucket", "group"),
        components,
        "key",
    )
    groups = _split_large_buckets(
        _find_unresolved_groups(
            non_pivots.select(*_MEMBER_COLUMNS, F.lit(True).alias("is_anchor"))
        ),
        *compare_args,
    )
    components = connected_components(
        components.table.unionByName(_find_verified_edges(groups, *compare_args))
    )
    return _with_components(
        sketches.select("key", "n_shingles", "first"), components, "first"
    ).drop("first")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents match if the Jaccard similarity of their word shingle sets, after ASCII lowercasing,
    is at least ``threshold``. Each connected component is identified by its smallest id, and that row is kept.

    A text with fewer words than a shingle counts as one shingle. Null, empty and blank texts never match,
    so they are all kept. Repeated rows are duplicates of each other, and rows with a null id sort last.
    Other columns are ignored regardless of name, and empty input produces no rows.
    """
    documents = KeyedDocuments.of(docs.select("doc_id", "text"))
    rows = _find_duplicate_components(documents, shingle_words, threshold, tile_bytes)
    rows = documents.with_id_of(
        documents.with_id_of(rows, "key", "doc_id"), "component", "component_id"
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        "component_id",
        (F.col("key") == F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all columns unchanged."""
    documents = KeyedDocuments.of(docs)
    return documents.without(
        _find_duplicate_components(
            documents, shingle_words, threshold, tile_bytes
        ).where("key <> component")
    )
