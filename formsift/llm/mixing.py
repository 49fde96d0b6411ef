"""Mix sources to target weights and distribute the result into shuffled shards, using only DataFrame operations.

Each source is treated as a repeating stream of its documents in a seeded order, split into blocks of words.
Its target determines its block quota. A binary tree splits those quotas among the shards by multivariate
hypergeometric sampling, so the shards are equally sized and distributed as if all blocks had been shuffled. Each shard
then takes its own range of every source's permuted blocks, and shuffles its documents locally.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal, look_up
from formsift.llm.corpus import WORD, KeyedDocuments, null_to_empty
from formsift.llm.expressions import let
from formsift.llm.joins import join_skewed, join_unique, materialize
from formsift.operators.ordering import add_row_numbers
from formsift.operators.sizing import MeasuredTable

# Each tree node stores its sources in a single row, so sources beyond this limit go into additional trees.
SOURCES_PER_TREE = 512

Weights = Mapping[str | None, float] | Sequence[float]

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = 6_148_914_691_236_517_223


def capped_shares(sources: DataFrame, total: float) -> Column:
    """Allocate ``total`` across rows by ``weight``, redistributing any excess over a row's ``cap`` by weight."""
    weight = F.col("weight")
    cap = F.col("cap")
    is_capped = F.lit(False)
    prev_n_capped = -1
    while True:
        sums = (
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        )
        allocated, uncapped_weight, n_capped = sources.agg(
            *map(F.zeroifnull, sums)
        ).first()
        share = (
            weight * (total - allocated) / uncapped_weight
            if uncapped_weight
            else F.signum(weight) * cap
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(cap, share)
        is_capped, prev_n_capped = cap < share, n_capped


def sample_hypergeometric(
    total: Column, n_good: Column, draws: Column, lot: Column
) -> Column:
    """Sample how many of ``n_good`` items occur in ``draws`` draws from ``total`` without replacement.

    ``lot`` is the random seed. A single pass over the possible counts derives each weight from the previous one and
    selects a count by weighted reservoir sampling. By Hoeffding's bound, the skipped tails have probability below 2**-70.
    """
    mean = draws.cast("double") * n_good / F.greatest(total, F.lit(1))
    max_deviation = 5 * F.sqrt(F.least(n_good, total - n_good, draws, total - draws))
    min_count = F.greatest(
        F.floor(mean - max_deviation), n_good + draws - total, F.lit(0)
    )
    max_count = F.least(F.ceil(mean + max_deviation), n_good, draws)

    def make_state(
        weight: Column, cumulative_weight: Column, selected: Column
    ) -> Column:
        return F.struct(
            weight.alias("weight"),
            cumulative_weight.alias("so_far"),
            selected.alias("kept"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        cumulative_weight = acc.so_far + acc.weight
        uniform = F.shiftrightunsigned(F.xxhash64(lot, count), 11) / 2.0**53
        ratio = (
            (n_good - count)
            / (count + 1)
            * (draws - count)
            / (total - n_good - draws + count + 1)
        )
        return make_state(
            acc.weight * ratio,
            cumulative_weight,
            F.when(uniform * cumulative_weight < acc.weight, count).otherwise(acc.kept),
        )

    return F.aggregate(
        F.sequence(min_count, max_count),
        make_state(F.lit(1.0), F.lit(0.0), min_count),
        update_state,
    ).kept


def sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, lot: Column
) -> Column:
    """Sample the count per category in ``draws`` draws without replacement, conditioning each on the previous ones."""

    def make_state(drawn: Column, total: Column, draws: Column) -> Column:
        return F.struct(
            drawn.alias("drawn"), total.alias("total"), draws.alias("draws")
        )

    def update_state(acc: Column, count: Column) -> Column:
        return let(
            sample_hypergeometric(
                acc.total, count, acc.draws, F.xxhash64(lot, F.size(acc.drawn))
            ),
            lambda drawn: make_state(
                F.array_append(acc.drawn, drawn), acc.total - count, acc.draws - drawn
            ),
        )

    return F.aggregate(
        counts, make_state(F.array().cast("array<bigint>"), total, draws), update_state
    ).drawn


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Split each source's ``quota`` into slot ranges: ``shard``, ``source_no``, ``first_slot`` and ``n_blocks``.

    Each source's slots are assigned exactly once, and shard sizes differ by at most one block.
    """
    shard = F.col("shard")
    width = F.col("width")
    shares = F.col("shares")
    half = F.shiftright("width", 1)
    zero = F.lit(0).cast("bigint")

    def make_share(source_no: Column, first_slot: Column, n_blocks: Column) -> Column:
        return F.struct(
            source_no.alias("source_no"),
            first_slot.alias("first_slot"),
            n_blocks.alias("n_blocks"),
        )

    def count_left_blocks(n_blocks: Column) -> Column:
        """Count how many of ``n_blocks`` go to the left half of a node's shards under round-robin assignment."""
        full_rounds = F.call_function("div", n_blocks, F.lit(n_shards))
        return full_rounds * half + F.greatest(
            zero, F.least(n_blocks % n_shards - shard, half)
        )

    def make_child(
        first_shard: Column,
        child_width: Column,
        split_share: Callable[[Column, Column], Column],
    ) -> Column:
        child_shares = F.filter(
            F.zip_with(shares, "drawn", split_share), lambda share: share.n_blocks > 0
        )
        return F.struct(
            first_shard.alias("shard"),
            child_width.alias("width"),
            child_shares.alias("shares"),
        )

    total = F.aggregate(shares.n_blocks, zero, F.try_add)
    draws = count_left_blocks(F.col("end")) - count_left_blocks(F.col("start"))
    drawn = sample_multivariate_hypergeometric(
        shares.n_blocks, total, draws, F.xxhash64(F.lit(seed), "start", shard, width)
    )
    children = F.array(
        make_child(
            shard,
            half,
            lambda share, n: make_share(share.source_no, share.first_slot, n),
        ),
        make_child(
            shard + half,
            width - half,
            lambda share, n: make_share(
                share.source_no, share.first_slot + n, share.n_blocks - n
            ),
        ),
    )

    root_shares = F.sort_array(
        F.collect_list(make_share(F.col("source_no"), zero, F.col("quota")))
    ).alias("shares")
    trees = quotas.groupBy(F.floor(F.col("source_no") / SOURCES_PER_TREE).alias("tree"))
    end = F.sum("n_blocks").over(Window.orderBy("tree"))
    block_ranges = trees.agg(F.sum("quota").alias("n_blocks")).withColumns(
        {"start": end - F.col("n_blocks"), "end": end}
    )
    nodes = (
        trees.agg(root_shares)
        .join(block_ranges, "tree")
        .withColumns({"shard": zero, "width": zero + n_shards})
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("drawn", drawn)
            .select("start", "end", F.inline(children))
            .filter(F.size(shares) > 0)
        )
        if level % 6 == 0:
            nodes = nodes.repartition(
                4 * quotas.sparkSession.sparkContext.defaultParallelism,
                "start",
                "shard",
            )
    return nodes.select("shard", F.inline(shares))


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return nested_literal(list(map(float, weights)), "array<double>")[
            (F.col("source_no") % len(weights)).cast("int")
        ]
    weight_by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    null_source_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return F.zeroifnull(
        null_source_weight.otherwise(
            look_up(weight_by_source, "double", F.col("source"))
        )
    )


def _plan_source_quotas(
    doc_sizes: DataFrame,
    weights: Weights,
    volume: float,
    max_epochs: float,
    block_words: int,
) -> MeasuredTable:
    """Return one row per source ``name``, with ``source_no``, ``source_size``, ``target`` and its block ``quota``."""
    weight_values = (
        list(weights.values()) or [0] if isinstance(weights, Mapping) else weights
    )
    if not weight_values or min([*weight_values, volume, max_epochs]) < 0:
        raise ValueError(
            "weights must be given, and weights, volume and max_epochs cannot be negative"
        )
    source_sizes = doc_sizes.groupBy("name", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")
    )
    numbered = add_row_numbers(
        source_sizes, ["name"], "source_no", words=F.zeroifnull(F.sum("source_size"))
    )
    sources = numbered.gathered().withColumns(
        {"weight": _source_weight(weights), "cap": F.col("source_size") * max_epochs}
    )
    sources = sources.withColumn(
        "target", capped_shares(sources, volume * numbered.totals["words"])
    )
    quotas = sources.withColumn("quota", F.ceil(F.col("target") / block_words)).drop(
        "source", "weight", "cap"
    )
    return materialize(quotas, blocks=F.zeroifnull(F.sum("quota")))


def _with_offsets(doc_sizes: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding a document in its source's seeded order.

    Rows are split into about sqrt(n_rows) ranges. Running totals are computed across the range sums and within
    each range, so even the largest source never ends up in a single window partition.
    """
    sort_hash = F.xxhash64(F.lit(seed), "key")
    range_bits = n_rows.bit_length() // 2 + 1
    rows = doc_sizes.withColumns(
        {"lot": sort_hash, "range": F.shiftright(sort_hash, 64 - range_bits)}
    )
    ranges = rows.groupBy("source_no", "range").agg(F.sum("size").alias("size"))
    range_offset = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("range")
    ) - F.col("size")
    ranges = ranges.select("source_no", "range", range_offset.alias("offset"))
    local_offset = F.sum("size").over(
        Window.partitionBy("source_no", "range").orderBy("lot", "key")
    ) - F.col("size")
    return rows.join(ranges.hint("merge"), ["source_no", "range"]).withColumn(
        "offset", F.col("offset") + local_offset
    )


@dataclass(frozen=True)
class DataMixture:
    """The sampled documents, with their copy counts and shard assignments. Texts are only read on demand."""

    _documents: KeyedDocuments
    _sized: DataFrame
    _draws: MeasuredTable

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        copy_counts = self._draws.table.groupBy("key").agg(
            F.count("*").alias("n_copies")
        )
        rows = self._sized.join(copy_counts.hint("merge"), "key", "left").fillna(
            0, "n_copies"
        )
        sampled_words = (F.col("size") * F.col("n_copies")).alias("taken")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "n_copies",
            "source",
        )

    def _drawn_rows(self) -> DataFrame:
        return join_unique(self._documents.table, self._draws, "key")

    def layout(self) -> DataFrame:
        """Return each sampled copy's ``shard``, zero-based ``position`` in it, ``epoch`` and ``document`` struct."""
        position = (
            F.row_number().over(
                Window.partitionBy("shard").orderBy("lot", "key", "epoch")
            )
            - 1
        )
        return self._drawn_rows().select(
            "shard", position.alias("position"), "epoch", F.col("row").alias("document")
        )

    def documents(self) -> DataFrame:
        """Return the original rows, once per sampled copy. Each shard is in a single partition, in shuffled order."""
        shards = (
            self._drawn_rows()
            .repartition("shard")
            .sortWithinPartitions("shard", "lot", "key", "epoch")
        )
        return shards.select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    block_words: int = 2048,
    blocks_per_shard: int = 512,
    min_shards: int = 16,
) -> DataMixture:
    """Sample documents from each ``source`` by weight, targeting ``volume`` times the total word count.

    ``weights`` maps sources to weights, and unlisted sources are excluded; a sequence is instead assigned
    cyclically to the sources in code point order. Each target is capped at ``max_epochs`` times its source's word
    count. Documents are never split: one is included if its midpoint falls within the target, so a source misses
    its target by at most half a document. The result depends on ``seed``, not on row order or partitioning.

    Any number of sources is supported. Null counts as a source and sorts last. Documents without words have
    size 0 and are never sampled. Duplicate rows and rows with a null id are treated as ordinary documents.
    Other columns are passed through regardless of name, and empty input produces an empty mixture.
    """
    documents = KeyedDocuments.of(docs)
    source = F.col("source").cast("string")
    word_count = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("bigint").alias("size")
    )
    doc_sizes = materialize(
        documents.ids(["source", "text"]).select("key", "doc_id", source, word_count)
    )
    # Build a non-null join key that preserves the source order and sorts the null source last.
    named_docs = doc_sizes.table.withColumn(
        "name", F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b"))
    )
    quotas = _plan_source_quotas(named_docs, weights, volume, max_epochs, block_words)
    docs_with_quotas = join_skewed(named_docs, quotas, "name").drop("name", "count")

    shares = split_quotas(
        quotas.gathered(),
        max(min_shards, math.ceil(quotas.totals["blocks"] / blocks_per_shard)),
        seed,
    )
    slot_range = F.sequence("first_slot", F.col("first_slot") + F.col("n_blocks") - 1)
    slots = shares.select("source_no", "shard", F.explode(slot_range).alias("slot"))

    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("size") / 2
    )
    block = F.floor(midpoint / block_words).cast("decimal(19, 0)")
    shift = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source_no"), 1)
    copies = (
        _with_offsets(
            docs_with_quotas.filter("size > 0").drop("doc_id", "source"),
            doc_sizes.n_rows,
            seed,
        )
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")))
            ),
        )
        .filter(midpoint < F.col("target"))
        .withColumn(
            "slot", F.try_mod(block * _STRIDE + shift, F.col("quota")).cast("bigint")
        )
    )
    sort_hash = F.xxhash64(F.lit(seed), "shard", "key", "epoch").alias("lot")
    assignments = copies.join(slots.hint("merge"), ["source_no", "slot"]).select(
        "key", "epoch", "shard", sort_hash
    )
    return DataMixture(documents, docs_with_quotas, materialize(assignments))
