import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formsift.llm import mixing
from formsift.llm.mixing import (
    capped_shares,
    sample_hypergeometric,
    mix_sources,
    sample_multivariate_hypergeometric,
    split_quotas,
)
from formsift.llm.queries import source_mix_usage
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows, read_input_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, split_words


def number(value):
    return F.lit(value).cast("bigint")


def test_excess_is_redistributed_until_no_cap_is_exceeded(spark):
    rows = zip(range(5), [3, 1, 2, 3, 0], [10, 100, 25, 0, 50])
    sources_df = create_small_table(spark, rows, "at int, weight double, cap double")
    for total, shares in {60: [10, 25, 25, 0, 0], 900: [10, 100, 25, 0, 0]}.items():
        assert collect_sorted_rows(
            sources_df.select("at", capped_shares(sources_df, total))
        ) == list(enumerate(shares))


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = (5, 0, 3, 4)
    sample_col = sample_multivariate_hypergeometric(
        F.array(*map(number, counts)), number(12), number(5), F.col("id")
    )
    observed = spark.range(20_000).groupBy(sample_col).count().collect()
    for sample, frequency in observed:
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(12, 5)
        assert sum(sample) == 5
        assert frequency == pytest.approx(
            20_000 * probability, abs=4 * math.sqrt(20_000 * probability)
        )


def test_large_samples_have_expected_mean_and_stddev(spark):
    sample_col = sample_hypergeometric(
        number(3_000_000), number(1_000_000), number(1_500_000), F.col("id")
    )
    mean, stddev = (
        spark.range(400)
        .select(sample_col.alias("drawn"))
        .agg(F.avg("drawn"), F.stddev("drawn"))
        .first()
    )
    assert mean == pytest.approx(500_000, abs=80)
    assert stddev == pytest.approx(
        math.sqrt(1_500_000 * 1 / 3 * 2 / 3 * 1 / 2), rel=0.15
    )


@pytest.mark.parametrize("per_tree", [4, 1])
def test_split_quotas_assigns_each_slot_once_and_balances_shards(
    spark, monkeypatch, per_tree
):
    monkeypatch.setattr(mixing, "SOURCES_PER_TREE", per_tree)
    quotas = [1_000, 0, 37, 260]
    slots_by_source = defaultdict(list)
    shard_sizes = Counter()
    quotas_df = create_small_table(
        spark, enumerate(quotas), "source_no bigint, quota bigint"
    )
    for shard, source, first_slot, count in split_quotas(quotas_df, 77).collect():
        slots_by_source[source] += range(first_slot, first_slot + count)
        shard_sizes[shard] += count
    assert [sorted(slots_by_source[source]) for source in range(4)] == [
        list(range(quota)) for quota in quotas
    ]
    assert sorted(shard_sizes) == list(range(77))
    assert set(shard_sizes.values()) == {16, 17}


def test_sources_reach_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 300 + ["Z"] * 30 + ["é"] * 150 + [None] * 120
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 10 + seed % 21) for seed in range(len(sources))),
    ]
    rows = [
        (doc_id, text, source)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    mix, repartitioned_mix = (
        mix_sources(
            documents(spark, rows, partitions),
            (3, 1, 2),
            1.5,
            2,
            block_words=100,
            min_shards=5,
        )
        for partitions in (2, 5)
    )
    usage = mix.usage().collect()
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (row[0], len(split_words(row[1]))) for row in rows
    ]
    sizes, targets = (
        {row.source: row[column] for row in usage}
        for column in ("source_size", "target")
    )
    capped_targets = {source: 2 * sizes[source] for source in ("Z", "é", None)}
    assert targets == capped_targets | {
        "hot": 1.5 * sum(sizes.values()) - sum(capped_targets.values())
    }
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=15
        )
    assert all(row.taken == row.n_copies * row.size <= 2 * row.size for row in usage)

    layout = collect_sorted_rows(
        mix.layout().select("shard", "position", "document.doc_id")
    )
    assert Counter(doc_id for *_, doc_id in layout) == Counter(
        {row.doc_id: row.n_copies for row in usage}
    )
    assert (
        collect_sorted_rows(
            repartitioned_mix.layout().select("shard", "position", "document.doc_id")
        )
        == layout
    )
    output_order = " ".join(str(row.doc_id) for row in mix.documents().collect())
    for shard in range(5):
        ids = [doc_id for row_shard, _, doc_id in layout if row_shard == shard]
        assert (
            len(ids) > 100
            and ids != sorted(ids)
            and " ".join(map(str, ids)) in output_order
        )


def test_handles_named_weights_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, generate_prose(0, 100_000), "left out"),
        (3, None, "y"),
    ]
    usage_df = mix_sources(
        documents(spark, rows), {"x": 1, "y": 5}, max_epochs=3
    ).usage()
    assert collect_sorted_rows(usage_df.select("doc_id", "n_copies")) == [
        (None, 3),
        (1, 3),
        (1, 3),
        (2, 0),
        (3, 0),
    ]


def reference_targets(sizes):
    """Compute per-source targets for the standard mix by iteratively redistributing the excess from capped sources."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        per_weight = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in weights
            if weights[source] * per_weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * per_weight for source, weight in weights.items()
            }
        capped_targets, weights = capped_targets | newly_capped, {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_targets_match_reference(spark, data_dir):
    usage = {row.doc_id: row for row in source_mix_usage(spark, data_dir).collect()}
    sizes_by_source = defaultdict(dict)
    for document in read_input_rows(data_dir, "documents"):
        sizes_by_source[document["source"]][document["doc_id"]] = len(
            split_words(document["text"])
        )
    targets = reference_targets(
        {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    )
    for source, sizes in sizes_by_source.items():
        for doc_id, size in sizes.items():
            assert usage[doc_id][1:4] == (
                size,
                sum(sizes.values()),
                pytest.approx(targets[source]),
            )
            assert usage[doc_id].taken in (0, size, 2 * size)
        assert (
            abs(sum(usage[doc_id].taken for doc_id in sizes) - targets[source])
            <= max(sizes.values()) / 2
        )


def test_corpus_mix_targets_match_reference(spark, small_data):
    assert_targets_match_reference(spark, small_data)


def test_mix_scales_to_fifty_thousand_sources(spark, tmp_path):
    columns = (
        "id AS doc_id",
        "repeat('word ', int(id % 17)) AS text",
        "concat('site ', id % 50000) AS source",
    )
    spark.range(60_000).selectExpr(*columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_targets_match_reference(spark, str(tmp_path))
