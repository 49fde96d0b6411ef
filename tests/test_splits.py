from collections import Counter

import pytest
from pyspark.sql import functions as F

from formsift.operators import splits
from formsift.plans import sampling
from formsift.sources.tables import create_small_table
from tests.comparing import get_physical_plan, collect_sorted_rows


def make_sequential_responses(spark, n_rows):
    return {"responses": spark.range(n_rows).toDF("row_id")}


def make_responses_grouped_by_label(spark, label_counts):
    """Build a responses table in which rows with the same label are contiguous."""
    labels = [label for label, count in label_counts.items() for _ in range(count)]
    return {
        "responses": create_small_table(
            spark, enumerate(labels), "row_id bigint, label string"
        )
    }


def shuffle_responses(data):
    return {"responses": data["responses"].orderBy(F.desc("row_id")).repartition(5)}


@pytest.mark.parametrize(
    "n_rows, ratios, sizes",
    [
        (1644, (0.7, 0.15), (1150, 246, 248)),
        (1644, (0.6, 0.2), (986, 328, 330)),
        (90, (0.7, 0.15), (62, 13, 15)),
        (10, (0.8, 0.2), (8, 2, 0)),
        (1, (0.7, 0.15), (0, 0, 1)),
        (0, (0.7, 0.15), (0, 0, 0)),
        (3_000_000, (0.7, 0.15), (2_100_000, 450_000, 450_000)),
    ],
)
def test_three_way_split_sizes_are_exact(spark, n_rows, ratios, sizes):
    counts = dict(
        sampling.split_three_way(
            spark, make_sequential_responses(spark, n_rows), *ratios
        )
        .groupBy("split")
        .count()
        .collect()
    )
    assert tuple(counts.get(split, 0) for split in splits.SPLITS) == sizes


def test_holdout_takes_tail_of_random_order_without_shuffle(spark):
    split_df = sampling.split_holdout(spark, make_sequential_responses(spark, 1644))
    ordered_splits = [
        row.split
        for row in split_df.orderBy(splits.random_draw(splits.SEED, "row_id")).collect()
    ]
    assert ordered_splits == ["train"] * 1315 + ["test"] * 329
    assert "Exchange" not in get_physical_plan(split_df)


@pytest.mark.parametrize("ratios", [(0.8, 0.3), (-0.1, 0.5), (float("nan"), 0.1)])
def test_invalid_ratios_are_rejected(spark, ratios):
    with pytest.raises(ValueError, match="ratios"):
        sampling.split_three_way(spark, make_sequential_responses(spark, 10), *ratios)


def test_duplicate_keys_are_rejected(spark):
    with pytest.raises(ValueError, match="not unique"):
        splits.split_holdout(spark.range(10).select(F.lit(1).alias("key")), "key")


def test_stratified_split_allocates_rows_by_largest_remainder(spark):
    # 11 of 35 rows are held out (per-label quotas: 6.29, 2.2, 2.2 and 0.31).
    # 6 of those go to the test split (per-label quotas: 3.27, 1.09, 1.09 and 0.55).
    rows = sampling.split_stratified(
        spark,
        make_responses_grouped_by_label(
            spark, {"z": 20, None: 4, "b": 7, "a": 7, "": 1}
        ),
    ).collect()
    sizes = Counter((row.label, row.split) for row in rows)
    expected = {"z": [14, 3, 3], "b": [5, 1, 1], "a": [5, 1, 1], "": [0, 0, 1]}
    assert {
        label: [sizes[label, split] for split in splits.SPLITS] for label in expected
    } == expected
    assert len(rows) == 35


def test_stratified_split_breaks_ties_by_ascending_label(spark):
    split_df = sampling.split_stratified(
        spark, make_responses_grouped_by_label(spark, {"d": 1, "c": 1, "b": 1, "a": 1})
    ).drop("row_id")
    assert collect_sorted_rows(split_df) == [
        ("a", "test"),
        ("b", "validation"),
        ("c", "train"),
        ("d", "train"),
    ]


def test_folds_are_balanced_per_label_and_overall(spark):
    label_counts = {"a": 103, "b": 3, "c": 58, "d": 1}
    rows = sampling.stratified_folds(
        spark, make_responses_grouped_by_label(spark, label_counts | {None: 9})
    ).collect()
    for group in (*label_counts, "abcd"):
        fold_sizes = [
            sum(row.label in group and row.fold == fold for row in rows)
            for fold in range(5)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1
        assert sum(fold_sizes) == sum(label_counts[label] for label in group)


def test_batches_are_full_and_reshuffled_each_epoch(spark):
    rows = sampling.epoch_batches(
        spark, make_sequential_responses(spark, 986)
    ).collect()
    unbatched_id_sets = set()
    for epoch in (1, 2, 3):
        batch_by_row_id = {row.row_id: row.batch for row in rows if row.epoch == epoch}
        assert Counter(batch_by_row_id.values()) == dict.fromkeys(range(15), 64) | {
            None: 26
        }
        unbatched_id_sets.add(
            frozenset(
                row_id for row_id, batch in batch_by_row_id.items() if batch is None
            )
        )
    assert len(rows) == 3 * 986 and len(unbatched_id_sets) == 3


@pytest.mark.parametrize(
    "assign",
    [
        sampling.split_three_way,
        sampling.split_holdout,
        sampling.split_stratified,
        sampling.stratified_folds,
        sampling.epoch_batches,
    ],
)
def test_assignment_is_random_and_depends_only_on_seed(spark, assign):
    data = make_responses_grouped_by_label(spark, {"Pizza": 1200, "Sushi": 800})
    assigned_df = assign(spark, data)
    assert (
        collect_sorted_rows(assigned_df)
        == collect_sorted_rows(assign(spark, shuffle_responses(data)))
        != collect_sorted_rows(assign(spark, data, seed=1))
    )
    for _, n_rows, mean_id in (
        assigned_df.groupBy(assigned_df.columns[-1])
        .agg(F.count("*"), F.avg("row_id"))
        .collect()
    ):
        assert abs(mean_id - 1000) < 4 * 577 / n_rows**0.5
