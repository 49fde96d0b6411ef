"""Tests for statistics and joins on the code paths for small tables and for tables too large for one task."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formsift.operators import sizing, statistics
from formsift.operators.features import assemble_features
from formsift.operators.ordering import add_row_numbers
from formsift.operators.scaling import Scaler, standardize
from formsift.plans import profiles
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "COMMON_KEYS", 100)
    monkeypatch.setattr(sizing, "ONE_TASK_ROWS", 0)
    monkeypatch.setattr(statistics, "CONDENSED_ROWS", 200)


def test_quantiles_are_exact(spark, either_size):
    rng = random.Random(1)
    groups = {
        "wide": [rng.gauss(0, 9) for _ in range(600)],
        "hot": [5.0] * 300 + [*map(float, range(400))],
        "one": [2.0],
    }
    df = create_small_table(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value double",
    )
    probabilities = [0.0, 0.1, 0.5, 0.75, 1.0]
    histogram = sizing.measure(statistics.value_counts(df, "value", ["name"]))
    quantiles_df = statistics.exact_quantiles(histogram, ["name"], probabilities)
    assert collect_sorted_rows(quantiles_df) == [
        (name, len(values), pytest.approx(np.quantile(values, probabilities).tolist()))
        for name, values in sorted(groups.items())
    ]


def test_box_plot_statistics(spark):
    values = [("a", value) for value in (1, 2, 3, 4, 5, 100, None)] + [
        ("b", value) for value in (0, 10, 10, 10)
    ]
    stats_df = statistics.box_stats(
        create_small_table(spark, values, "name string, price double"),
        "price",
        ["name"],
    )
    assert collect_sorted_rows(stats_df) == [
        ("a", 6, 2.25, 3.5, 4.75, 1, 5, 1),
        ("b", 4, 7.5, 10, 10, 7.5, 10, 1),
    ]


def test_collect_over_row_limit_raises_instead_of_truncating(spark):
    for collect in (sizing.collect_at_most, sizing.arrow_at_most):
        assert len(collect(spark.range(3), 3, "things")) == 3
        with pytest.raises(ValueError, match="more than 3 things"):
            collect(spark.range(4), 3, "things")


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    words = [*map(str, range(500)), "é", "ｚ", "🍕"]
    numbered_df = add_row_numbers(
        create_small_table(session, zip(words), "word string"), ["word"], "number"
    ).table
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (word, number) for number, word in enumerate(sorted(words))
    ]


@pytest.mark.parametrize("condensed_rows", [10, statistics.CONDENSED_ROWS])
def test_scaler_matches_numpy(spark, monkeypatch, condensed_rows):
    monkeypatch.setattr(statistics, "CONDENSED_ROWS", condensed_rows)
    columns = {
        "plain": [1, 3, 1, 3, 0, -8],
        "gaps": [1, 2, 3, 10, None, float("inf")],
        "mostly_zero": [0, 0, 0, None, 5, 0],
        "constant": [0.1] * 6,
        "zero": [0] * 6,
        "missing": [None] * 6,
        "far_from_zero": [1e9, 1e9 + 1, 1e9, 1e9 + 2, 1e9, 1e9],
        "huge": [1e30, 1, 2, 3, 4, 5],
    }
    schema = ", ".join(["key int", *[f"{name} double" for name in columns]])
    wide_df = create_small_table(spark, zip(range(6), *columns.values()), schema)
    features_df = assemble_features(wide_df, keep=["key"])
    scaler = Scaler.from_table(Scaler.fit(features_df, len(columns)).to_table(spark))
    assert scaler.n_null.tolist() == [0, 1, 1, 0, 0, 6, 0, 0]
    assert scaler.fill_value.tolist() == [1, 3, 0, 0.1, 0, 0, 1e9, 3.5]
    assert scaler.std[3:6].tolist() == [0, 0, 0]

    matrix = np.array(list(columns.values()), float).T
    matrix = np.where(np.isfinite(matrix), matrix, scaler.fill_value)
    expected = (matrix - matrix.mean(axis=0)) / np.where(
        np.ptp(matrix, axis=0), matrix.std(axis=0), 1
    )
    np.testing.assert_allclose(
        [
            features
            for _, features in collect_sorted_rows(standardize(features_df, scaler))
        ],
        expected,
        atol=1e-9,
    )


@pytest.fixture(scope="module")
def long_tail(spark):
    """Build 60,000 skewed responses: three answers cover a third, 1% and 0.4% of rows; the rest are unique."""
    answer = F.expr(
        "CASE WHEN id % 3 = 0 THEN '7' WHEN id % 300 IN (1, 2, 4) THEN '' "
        "WHEN id % 750 IN (5, 8, 11) THEN '9' ELSE string(id + 10) END"
    )
    unanswered_df = spark.range(60_000).withColumns(
        {f"q{n}": F.lit(None).cast("string") for n in range(1, 9)}
    )
    responses_df = unanswered_df.withColumns({"q2": answer, "q4": answer})
    return {
        "responses": responses_df.withColumns(
            {"row_id": F.col("id"), "label": F.lit("Pizza")}
        )
    }


def test_detects_frequent_answers_in_long_tail_distribution(spark, long_tail):
    true_counts = {"": 600, "7": 20_000}
    assert collect_sorted_rows(profiles.frequent_answers_approx(spark, long_tail)) == [
        (question, answer, 60_000, pytest.approx(count, abs=300))
        for question in ("q2", "q4")
        for answer, count in true_counts.items()
    ]


def test_approximate_distinct_counts_are_within_tolerance(spark, long_tail):
    data = long_tail | {
        "stop_words": create_small_table(spark, [("7",)], "word string")
    }
    n_distinct = long_tail["responses"].select("q2").distinct().count()
    counts_by_question = {
        question: counts
        for question, *counts in profiles.distinct_counts_approx(spark, data).collect()
    }
    assert counts_by_question["q2"] == [
        60_000,
        pytest.approx(n_distinct, rel=0.05),
        pytest.approx(n_distinct - 1, rel=0.05),
    ]
    assert counts_by_question["q1"] == [0, 0, 1] and len(counts_by_question) == 8


def test_approximate_quartiles_have_small_rank_error(spark, long_tail):
    values = np.array(
        [float(row.q2 or 0) for row in long_tail["responses"].select("q2").collect()]
    )
    estimates = collect_sorted_rows(
        profiles.label_quartiles_approx(spark, long_tail).filter("measure = 'q2_avg'")
    )
    assert [row[2:4] for row in estimates] == [
        (0.25, 60_000),
        (0.5, 60_000),
        (0.75, 60_000),
    ]
    for _, _, probability, _, estimate in estimates:
        assert (
            np.mean(values < estimate) - 0.01
            <= probability
            <= np.mean(values <= estimate) + 0.01
        )
