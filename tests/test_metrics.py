import pytest
from formsift.operators import metrics, trials
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows


def test_classification_report_matches_worked_example(spark):
    pairs = [
        *map(tuple, ["aa", "aa", "ab", "bb", "ba", "cb"]),
        (None, "a"),
        ("a", None),
    ]
    predictions_df = create_small_table(spark, pairs, "label string, predicted string")
    assert tuple(metrics.accuracy(predictions_df).first()) == (6, 2, 3, 0.5)
    assert {
        name: scores
        for name, *scores in metrics.classification_report(predictions_df).collect()
    } == {
        "a": pytest.approx([2 / 3, 2 / 3, 2 / 3, 3]),
        "b": pytest.approx([1 / 3, 1 / 2, 0.4, 2]),
        "c": [0, 0, 0, 1],
        "accuracy": [0.5, 0.5, 0.5, 6],
        "macro avg": pytest.approx([1 / 3, 7 / 18, 16 / 45, 6]),
        "weighted avg": pytest.approx([4 / 9, 0.5, 7 / 15, 6]),
    }


def test_summarize_runs_breaks_ties_by_earliest_run(spark):
    runs_df = create_small_table(
        spark,
        [(4, 0.8), (3, 0.9), (5, None), (2, 0.9), (1, 0.8)],
        "run int, accuracy double",
    )
    assert collect_sorted_rows(trials.summarize_runs(runs_df, [])) == [
        (
            4,
            [0.8, 0.9, 0.9, 0.8],
            pytest.approx(0.85),
            pytest.approx(0.05),
            2,
            0.9,
            1,
            0.8,
        )
    ]
