import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from formsift.llm.quality import (
    QualityModel,
    TrainingConfig,
    _sgd_step,
    _extract_features,
    drop_low_quality,
    fit_quality_model,
)
from formsift.llm.queries import quality_scores
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows, read_input_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    documents,
    generate_prose,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(bucket_bits=14, shards=2, sweeps=2, steps=300)


def make_example_text(seed):
    """Return normal prose for an odd seed, or one of two kinds of synthetic low-quality text for an even seed."""
    words = generate_prose(seed, 80).split()
    if seed % 2:
        return " ".join(words)
    return (
        "!! ".join(words).upper()
        if seed % 4
        else " ".join(word for word in words[:8] for _ in range(10))
    )


def make_training_tables(spark, partitions):
    rows = [(doc_id, make_example_text(doc_id)) for doc_id in range(120)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)]
    rows += [rows[1], (None, "no id"), (500, None), (501, "no label")]
    labels += [labels[0], (None, 1), (500, 1), (501, None), (999, 0)]
    return documents(spark, rows, partitions), create_small_table(
        spark, labels, LABELS_SCHEMA
    )


def score_texts(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        score
        for _, score in collect_sorted_rows(docs.select("doc_id", model.score("text")))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*make_training_tables(spark, 2), FAST_TRAINING_CONFIG)


def test_classifies_unseen_documents(spark, model):
    scores = score_texts(
        spark, model, [make_example_text(seed) for seed in range(1_000, 1_100)]
    )
    assert [round(score) for score in scores] == [0, 1] * 50


def test_long_text_is_scored_without_truncation(spark, model):
    good_text, bad_text = (
        " ".join(make_example_text(seed) for seed in range(start, 4_000, 4))
        for start in (1, 2)
    )
    mostly_good_score, mostly_bad_score = score_texts(
        spark, model, [bad_text[:20_000] + good_text, good_text[:20_000] + bad_text]
    )
    assert mostly_bad_score < 0.3 < mostly_good_score


@pytest.mark.parametrize("stretch", [1, 2, 7, 64])
def test_features_are_independent_of_chunk_size(stretch):
    def extract_sorted_features(chunk_size):
        chunks = _extract_features(
            [
                text or ""
                for text in (*EDGE_CASE_TEXTS, generate_prose(1, 90), "x" * 200)
            ],
            30,
            chunk_size,
        )
        return sorted(
            pair
            for rows, buckets in chunks
            for pair in zip(rows.tolist(), buckets.tolist())
        )

    assert extract_sorted_features(stretch) == extract_sorted_features(1_000_000)


def get_feature_buckets(text, bucket_bits):
    return [
        bucket
        for _, buckets in _extract_features([text], bucket_bits)
        for bucket in buckets.tolist()
    ]


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[2:], make_example_text(1), make_example_text(4)], ids=len
)
def test_features_are_unigrams_bigrams_and_character_ngrams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    char_ngrams = [
        f" {word} "[i : i + size]
        for word in words
        for size in (3, 4, 5)
        for i in range(len(word) + 3 - size)
    ]
    bigrams = [
        pair if pair[0] != pair[1] else "any word twice" for pair in pairwise(words)
    ]
    expected_counts = Counter([*zip(words), *6 * bigrams, *char_ngrams])
    assert sorted(Counter(get_feature_buckets(text, 60)).values()) == sorted(
        expected_counts.values()
    )


def reference_probability(weights, text, bucket_bits):
    low, high = np.exp(
        weights[-2:] @ weights[get_feature_buckets(text, bucket_bits)].mean(axis=0)
    )
    return high / (low + high)


def test_score_is_softmax_of_mean_embedding(spark, model):
    texts = ["one", make_example_text(1), make_example_text(2)]
    expected = [
        reference_probability(
            model.weights.astype(float), text, FAST_TRAINING_CONFIG.bucket_bits
        )
        for text in texts
    ]
    assert score_texts(spark, model, texts) == pytest.approx(expected, abs=1e-5)


def test_sgd_step_follows_numerical_gradient_in_each_layer():
    before = np.random.default_rng(0).normal(size=(2**4 + 2, 3))
    text = "two short words"
    _sgd_step(after := before.copy(), text, 1, 0.1, 4)
    perturbations = 1e-6 * np.eye(before.size).reshape(-1, *before.shape)
    finite_diffs = [
        np.log(
            reference_probability(before + delta, text, 4)
            / reference_probability(before - delta, text, 4)
        )
        for delta in perturbations
    ]
    for update, gradient in zip(
        np.split(after - before, [-2]),
        np.split(np.reshape(finite_diffs, before.shape), [-2]),
    ):
        np.testing.assert_allclose(
            update / np.linalg.norm(update),
            gradient / np.linalg.norm(gradient),
            atol=1e-5,
        )


def test_edge_case_scores_are_independent_of_row_order(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert [0 < score < 1 for score in scores] == [
        bool(split_words(text)) for text in EDGE_CASE_TEXTS
    ]
    assert score_texts(spark, model, EDGE_CASE_TEXTS[::-1]) == pytest.approx(
        scores[::-1], abs=1e-12
    )


def test_training_is_deterministic_and_model_round_trips_through_table(spark, model):
    retrained = fit_quality_model(*make_training_tables(spark, 5), FAST_TRAINING_CONFIG)
    np.testing.assert_array_equal(
        QualityModel.from_table(retrained.to_table(spark)).weights, model.weights
    )


def test_drop_low_quality_leaves_retained_rows_unchanged(spark, model):
    high_quality_rows = [
        (None, make_example_text(1)),
        (7, make_example_text(3)),
        (7, make_example_text(3)),
    ]
    filtered_df = drop_low_quality(
        documents(spark, [*high_quality_rows, (7, make_example_text(2)), (8, None)]),
        model,
        0.3,
    )
    assert collect_sorted_rows(filtered_df) == [
        (*row, "web", *CONFLICTING_COLUMNS) for row in high_quality_rows
    ]


def test_model_fit_without_labels_returns_default_scores(spark):
    untrained = fit_quality_model(
        documents(spark, [(1, "text")]),
        create_small_table(spark, [], LABELS_SCHEMA),
        FAST_TRAINING_CONFIG,
    )
    assert score_texts(spark, untrained, ["some words", ""]) == [0.5, 0.0]


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, medium_data).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        label
        for label in read_input_rows(medium_data, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    labels = read_input_rows(medium_data, "labels")
    flipped_labels = [
        (label["doc_id"], label["quality"] ^ rows_by_id[label["doc_id"]].held_out)
        for label in labels
    ]
    create_small_table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(quality_scores(spark, str(tmp_path))) == sorted(
        map(tuple, rows_by_id.values())
    )
