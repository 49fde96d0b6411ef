import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formsift.llm.hyperminhash import (
    DENSIFIED_FLAG,
    BUCKETS,
    estimate_jaccard,
    expected_collisions,
    shingle_sets,
    compute_sketches,
)
from formsift.llm.near_duplicates import MISS_RATE, band_width, group_near_duplicates
from formsift.llm.rare_shingles import group_by_rare_shingles
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    jaccard,
    assign_random_ids,
    generate_prose,
    get_shingles,
)
from tests.llm.test_helpers import reference_connected_components


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (n_common := len(left & right))
        and 100 * n_common >= threshold_percent * (len(left) + len(right) - n_common)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def test_register_stores_leading_zeros_and_mantissa():
    min_hash = 5 << 56 | 0b0001_1010000001 << 42
    (registers,) = compute_sketches(
        np.array([min_hash, min_hash + (1 << 54)], np.uint64), np.array([0, 2])
    )
    assert registers[5] == 3 << 10 | 0b1010000001
    assert set(np.delete(registers, 5)) == {registers[5] | DENSIFIED_FLAG}


@pytest.mark.parametrize("n_words", [30, 300, 10_000])
def test_estimates_approximate_exact_jaccard_similarity(n_words):
    texts = [
        replace_random_words(
            generate_prose(1, n_words), n_words * edit_level // 30, edit_level
        )
        for edit_level in range(12)
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 3)
    registers = compute_sketches(hashes, offsets)
    sizes = np.diff(offsets)
    exact = [
        jaccard(get_shingles(texts[0], 3), get_shingles(text, 3)) for text in texts
    ]
    assert estimate_jaccard(registers[0], sizes[0], registers, sizes) == pytest.approx(
        exact, abs=0.1
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=(300, 4_000), dtype=np.uint64)
    )
    registers = compute_sketches(hashes.ravel(), np.arange(301) * 4_000)
    observed = np.mean(
        [np.count_nonzero(left == right) for left, right in combinations(registers, 2)]
    )
    assert observed == pytest.approx(
        expected_collisions(4_000, np.array([4_000]))[0], rel=0.1
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_band_width_satisfies_miss_rate_bound(threshold):
    width = band_width(threshold)
    assert (1 - threshold**width) ** (BUCKETS // width) <= MISS_RATE


def test_near_duplicate_groups_match_brute_force(spark, as_on_a_large_corpus):
    long_text = generate_prose(1, 60_000)
    chain = [generate_prose(2, 150)]
    for step in range(6):
        chain.append(replace_random_words(chain[-1], 3, step))
    # Pairwise similarities are close to the threshold, so many variants have few or no matches.
    variants = [
        replace_random_words(generate_prose(3, 100), 1 if seed % 20 == 0 else 2, seed)
        for seed in range(110)
    ]
    unique_words = [f"w{i}" for i in range(22)]
    boundary_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 900, 0),
        *chain,
        *variants,
        *boundary_texts,
        *[generate_prose(4, 40)] * 60,
    ]
    rows = assign_random_ids(texts)
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert 40 < sum(is_canonical for *_, is_canonical in expected) < 120
    assert (
        collect_sorted_rows(
            group_near_duplicates(documents(spark, rows), 3, 0.85, tile_bytes=30_000)
        )
        == expected
    )


def make_templated_text(seed, n_unique_words):
    """Return a shared 100-word template followed by words unique to the seed."""
    return " ".join(
        [
            *(f"t{i}" for i in range(100)),
            *(f"own{seed}x{i}" for i in range(n_unique_words)),
        ]
    )


def get_rare_groups(spark, texts):
    """Return two mappings keyed by text index: the groups each text belongs to, and the groups it anchors."""
    texts_df = create_small_table(
        spark, list(enumerate(texts)), "key bigint, text string"
    )
    member_groups = defaultdict(set)
    anchor_groups = defaultdict(set)
    for group, key, is_anchor in group_by_rare_shingles(
        texts_df, 3, Fraction(85, 100)
    ).collect():
        member_groups[key].add(group)
        if is_anchor:
            anchor_groups[key].add(group)
    return member_groups, anchor_groups


def test_rare_shingle_groups_cover_all_similar_pairs(spark, as_on_a_large_corpus):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(42)]
    texts = [
        " ".join(words[rng.randint(0, 8) : rng.randint(34, 42)]) for _ in range(60)
    ]
    texts += [
        " ".join(words),
        " ".join(words[:36]),
        *(replace_random_words(text, 1, 0) for text in texts[:20]),
        *EDGE_CASE_TEXTS,
    ]
    shingles = [get_shingles(text, 3) for text in texts]
    overlapping_pairs = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a] & shingles[b]
    ]
    similar_pairs = [
        (a, b)
        for a, b in overlapping_pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    member_groups, anchor_groups = get_rare_groups(spark, texts)
    assert (60, 61) in similar_pairs and 100 < len(similar_pairs) < len(
        overlapping_pairs
    )
    assert all(
        anchor_groups[a] & member_groups[b] or anchor_groups[b] & member_groups[a]
        for a, b in similar_pairs
    )


def test_templated_texts_just_below_threshold_produce_no_candidate_pairs(spark):
    texts = [make_templated_text(seed, 9) for seed in range(200)]
    assert 0.84 < jaccard(get_shingles(texts[0], 3), get_shingles(texts[1], 3)) < 0.85
    assert not get_rare_groups(spark, texts)[1]


def test_near_duplicates_in_oversized_buckets_match_brute_force(
    spark, as_on_a_large_corpus
):
    pages = [make_templated_text(seed, 14 + seed % 5) for seed in range(150)]
    near_duplicates = [f"{page} more" for page in pages[100:120]]
    template_only_matches = [
        make_templated_text(seed, n_unique_words)
        for seed, n_unique_words in enumerate([3, 8, 9], 1_000)
    ]
    # The template is a smaller fraction of these texts, so often only one of a near-duplicate pair is in an oversized bucket.
    low_overlap_pages = [
        make_templated_text(seed, n_unique_words)
        for seed in range(2_000, 2_040)
        for n_unique_words in (70, 95)
    ]
    rows = list(
        enumerate(
            [*pages, *near_duplicates, *template_only_matches, *low_overlap_pages]
        )
    )
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert 140 < sum(is_canonical for *_, is_canonical in expected) < 190
    assert (
        collect_sorted_rows(
            group_near_duplicates(documents(spark, rows), 3, 0.85, tile_bytes=300)
        )
        == expected
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(104))
    rows = [
        (4, text),
        (4, text),
        (None, replace_random_words(text, 1, 0)),
        (4, "other"),
        (None, None),
        (2, None),
    ]
    assert collect_sorted_rows(group_near_duplicates(documents(spark, rows))) == [
        (None, 0, None, True),
        (None, 100, 4, False),
        (2, 0, 2, True),
        (4, 1, 4, True),
        (4, 100, 4, False),
        (4, 100, 4, True),
    ]
