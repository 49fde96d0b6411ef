import hashlib

import numpy as np
import pytest

from formsift.llm.fingerprints import Fingerprinter, as_hex, compare_revisions
from formsift.llm.queries import document_fingerprints
from formsift.sources.tables import create_small_table
from tests.comparing import get_physical_plan, collect_sorted_rows, read_input_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    jaccard,
    assign_random_ids,
    generate_prose,
    get_shingles,
)


def reference_fingerprint(fingerprinter, hashes):
    minima = {}
    for value in sorted(value % 2**64 for value in hashes):
        minima.setdefault(value * fingerprinter.bins >> 64, value)
    source_bins = (
        next(i for i in (bin_id, *order) if i in minima)
        for bin_id, order in enumerate(fingerprinter.probe_orders())
    )
    bits = "".join(f"{minima[i]:064b}"[-fingerprinter.bits :] for i in source_bins)
    return f"{int(bits, 2):0{len(bits) // 4}x}"


def compute_similarities(spark, fingerprinter, pairs):
    df = create_small_table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "place int, one string, other string",
    )
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    return [value for _, value in collect_sorted_rows(df.select("place", similarity))]


@pytest.mark.parametrize("maker", [Fingerprinter(), Fingerprinter(2, 64, 1, seed=3)])
def test_fingerprints_match_reference(spark, maker):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(size, size) for size in (5, 6, 20, 200, 100_000)),
    ]
    docs = documents(
        spark, [(None if i % 2 else 1, text) for i, text in enumerate(texts)]
    )
    result = docs.select(
        "text", maker.shingle_hashes("text"), as_hex(maker.fingerprint("text"))
    )
    rows = result.collect()
    assert len(rows) == len(texts) and "Python" not in get_physical_plan(result)
    for text, hashes, fingerprint in rows:
        assert len(set(hashes)) == max(
            len(get_shingles(text and text.lower(), maker.shingle_words)), 1
        )
        assert fingerprint == reference_fingerprint(maker, hashes)


@pytest.mark.parametrize("bits", [1, 8])
def test_similarity_is_unbiased_for_short_and_long_texts(spark, bits):
    pairs = [
        (
            text := generate_prose(seed, size),
            replace_random_words(text, size // 15, seed),
        )
        for size in (30, 450)
        for seed in range(80)
    ]
    exact_jaccard = [
        jaccard(get_shingles(original, 5), get_shingles(edited, 5))
        for original, edited in pairs
    ]
    errors = np.subtract(
        compute_similarities(spark, Fingerprinter(bits=bits), pairs), exact_jaccard
    )
    assert errors.reshape(2, -1).mean(axis=1) == pytest.approx(
        [0, 0], abs=0.04 if bits == 1 else 0.02
    )


def test_similarity_of_equivalent_and_unrelated_texts(spark):
    text = generate_prose(1, 300)
    pairs = [
        (text, text.upper().replace(" ", "\n")),
        (None, " "),
        (text, generate_prose(2, 300)),
        ("", text),
    ]
    equivalent, blank, *unrelated = compute_similarities(spark, Fingerprinter(), pairs)
    assert equivalent == blank == 1 and all(0 <= value < 0.05 for value in unrelated)
    assert compute_similarities(spark, Fingerprinter(), []) == []


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["alone"],
        [*EDGE_CASE_TEXTS, *(generate_prose(seed // 2, 60) for seed in range(150))],
    ],
)
def test_compare_revisions_matches_reference(spark, texts):
    fingerprinter = Fingerprinter()
    docs = documents(spark, assign_random_ids(texts)).selectExpr(
        "*", "left(text, 200) AS edited_text"
    )
    hashed_rows = collect_sorted_rows(
        docs.select(
            "doc_id",
            "text",
            fingerprinter.shingle_hashes("text"),
            fingerprinter.shingle_hashes("edited_text"),
        )
    )
    fingerprints = [
        [reference_fingerprint(fingerprinter, hashes) for hashes in row[2:]]
        for row in hashed_rows
    ]

    def approx_similarity(left, right):
        match_rate = np.mean(
            [a == b for a, b in zip(bytes.fromhex(left), bytes.fromhex(right))]
        )
        return pytest.approx(max(0, (match_rate - 1 / 256) / (1 - 1 / 256)))

    assert collect_sorted_rows(compare_revisions(docs)) == [
        (
            doc_id,
            len(text or ""),
            hashlib.sha256((text or "")[:200].encode()).hexdigest(),
            *fingerprints[i],
        )
        + (
            approx_similarity(*fingerprints[i]),
            approx_similarity(fingerprints[i][0], fingerprints[i - 1][0]),
        )
        for i, (doc_id, text, *_) in enumerate(hashed_rows)
    ]


def test_duplicate_rows_are_adjacent_and_null_ids_sort_last(spark):
    docs = documents(spark, [(5, "a b"), (5, "a b"), (1, "c"), (None, "c")]).selectExpr(
        "*", "text AS edited_text"
    )
    result = compare_revisions(docs).selectExpr(
        "doc_id", "near_edited", "near_next = 1"
    )
    assert collect_sorted_rows(result) == [
        (None, 1, False),
        (1, 1, True),
        (5, 1, False),
        (5, 1, True),
    ]


def test_identical_texts_have_same_fingerprint(spark, small_data):
    fingerprints = dict(document_fingerprints(spark, small_data).collect())
    rows = read_input_rows(small_data, "documents")
    assert len({(row["text"], fingerprints[row["doc_id"]]) for row in rows}) == len(
        {row["text"] for row in rows}
    )
