import math
import re
from collections import Counter

import pytest

from formsift.llm import joins
from formsift.llm import search as searching
from formsift.llm.search import RankingConfig, search
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    assign_random_ids,
    generate_prose,
)
from tests.test_faults import fail_first_task_attempt

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(seed, 5 + 7 * seed) for seed in range(60)),
    *[generate_prose(3, 26)] * 30,
    "a_b-c\x7fd`{9}",
]
QUERY_ITEMS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_prose(3, 26),
            "ka ka ka, LO!",
            "unheard",
            "B;D",
            generate_prose(99, 3_000),
        ]
    )
)


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def brute_force_search(docs, queries, top_k=20, saturation=12, length_norm_percent=25):
    term_counts = [
        (doc_id, doc_terms) for doc_id, text in docs if (doc_terms := count_terms(text))
    ]
    n_terms = sum(doc_terms.total() for _, doc_terms in term_counts)
    doc_freqs = Counter(t for _, doc_terms in term_counts for t in doc_terms)

    def compute_bm25(query_terms, doc_terms):
        length_norm = (
            100
            - length_norm_percent
            + length_norm_percent * doc_terms.total() * len(term_counts) // n_terms
        )
        return sum(
            query_freq
            * math.floor(
                1000 * math.log((2 * len(term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * doc_terms[term]
                // (1000 * doc_terms[term] + saturation * length_norm)
            )
            for term, query_freq in query_terms.items()
            if term in doc_terms
        )

    rows = []
    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in queries
    ):
        hits = [
            (doc_id, score)
            for doc_id, doc_terms in term_counts
            if (score := compute_bm25(query_terms, doc_terms)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1)]
    return sort_rows(rows)


def run_search(spark, docs, queries, *ranking_args):
    queries_df = (
        documents(spark, queries)
        .withColumnRenamed("doc_id", "item_id")
        .selectExpr("*", "'x' AS doc_id", "1 AS term")
    )
    return collect_sorted_rows(
        search(documents(spark, docs), queries_df, RankingConfig(*ranking_args))
    )


def test_rankings_match_brute_force_without_truncating_long_texts(spark):
    docs = assign_random_ids([*TEXTS, f"{generate_prose(7, 200_000)} unheard"])
    actual = run_search(spark, docs, QUERY_ITEMS)
    assert actual == brute_force_search(docs, QUERY_ITEMS) and (
        len(EDGE_CASE_TEXTS) + 2,
        1,
        docs[-1][0],
    ) in [row[:3] for row in actual]


def test_query_batching_multilevel_heap_merge_and_task_retries_do_not_change_results(
    spark, monkeypatch
):
    for name, limit in {
        "BLOCK_BYTES": 4_000,
        "_WORK_ENTRIES": 50,
        "_MERGED_TASKS": 2,
    }.items():
        monkeypatch.setattr(searching, name, limit)
    original_measure = joins.measure
    original_search_block = searching._search_block
    block_calls = []
    monkeypatch.setattr(
        joins,
        "measure",
        lambda df, **metrics: original_measure(fail_first_task_attempt(df), **metrics),
    )
    monkeypatch.setattr(
        searching,
        "_search_block",
        lambda *args: block_calls.append(1) or original_search_block(*args),
    )
    assert run_search(
        spark, assign_random_ids(TEXTS), QUERY_ITEMS, 3, 20, 100
    ) == brute_force_search(assign_random_ids(TEXTS), QUERY_ITEMS, 3, 20, 100)
    assert len(block_calls) > 1


def test_null_and_duplicate_ids_are_treated_as_separate_rows(spark):
    docs = [
        (None, "fig"),
        (5, "fig"),
        (5, "fig"),
        (-(2**63), "fig"),
        (2**63 - 1, "fig"),
        (1, "plum"),
    ]
    queries = [(None, "fig"), (2, "plum"), (2, "plum")]
    assert (
        run_search(spark, docs, queries) == brute_force_search(docs, queries)
        and len(brute_force_search(docs, queries)) == 7
    )


@pytest.mark.parametrize(
    "docs, items",
    [
        ([], QUERY_ITEMS),
        ([(1, None), (2, "?!")], QUERY_ITEMS),
        (assign_random_ids(TEXTS), []),
    ],
)
def test_input_without_terms_returns_no_results(spark, docs, items):
    assert run_search(spark, docs, items) == []


def test_zero_idf_term_returns_no_results(spark):
    assert (
        run_search(spark, [(doc_id, "the") for doc_id in range(600)], [(1, "the")])
        == []
    )
