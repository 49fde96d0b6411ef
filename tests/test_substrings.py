import random

import numpy as np
import pytest

from formsift.operators import sizing, substrings
from formsift.operators.substrings import find_contained_keywords, substring_join
from formsift.plans.keywords import match_keywords, mine_keyword_candidates
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("broadcast_bytes", [sizing.SMALL_TABLE_BYTES, 0])
def test_substring_join_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", broadcast_bytes)
    monkeypatch.setattr(sizing, "COMMON_KEYS", 100)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab é😀.", k=length))
        for length in (*range(40), 127, 128, 129, 600)
    ]
    random_substrings = [
        text[(start := rng.randint(0, len(text))) : rng.randint(start, len(text))]
        for text in texts * 3
    ]
    keywords = [
        *texts,
        *random_substrings,
        *(f"{text}a" for text in texts),
        "a" * 300,
        "a" * 200 + "b" + "a" * 200,
        None,
    ]
    texts = [
        (index, "xy"[index % 5 == 0], text)
        for index, text in enumerate([*texts, *texts[:9], "a" * 5_000, None])
    ]
    keywords = [
        ("xyz"[index % 7 // 3 % 3], keyword, index)
        for index, keyword in enumerate(keywords * 2)
    ]
    joined_df = substring_join(
        create_small_table(spark, texts, "number int, dictionary string, text string"),
        create_small_table(
            spark, keywords, "dictionary string, keyword string, pos int"
        ),
    )
    assert collect_sorted_rows(joined_df.select("number", "pos")) == [
        (number, pos)
        for number, text_dictionary, text in texts
        for keyword_dictionary, keyword, pos in keywords
        if text_dictionary == keyword_dictionary
        and None not in (text, keyword)
        and keyword in text
    ]


def make_small_vocabulary_case(spark):
    rng = random.Random(2)
    texts = sorted(
        {
            ", ".join(rng.choices(["rice", "é", "nori"], k=rng.randint(0, 9)))
            for _ in range(300)
        }
    )
    texts_df = create_small_table(
        spark, [("x", text) for text in texts], "dictionary string, text string"
    )
    expected_matches = [
        (text, keyword) for text in texts for keyword in texts if keyword in text
    ]
    return texts_df, texts_df.withColumnRenamed("text", "keyword"), expected_matches


def test_tasks_emit_only_matches_for_highly_overlapping_texts(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SIEVE_KEYWORDS", 100)
    monkeypatch.setattr(substrings, "_CHUNK", 50)
    texts_df, keywords_df, expected_matches = make_small_vocabulary_case(spark)
    *_, candidates_df = substrings._find_candidates(texts_df, keywords_df)
    assert candidates_df.selectExpr("sum(size(_pieces))", "max(_batch)").first() == (
        len(expected_matches),
        1,
    )


def test_hash_collisions_do_not_change_matches(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SIEVE_KEYWORDS", 100)
    monkeypatch.setattr(substrings, "mix", np.zeros_like)
    texts_df, keywords_df, expected_matches = make_small_vocabulary_case(spark)
    assert (
        collect_sorted_rows(
            find_contained_keywords(texts_df, keywords_df).selectExpr(
                "text", "explode(keywords)"
            )
        )
        == expected_matches
    )
    assert (
        collect_sorted_rows(
            substring_join(texts_df, keywords_df).select("text", "keyword")
        )
        == expected_matches
    )
