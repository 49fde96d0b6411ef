import math

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formsift.functions.keywords import has_keyword
from formsift.functions.numbers import parse_number
from formsift.functions.text import tokenize
from formsift.operators import parsing
from formsift.sources.tables import create_small_table

# Answer -> (average count, range, lower-bound flag, upper-bound flag).
COUNT_CASES = {
    "5": (5, 0, 0, 0),
    "5-Mar": (4, 2, 0, 0),
    "05-Oct": (7.5, 10, 0, 0),
    "3-5": (4, 5, 0, 0),
    "3 - 5": (4, 5, 0, 0),
    "10-5": (7.5, 5, 0, 0),
    "3-5 things": (4, 2, 0, 0),
    "1-2-3": (2.5, 1, 0, 0),
    "Mar-5": (5, 0, 0, 0),
    "6to7": (6.5, 1, 0, 0),
    "2.5": (3.5, 3, 0, 0),
    "1, 9 or 4": (6.5, 5, 0, 0),
    "2 buns 3 toppings 5 total": (5, 0, 0, 0),
    "rice, raw fish, nori": (3, 0, 0, 0),
    "rice, very raw fish": (4, 0, 0, 0),
    "Three to five": (4, 2, 0, 0),
    "fourteen": (14, 0, 0, 0),
    "eighteen": (8, 0, 0, 0),
    "four or fourteen": (4, 0, 0, 0),
    "twenty five": (12.5, 20, 0, 0),
    "thirty": (1, 0, 0, 0),
    "twothirty": (30, 0, 0, 0),
    "gluten": (10, 0, 0, 0),
    "at least one": (3, 0, 1, 0),
    "At least 4": (4, 0, 0, 0),
    "3+": (3, 0, 1, 0),
    "no more than 6": (6, 0, 1, 0),
    "less than 8": (8, 0, 0, 1),
    "2 or more, at most 4": (3, 2, 1, 1),
    "1" + "0" * 30: (1e30, 0, 0, 0),
    " ": (0, 0, 0, 0),
    None: (None, None, 0, 0),
}

# Answer -> (average price, range, average price when vague quantifiers are ignored).
PRICE_CASES = {
    "$12.50": (12.5, 0, 12.5),
    "10.": (10, 0, 10),
    ".99": (99, 0, 99),
    "-5": (5, 0, 5),
    "$10-15": (12.5, 5, 12.5),
    "10-15": (12.5, 15, 12.5),
    "10-May": (7.5, 5, 7.5),
    "Ten dollars": (10, 0, 10),
    "1,000 yen": (0.5, 1, 0.5),
    "5 each, 20 total": (12.5, 15, 12.5),
    "3, 8 or 20": (14, 12, 14),
    "a couple of dollars": (2, 0, -1),
    "a few bucks": (3, 0, -1),
    "several": (4, 0, -1),
    "a few, maybe 7": (7, 0, 7),
    "no idea": (-1, 0, -1),
    "5...": (5, 0, 5),
    None: (0, 0, 0),
}


def answers(spark, texts):
    return create_small_table(spark, zip(texts), "answer string")


def collect_by_answer(df, *columns):
    return {
        answer: tuple(values)
        for answer, *values in df.select("answer", *columns).collect()
    }


def test_parse_count_with_bound_flags(spark):
    parsed_df = parsing.add_bound_flags(
        parsing.parse_count(answers(spark, COUNT_CASES), "answer"), "answer"
    )
    assert (
        collect_by_answer(
            parsed_df, "answer_avg", "answer_range", "min_ingredient", "max_ingredient"
        )
        == COUNT_CASES
    )


def test_parse_price(spark):
    strict_df = parsing.parse_price(
        answers(spark, PRICE_CASES).withColumn("plain", F.col("answer")),
        "plain",
        vague=False,
    )
    assert (
        collect_by_answer(
            parsing.parse_price(strict_df, "answer"),
            "answer_avg",
            "answer_range",
            "plain_avg",
        )
        == PRICE_CASES
    )


def test_parse_number(spark):
    valid_cases = {"3": 3, "3.": 3, ".5": 0.5, "007": 7, " -1e2\n": -100}
    invalid_inputs = [
        "3f",
        "3d",
        "0x1p3",
        "$5",
        "1,000",
        "4/5",
        "３",
        "Infinity",
        "NaN",
        "1e999",
        ".",
        "",
        "\xa03",
        None,
    ]
    expected = {
        text: (number,)
        for text, number in (valid_cases | dict.fromkeys(invalid_inputs)).items()
    }
    assert (
        collect_by_answer(answers(spark, expected), parse_number(F.col("answer")))
        == expected
    )


def test_tokenize_handles_unicode(spark):
    text = "Café_2 a 7-Up 寿司 it's ½ ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}x up"
    tokens = answers(spark, [text]).select(tokenize(F.col("answer"), {"a"})).first()[0]
    assert tokens == [
        "café_2",
        "7",
        "up",
        "寿司",
        "it",
        "s",
        "½",
        "οδος",
        "e",
        "x",
        "up",
    ]


def test_long_answers_are_not_truncated(spark):
    long_answer_df = answers(spark, ["2 gluten, " * 100_000 + "ninety-999 Tea"])
    parsed_df = parsing.add_keyword_flags(
        parsing.parse_count(long_answer_df, "answer"),
        "answer",
        ["tea", "cola"],
        lowercase=True,
    )
    assert tuple(parsed_df.select("answer_avg", "answer_flags").first()) == (
        504.5,
        [1, 0],
    )


SMALL_ALPHABET = "ab .(]\\é🍕\n"


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(SMALL_ALPHABET, max_size=6), max_size=12),
    st.lists(st.text(SMALL_ALPHABET, max_size=30), min_size=10, max_size=30),
)
@example(
    ["tea", "steak", "steak sauce", "tea", "ea", "", "a"],
    ["steak", "steak sauce", "Tea", ""],
)
@example([], ["anything"])
def test_keywords_match_as_literal_substrings(spark, keywords, texts):
    texts = [*texts, "".join(keywords), *keywords]
    flagged_df = parsing.add_keyword_flags(answers(spark, texts), "answer", keywords)
    expected_flags = {
        text: [int(keyword in text) for keyword in keywords] for text in texts
    }
    actual = collect_by_answer(
        flagged_df, "answer_flags", has_keyword(F.col("answer"), keywords)
    )
    assert actual == {
        text: (flags, any(flags)) for text, flags in expected_flags.items()
    }


@pytest.mark.parametrize("parse", [parsing.parse_count, parsing.parse_price])
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text("0123456789-.,eE twofurMa"), min_size=50, max_size=100)
)
def test_arbitrary_text_parses_to_finite_number(spark, parse, texts):
    parsed = collect_by_answer(
        parse(answers(spark, texts), "answer"), "answer_avg", "answer_range"
    )
    assert all(
        math.isfinite(avg) and avg >= -1 and value_range >= 0
        for avg, value_range in parsed.values()
    )
