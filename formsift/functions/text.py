"""Text expressions for blank handling, substring flags, ordinal encoding and tokenization."""

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsift.functions.literals import name_to_index

SPACE = r"\p{IsWhite_Space}"
FALLBACK_TEXT = "fallback_text"

_TOKEN = r"[\p{L}\p{N}_]+"


def lowercase(text: Column) -> Column:
    """Convert text to Unicode lowercase, without trimming or normalization."""
    return F.lower(text)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only Unicode whitespace. Null input returns null."""
    return text.rlike(rf"\A{SPACE}*+\z")


def fill_blank(text: Column, fill_value: str = FALLBACK_TEXT) -> Column:
    """Replace null or blank text with ``fill_value``."""
    return F.when(~is_blank(text), text).otherwise(fill_value)


def contains_flag(text: Column, key: str) -> Column:
    """Return 1 if the text contains ``key`` as a literal substring, otherwise 0. Null input returns 0."""
    return contains_any(text, [key])


def contains_any(text: Column, keys: Sequence[str]) -> Column:
    """Return 1 if the text contains any of a small set of literal substrings, otherwise 0. Null input returns 0."""
    has_match = (
        reduce(operator.or_, (text.contains(key) for key in keys))
        if keys
        else F.lit(False)
    )
    return F.when(has_match, 1).otherwise(0)


def ordinal_level(text: Column, levels: Sequence[str], default: int = 0) -> Column:
    """Return the zero-based index of the level that exactly matches the text, or ``default`` if none does."""
    return F.coalesce(name_to_index(levels, text), F.lit(default))


def is_one_of(text: Column, words: Collection[str]) -> Column:
    """Return whether the text equals one of ``words``, using a hash lookup."""
    return text.isin(sorted(words)) if words else F.lit(False)


def tokenize(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Split text into lowercase tokens of Unicode letters, numbers and underscores, keeping order and duplicates."""
    tokens = F.regexp_extract_all(lowercase(text), F.lit(_TOKEN), 0)
    return (
        F.filter(tokens, lambda token: ~is_one_of(token, stop_words))
        if stop_words
        else tokens
    )
