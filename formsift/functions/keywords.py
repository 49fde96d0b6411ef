"""Match multiple keywords in a single scan of the text."""

import os.path
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsift.functions.literals import look_up

# Number of characters the prefilter checks at each position before a full keyword match is attempted.
_PREFILTER_LENGTH = 6


def _escape(literal: str) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else rf"\x{{{ord(char):x}}}"
        for char in literal
    )


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a trie regex that matches the longest of ``words``, which must be sorted and distinct."""
    prefix = os.path.commonprefix(words)
    suffixes = [word[len(prefix) :] for word in words]
    branches = [
        _build_trie_pattern(list(group))
        for _, group in groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
    ]
    if not branches:
        return _escape(prefix)
    if "" in suffixes:
        branches.append("")
    return f"{_escape(prefix)}(?:{'|'.join(branches)})"


def _build_prefilter_pattern(words: Collection[str]) -> str:
    """Build a cheap character-class regex that matches wherever one of the words could start."""
    prefixes = sorted(
        {word[:_PREFILTER_LENGTH] for word in words}, key=len, reverse=True
    )
    return "|".join(
        "".join(
            f"[{_escape(''.join(sorted(set(chars))))}]"
            for chars in zip(*same_length_prefixes)
        )
        for _, same_length_prefixes in groupby(prefixes, key=len)
    )


def _build_lookahead_pattern(keywords: Collection[str]) -> str:
    return f"(?={_build_prefilter_pattern(keywords)})(?=({_build_trie_pattern(sorted(set(keywords)))}))"


def has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text contains any of the keywords as a literal substring."""
    return text.rlike(_build_lookahead_pattern(keywords)) if keywords else F.lit(False)


def find_keyword_indices(
    text: Column, keywords: Sequence[str], first_index: int = 0
) -> Column:
    """Return the sorted indices of keywords that are literal substrings of the text, or an empty array for null.

    A single lookahead regex finds the longest keyword starting at each character. Any other keyword
    starting there is a prefix of that match, so a lookup recovers all matches, including overlapping ones.
    Indices start at ``first_index``.
    """
    empty_array = F.array().cast("array<int>")
    if not keywords:
        return empty_array
    keyword_indices = defaultdict(list)
    for index, keyword in enumerate(keywords, first_index):
        keyword_indices[keyword].append(index)
    prefix_indices = {
        keyword: [
            index
            for end in range(len(keyword) + 1)
            for index in keyword_indices.get(keyword[:end], ())
        ]
        for keyword in keyword_indices
    }
    longest_matches = F.regexp_extract_all(
        text, F.lit(_build_lookahead_pattern(keyword_indices)), 1
    )
    indices = F.flatten(
        F.transform(
            longest_matches,
            lambda keyword: look_up(prefix_indices, "array<int>", keyword),
        )
    )
    return F.coalesce(F.sort_array(F.array_distinct(indices)), empty_array)
