"""Small synthetic corpora for tests."""

import random
import re
import string

from formsift.sources.tables import create_small_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "size",
    "score",
    "kept",
    "component",
    "shard",
    "lot",
    "epoch",
    "ids",
    "_salt",
)

EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    " two  words\n",
    "Éa éa ÉA straße İ",
    "no\u00a0break\u2003space\x1c\x85",
    "zero\0byte 😀 漢字",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def get_shingles(text, width):
    words = split_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def jaccard(left, right):
    return len(left & right) / len(left | right)


def generate_prose(seed, n_words):
    """Generate text from random words of one to four syllables. Shorter words repeat most often."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré bo vi an st ün".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def assign_random_ids(texts, seed=0):
    """Return (id, text) rows with unique random ids, including negative and very large values."""
    ids = random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts))
    return [
        (doc_id if doc_id % 7 else doc_id + (1 << 60), text)
        for doc_id, text in zip(ids, texts)
    ]


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from (id, text[, source]) rows, with extra columns that conflict with internal names."""
    df = create_small_table(
        spark, [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(n_partitions)
    return with_conflicting_columns(df)


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
