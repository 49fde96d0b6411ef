import hashlib
import os
import random
from itertools import pairwise
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formsift.llm import bpe
from formsift.llm.bpe import CorpusTokenizer
from formsift.llm.byte_pairs import read_rules
from formsift.llm.lexicon import Lexicon
from formsift.llm.queries import token_digests
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows, read_input_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sort_rows, generate_prose

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

EDGE_CASE_CHARS = [
    *" \n\t'stredvlmS1½.!é\0\x1c\x85\u00a0\u3000\u0301\U000323b0\U00010d50😀"
]
EDGE_CASE_CHARS += ["aaa", "'re", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def rules():
    return read_rules(TOKENIZER_FILE)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenization_and_merges_match_reference(library, rules, texts):
    chunks, chunk_offsets = rules.cut_parts(pa.array(texts), 5)
    words, offsets = rules.cut_words(chunks)
    ids = rules.merge(words)
    actual = [
        ids[start:end].flatten().to_pylist()
        for start, end in pairwise(offsets[chunk_offsets].tolist())
    ]
    assert actual == [encode_with_reference(library, text) for text in texts]


@pytest.mark.parametrize(
    "letters, size",
    [(ascii_lowercase, 10**6), ("ab", 5_000), ("漢字é", 300), ("=-", 257)],
)
def test_long_word_encoding_matches_reference(library, rules, letters, size):
    words = ["short", "".join(random.Random(size).choices(letters, k=size)), "er"]
    assert rules.merge(pa.array(words, pa.binary())).to_pylist() == [
        encode_with_reference(library, word) for word in words
    ]


def test_special_token_does_not_span_texts(rules):
    words, offsets = rules.cut_words(pa.array(["<|endof", "text|>"]))
    assert (words.to_pylist(), offsets.tolist()) == (
        [b"<|", b"endof", b"text", b"|>"],
        [0, 2, 4],
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab\0", max_size=5).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3).map(tuple),
    )
)
def test_lexicon_lookup_returns_only_exact_matches(entries):
    lookup_words = [
        *entries,
        *(word + b"a" for word in entries),
        *(word[:-1] for word in entries),
        b"\xff",
    ]
    actual = Lexicon.compile(entries).look_up(pa.array(lookup_words)).to_pylist()
    assert actual == [
        list(entries[word]) if word in entries else None for word in lookup_words
    ]


def test_lexicon_shares_suffixes_and_is_memory_mapped(tmp_path):
    lexicon = Lexicon.compile(
        {b"walk": (1,), b"walking": (1, 9), b"talk": (2,), b"talking": (2, 9)}
    )
    assert lexicon.n_states == len("walking") + 2
    (tmp_path / "lexicon").write_bytes(lexicon.to_bytes())
    mapped = Lexicon.memory_map(str(tmp_path / "lexicon"))
    assert not mapped.arcs.flags.owndata and not mapped.arcs.flags.writeable
    assert mapped.look_up(pa.array([b"talking", b"talki", b"walk"])).to_pylist() == [
        [2, 9],
        None,
        [1],
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_rules(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encode_decode_round_trip(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "BATCH_BYTES", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's<|endoftext|> we'll  go \n",
        "a" * 100_001,
        generate_prose(1, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "twice"), (0, "twice")]
    tokenizer = CorpusTokenizer.prepare(
        documents(spark, rows), TOKENIZER_FILE, lexicon_words=500
    )
    encoded = tokenizer.encode(documents(spark, rows))
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, encode_with_reference(library, text)) for doc_id, text in rows
    )
    assert collect_sorted_rows(tokenizer.decode(encoded)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert collect_sorted_rows(
        tokenizer.encode(documents(spark, [(1, None)]), with_decoded=True)
    ) == [(1, [], "")]

    malformed_ids = encode_with_reference(library, "漢😀")[:-1] + [99_999, 50_256]
    df = create_small_table(
        spark,
        [(1, malformed_ids), (2, None), (3, [None, -1, 64])],
        "doc_id bigint, ids array<int>",
    )
    expected = [
        (1, library.decode(malformed_ids, skip_special_tokens=False)),
        (2, ""),
        (3, "a"),
    ]
    assert collect_sorted_rows(tokenizer.decode(df)) == expected


def test_token_digests_match_reference(spark, small_data, library):
    def compute_digests(text):
        ids = encode_with_reference(library, text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text or "")
        )

    expected = sorted(
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_input_rows(small_data, "documents")
    )
    assert collect_sorted_rows(token_digests(spark, small_data)) == expected
