"""Vectorized byte-level BPE: pre-tokenization, byte-pair merging and decoding over whole batches."""

import functools
import heapq
import json
import re
import sys
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from formsift.llm.arrays import (
    to_binary_array,
    byte_view,
    sizes_to_offsets,
    run_offsets,
    is_run_start,
)

# Contraction suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Short words are merged in bulk, one rank at a time, which scans each word once per rank. Longer words use a heap.
LONG_WORD_BYTES = 256

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# There is always a word boundary between these two bytes, regardless of context.
_WORD_BOUNDARY = re.compile(rb"[!-~][ \n]")


@functools.cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of ``tokenizers``, which may differ from Python's."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane in range(0, len(classes), 1 << 16):
        characters = (
            "".join(map(chr, range(plane, plane + (1 << 16))))
            .encode(errors="replace")
            .decode()
        )
        for char_class, pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            for _, (start, end) in Split(Regex(pattern), "removed").pre_tokenize_str(
                characters
            ):
                classes[plane + start : plane + end] = char_class
    return classes


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    extra_codes = count(256)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != 0x20 else next(extra_codes)
        ): byte
        for byte in range(256)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@dataclass(frozen=True, repr=False)
class BytePairRules:
    """BPE rules. For each merge by rank, ``pairs`` holds left id * 2**32 + right id and ``merged`` the resulting id."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_ids: dict[bytes, int]
    classes: np.ndarray

    def _special_spans(self, text: str, offsets: list[int]) -> list[tuple[int, int]]:
        tokens = sorted(
            (token.decode() for token in self.special_ids), key=len, reverse=True
        )
        pattern = re.compile("|".join(map(re.escape, tokens)) or "(?!)")
        return [
            match.span()
            for start, end in pairwise(offsets)
            for match in pattern.finditer(text, start, end)
        ]

    def cut_parts(self, texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable parts of about ``size`` bytes, and each text's offset into those parts."""
        data, offsets = byte_view(texts)
        split_points = offsets.tolist()
        if not any(map(_WORD_BOUNDARY.search, self.special_ids)):
            matches = (
                _WORD_BOUNDARY.search(data, start, start + size)
                for start in range(size, len(data), size)
            )
            split_points += [match.start() + 1 for match in matches if match]
        split_points = np.unique(split_points)
        return to_binary_array(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def cut_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        r"""Pre-tokenize the texts, returning the words and each text's offset into them.

        Merges never cross a word boundary. Each special token is one word. Between special tokens, words match
        ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
        """
        data, offsets = byte_view(texts)
        text = data.tobytes().decode()
        code_points = np.frombuffer((text + "\0\0\0").encode("utf-32-le"), "<u4")
        byte_positions = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_offsets = np.searchsorted(byte_positions, offsets).tolist()
        special_spans = self._special_spans(text, text_offsets)
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[
            text_offsets + [bound for span in special_spans for bound in span]
        ] = True

        classes = self.classes.take(code_points)
        is_word_start = is_run_start(classes) | is_hard_boundary
        # Split the last whitespace character before a word from its run. A plain space becomes that word's prefix.
        before_word = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:]
        )
        is_word_start[:-1] |= before_word
        is_word_start[1:] &= ~(before_word & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + step] == ord(letter))
                    & ~is_hard_boundary[matches + step]
                ]
            is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        split_points = byte_positions[
            np.flatnonzero(is_word_start[: len(byte_positions)])
        ]
        return to_binary_array(data, split_points), np.searchsorted(
            split_points, offsets
        )

    @functools.cached_property
    def _ranks(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), count()))

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Return the token id starting at each byte, or -1, using a linked list of tokens and a heap of pairs."""
        ids = self.byte_ids[word]
        get_rank = self._ranks.get
        ranks = self.pairs.get_indexer(ids[:-1] << 32 | ids[1:])
        heap = np.sort((ranks << 32 | np.arange(len(ranks)))[ranks >= 0]).tolist()
        # The trailing -1 is a sentinel for both ends of the linked list and never merges.
        ids = [*ids.tolist(), -1]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            right = next_pos[left]
            if get_rank(ids[left] << 32 | ids[right]) == rank:
                ids[left], ids[right] = self.merged.item(rank), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for first, second in ((prev_pos[left], left), (left, next_pos[left])):
                    if (rank := get_rank(ids[first] << 32 | ids[second])) is not None:
                        heapq.heappush(heap, rank << 32 | first)
        return ids[:-1]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word's bytes as token ids by merging the lowest-ranked adjacent pair until no merge applies.

        A special token maps directly to its own id.
        """
        data, offsets = byte_view(words)
        special_idx = (
            pc.index_in(words, pa.array(list(self.special_ids), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        result = np.full(len(data), -1, np.int32)
        result[offsets[:-1][special_idx >= 0]] = np.array(
            list(self.special_ids.values())
        )[special_idx[special_idx >= 0]]
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
        is_long = (np.diff(offsets) > LONG_WORD_BYTES) & (special_idx < 0)
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            result[start:end] = self._merge_long(data[start:end])
        positions = np.flatnonzero(((special_idx < 0) & ~is_long)[word_idx])
        ids = self.byte_ids[data[positions]]
        word_idx = word_idx[positions]
        while len(ids):
            bounds = run_offsets(word_idx)
            ranks = np.append(self.pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            ranks[bounds[1:] - 1] = -1
            # View as unsigned so that the -1 of an unranked pair becomes the maximum value.
            min_ranks = (
                np.minimum.reduceat(ranks.view(np.uint64), bounds[:-1])
                .view(np.int64)
                .repeat(np.diff(bounds))
            )
            is_active = min_ranks >= 0
            result[positions[~is_active]] = ids[~is_active]
            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Where pairs overlap, as in "aaa", merge every other one, starting from the left.
            run_starts = np.maximum.accumulate(
                merge_idx * (np.diff(merge_idx, prepend=-2) > 1)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
            ids[merge_idx], is_active[merge_idx + 1] = (
                self.merged[ranks[merge_idx]],
                False,
            )
            remaining = np.flatnonzero(is_active)
            ids = ids[remaining]
            positions = positions[remaining]
            word_idx = word_idx[remaining]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(result >= 0)[offsets], result[result >= 0]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.token_bytes) - 1
        data, offsets = byte_view(
            self.token_bytes.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        text_bytes = to_binary_array(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )


def read_rules(path: str) -> BytePairRules:
    """Load BPE rules from a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    vocab = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    bytes_by_id = {token_id: token for token, token_id in special_ids.items()}
    bytes_by_id |= {
        vocab[token]: bytes(map(alphabet.get, token))
        for token in vocab
        if vocab[token] not in bytes_by_id
    }
    return BytePairRules(
        pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        ),
        np.array([vocab[character] for character in alphabet]),
        pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        ),
        np.array([vocab[left + right] for left, right in merges], np.int64),
        special_ids,
        _character_classes(),
    )
