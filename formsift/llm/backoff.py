"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training. Its arcs are the words observed after it, weighted by their log10
probabilities. For any other word, a failure arc drops the oldest word from the history and applies the
backoff weight. With c as the training count, h' as the shortened history and m(h) as the prior strength::

    P(w | h) = (c(h w) + m(h) * P(w | h')) / (c(h) + m(h))
    P(w)     = (c(w) + 1) / (tokens + distinct tokens + 1)

This is Dirichlet smoothing. Probabilities sum to 1 for any history, treating all unknown words as a single token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from formsift.functions.scrambling import GOLDEN_GAMMA, mix
from formsift.llm.arrays import sizes_to_offsets

# End-of-document token. It also serves as the history for the first word of the next document.
END_TOKEN = np.uint64(1)

_ROOT = 0
_LANE_TOKENS = 128


class Smoothing(NamedTuple):
    """Smoothing parameters. Prior strength is ``strength * c(h) ** growth``, as vocabulary size follows Heaps' law."""

    strength: float = 8.0
    growth: float = 0.75


class Ngrams(NamedTuple):
    """Distinct n-grams of one length in a token stream, with the end position and n-gram ID of each occurrence."""

    hashes: np.ndarray
    places: np.ndarray
    numbers: np.ndarray


def ngram_hashes(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``, yield the hash of the n-gram ending at each token and a validity mask."""
    hashes = mix(tokens)
    is_valid = np.ones(len(tokens), bool)
    yield hashes, is_valid
    for length in range(2, order + 1):
        hashes = mix(np.roll(hashes, 1) * GOLDEN_GAMMA + tokens)
        is_valid = np.append(
            False, is_valid[:-1] & ((tokens[:-1] != END_TOKEN) | (length == 2))
        )
        yield hashes, is_valid


def distinct_ngrams(hashes: np.ndarray, mask: np.ndarray) -> Ngrams:
    """Assign IDs to the distinct n-grams selected by ``mask``, in order of first appearance."""
    positions = np.flatnonzero(mask)
    ngram_ids, unique_hashes = pd.factorize(hashes[positions])
    return Ngrams(unique_hashes, positions, ngram_ids)


@dataclass(frozen=True)
class BackoffAutomaton:
    """The subset of a model reachable from one token stream. Arcs are keyed by state * 2**32 + word ID."""

    order: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        tokens: np.ndarray,
        ngrams: Sequence[Ngrams],
        counts: Sequence[np.ndarray],
        unigram_mass: int,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the automaton from the stream's n-grams of each length and their counts in the full training corpus."""
        word_ids, order = ngrams[0].numbers, len(ngrams)
        state_offsets = sizes_to_offsets(
            np.array([1, *(len(level.hashes) for level in ngrams)])
        )
        # Each n-gram order builds on the previous one. Unigrams build on the root (empty history), whose failure arc
        # is a self-loop that consumes an unknown word.
        token_states = np.full(len(tokens), _ROOT)
        history_counts = None
        probs = None
        arcs = []
        failure_arcs = [([_ROOT], [-np.log10(unigram_mass)])]
        for length, (level, count) in enumerate(zip(ngrams, counts), 1):
            ends = np.empty(len(count), np.int64)
            ends[level.numbers] = level.places
            history_states = token_states[ends - 1]
            backoff_states = token_states[ends]
            if length == 1:
                probs = (count + 1) / unigram_mass
            else:
                prev_offset = state_offsets[length - 1]
                prior = priors[history_states - prev_offset]
                total = history_counts[history_states - prev_offset]
                probs = (count + prior * probs[backoff_states - prev_offset]) / (
                    total + prior
                )

            targets = backoff_states
            if length < order:
                targets = state_offsets[length] + np.arange(len(count))
                history_counts = count
                priors = smoothing.strength * np.maximum(count, 1) ** smoothing.growth
                failure_arcs.append(
                    (backoff_states, np.log10(priors / (count + priors)))
                )
                token_states[level.places] = targets[level.numbers]
            if length > 1:
                targets = np.where(
                    tokens[ends] == END_TOKEN,
                    state_offsets[1] + word_ids[ends],
                    targets,
                )
            seen = np.flatnonzero(count)
            arcs.append(
                (
                    history_states[seen] << 32 | word_ids[ends[seen]],
                    targets[seen],
                    np.log10(probs[seen]),
                )
            )
        keys, targets, weights = map(np.concatenate, zip(*arcs))
        return cls(
            order,
            pd.Index(mix(keys.view(np.uint64))),
            targets,
            weights,
            *map(np.concatenate, zip(*failure_arcs))
        )

    def _read(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place by consuming its word, and return the log10 probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_ids = self.arcs.get_indexer(
                mix((states[pending] << 32 | word_ids[pending]).view(np.uint64))
            )
            matched = pending[arc_ids >= 0]
            unmatched = pending[arc_ids < 0]
            arc_ids = arc_ids[arc_ids >= 0]
            log_probs[matched] += self.arc_weights[arc_ids]
            states[matched] = self.arc_targets[arc_ids]
            prev_states = states[unmatched]
            log_probs[unmatched] += self.failure_weights[prev_states]
            states[unmatched] = self.failure_targets[prev_states]
            pending = unmatched[prev_states != _ROOT]
        return log_probs

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word after the first ``order - 1``, which only provide context.

        The stream is split into overlapping lanes that are scored left to right in lockstep. A state depends on at most
        the last ``order - 1`` words, so overlapping by that many gives the same states as a single sequential pass.
        """
        overlap = self.order - 1
        n_scored = len(word_ids) - self.order + 1
        lanes = sliding_window_view(
            np.pad(word_ids, (0, -n_scored % _LANE_TOKENS)), overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT)
        log_probs = np.column_stack(
            [self._read(states, column) for column in np.ascontiguousarray(lanes.T)]
        )
        return log_probs[:, overlap:].ravel()[:n_scored]
