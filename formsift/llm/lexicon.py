"""A minimal acyclic transducer that maps words to token ids (Mihov and Maurel, 2001), stored in one flat file.

Each arc consumes one byte or the end-of-word marker, and emits the ids shared by all words that pass through it.
States with identical arcs are merged, so words share both prefixes and suffixes.
"""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formsift.llm.arrays import byte_view, sizes_to_offsets, expand_ranges

# Label 0 marks the end of a word, and label b + 1 represents byte b.
_LABELS = 257


class Lexicon(NamedTuple):
    """Sorted arcs encoded as state * 257 + label, with their target states, outputs and output offsets.

    State 0 is the accepting state, and the last state is the start state.
    """

    arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, tuple[int, ...]]) -> "Lexicon":
        """Build a transducer that accepts exactly the given words."""
        states = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple]], n_consumed: int, n_emitted: int
        ) -> int:
            arcs = []
            for next_byte, group in groupby(
                entries, lambda entry: entry[0][n_consumed : n_consumed + 1]
            ):
                group = list(group)
                shared_prefix = (
                    commonprefix([ids for _, ids in group])
                    if len(group) > 1
                    else group[0][1]
                )
                label, target = (
                    (
                        next_byte[0] + 1,
                        build_state(group, n_consumed + 1, len(shared_prefix)),
                    )
                    if next_byte
                    else (0, 0)
                )
                arcs.append((label, target, shared_prefix[n_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(sorted(ids_by_word.items()), 0, 0)
        outputs = [output for arcs in states for _, _, output in arcs]
        return cls(
            np.array(
                [
                    state * _LABELS + label
                    for arcs, state in states.items()
                    for label, _, _ in arcs
                ],
                np.int64,
            ),
            np.array([target for arcs in states for _, target, _ in arcs], np.int64),
            sizes_to_offsets(np.array([len(output) for output in outputs], np.int64)),
            np.array([token for output in outputs for token in output], np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize the lexicon as the number of arcs followed by the four arrays."""
        return np.concatenate([[len(self.arcs)], *self]).astype("<i8").tobytes()

    @classmethod
    def memory_map(cls, path: str) -> "Lexicon":
        """Memory-map a lexicon file so that all workers on a host share one copy in memory."""
        values = np.asarray(np.memmap(path, "<i8", "r"))
        n_arcs = int(values[0])
        return cls(*np.split(values[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    @property
    def n_states(self) -> int:
        """The number of states, including the accepting state."""
        return int(self.arcs[-1]) // _LABELS + 1 if len(self.arcs) else 1

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or null if it is not in the lexicon. Traversal is vectorized across words."""
        data, offsets = byte_view(words)
        labels = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
        active_words = np.arange(len(words) if len(self.arcs) else 0)
        positions = offsets[active_words] + active_words
        states = np.full(len(active_words), self.n_states - 1)
        traversed_arcs = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)
        while len(active_words):
            arc_keys = states * _LABELS + labels[positions]
            traversed_arcs[positions] = arc_indices = np.searchsorted(
                self.arcs[:-1], arc_keys
            )
            has_arc = self.arcs[arc_indices] == arc_keys
            states = self.targets[arc_indices]
            is_known[active_words[has_arc & (states == 0)]] = True
            is_active = has_arc & (states > 0)
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]

        n_arcs = np.diff(offsets) + 1
        traversed_arcs = traversed_arcs[np.repeat(is_known, n_arcs)]
        starts = self.output_offsets[traversed_arcs]
        ends = self.output_offsets[traversed_arcs + 1]
        id_offsets = sizes_to_offsets(ends - starts)[
            sizes_to_offsets(n_arcs * is_known)
        ]
        ids = self.outputs[expand_ranges(starts, ends)].astype(np.int32)
        return pa.ListArray.from_arrays(id_offsets, ids, mask=pa.array(~is_known))
