"""Compact document fingerprints using one-permutation MinHash, built from native column expressions with no shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). Each empty bin probes the others in its own fixed random order and copies the first non-empty one
(optimal densification; Shrivastava, 2017). Only the lowest bits of each bin are stored (Li and König, 2010).
"""

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal
from formsift.llm.corpus import WORD, KeyedDocuments, null_to_empty
from formsift.llm.expressions import let
from formsift.llm.joins import materialize
from formsift.llm.neighbours import with_next

# Nearly all empty bins are filled within this many probes, so try these before scanning the full probe order.
_INITIAL_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares ``bins * bits``-bit fingerprints over shingles of ``shingle_words`` lowercased words."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, with at most 32 bits each and at least 64 in all"
            )
        if self.shingle_words < 1:
            raise ValueError("shingles need at least one word")

    def probe_orders(self) -> list[list[int]]:
        """Return each bin's probe order, a deterministic permutation of all bin indices."""

        def probe_sort_key(empty_bin: int, probed_bin: int) -> bytes:
            return hashlib.blake2b(
                f"{self.seed} {empty_bin} {probed_bin}".encode(), digest_size=8
            ).digest()

        return [
            sorted(
                range(self.bins),
                key=lambda probed_bin: probe_sort_key(empty_bin, probed_bin),
            )
            for empty_bin in range(self.bins)
        ]

    def shingle_hashes(self, text: Column | str) -> Column:
        """Return the hash of each shingle. A text that is empty or shorter than a shingle counts as one shingle."""

        def hash_shingles(words: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                return F.xxhash64(
                    F.lit(self.seed),
                    *(
                        F.get(words, start + offset)
                        for offset in range(self.shingle_words)
                    ),
                )

            return F.transform(
                F.sequence(
                    F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
                ),
                hash_shingle,
            )

        return let(
            F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(WORD), 0),
            hash_shingles,
        )

    def _bin(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin."""

        def first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: ~self._bin(value).eqNullSafe(
                    self._bin(F.get(sorted_hashes, i - 1))
                ),
            )

        def to_bin_map(minima: Column) -> Column:
            return F.map_from_arrays(
                F.transform(minima, lambda value: self._bin(value)), minima
            )

        def to_bin_array(bin_map: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), F.lit(self.bins - 1)),
                lambda i: F.try_element_at(bin_map, i),
            )

        return reduce(
            let, (first_per_bin, to_bin_map, to_bin_array), F.sort_array(hashes)
        )

    def _densified(self, minima: Column) -> Column:
        def fill_bin(bin_min: Column, probe_order: Column) -> Column:
            initial_probes = (
                minima[probe_order[attempt]]
                for attempt in range(min(_INITIAL_PROBES, self.bins))
            )
            return F.coalesce(
                bin_min,
                *initial_probes,
                minima[F.filter(probe_order, lambda i: minima[i].isNotNull())[0]],
            )

        return F.zip_with(
            minima, nested_literal(self.probe_orders(), "array<array<int>>"), fill_bin
        )

    def _packed(self, values: Column) -> Column:
        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        bins_per_word = 64 // self.bits
        zero = F.lit(0).cast("bigint")
        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word))
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_word), zero, append_bits
            ),
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a full text as an array of 64-bit integers. It depends only on the text's words.

        Null, empty and blank texts share one fingerprint, which behaves like that of any unrelated text.
        """
        return reduce(
            let,
            (self._densified, self._packed),
            self._minima(self.shingle_hashes(text)),
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints.

        Bins of unrelated texts collide with probability ``1 / 2**bits``, and the estimate corrects for this bias.
        Returns null if either fingerprint is null.
        """
        low_bit_mask = F.lit(
            sum(1 << bit for bit in range(0, 64, self.bits)) if self.bits > 1 else -1
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda total, count: total + count,
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def compare_revisions(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Compare each ``text`` with its ``edited_text`` and, as a baseline, with the text that has the next smaller id.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` for every row. Fingerprints are shuffled instead of texts. The smallest id wraps around to the largest,
    and a single document is compared with itself. Null texts are treated as empty. Duplicate rows are adjacent, and
    null ids sort as the largest. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    fingerprints_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.length(null_to_empty("text")).cast("bigint").alias("n_chars"),
        F.sha2(null_to_empty("edited_text"), 256).alias("edited_sha256"),
        fingerprinter.fingerprint("text").alias("own"),
        fingerprinter.fingerprint("edited_text").alias("edited"),
    )
    return with_next(
        KeyedDocuments.of(materialize(fingerprints_df).table).ids(
            fingerprints_df.columns[1:]
        ),
        ["own"],
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex("own").alias("fingerprint"),
        as_hex("edited").alias("edited_fingerprint"),
        fingerprinter.likeness("own", "edited").alias("near_edited"),
        fingerprinter.likeness("own", "next_own").alias("near_next"),
    )
