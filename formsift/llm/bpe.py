"""Encode and decode a corpus with a byte-level BPE tokenizer.

The most frequent words in the corpus are compiled with their token ids into a ``Lexicon``, which each executor
fetches once and memory-maps. All other words fall back to the tokenizer's merge rules. The lexicon is only a cache:
it affects encoding speed, never the result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import BATCH_BYTES, slice_by_size, split_batches
from formsift.llm.byte_pairs import BytePairRules, read_rules
from formsift.llm.corpus import select_id_and_text
from formsift.llm.joins import materialize
from formsift.llm.lexicon import Lexicon
from formsift.sources.outputs import scratch_path, write_file

# These limits bound the lexicon size regardless of the corpus size.
LEXICON_WORDS = 100_000
LEXICON_WORD_BYTES = 48

# Word counts are pre-aggregated over this many bytes of text before the shuffle.
_WORD_COUNT_BATCH_BYTES = 2 << 20

# Counts fit in 63 bits, so their log-scale histogram has at most about a thousand buckets.
_LEVELS_PER_DOUBLING = 16


def _split_by_bytes(parts: pa.Array) -> Iterator[pa.Array]:
    return (
        parts[span]
        for span in slice_by_size(pc.binary_length(parts).to_numpy(), BATCH_BYTES)
    )


def _count_words(
    rules: BytePairRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _WORD_COUNT_BATCH_BYTES):
        parts, _ = rules.cut_parts(batch["text"], BATCH_BYTES)
        words = pa.chunked_array(
            [rules.cut_words(chunk)[0] for chunk in _split_by_bytes(parts)], pa.binary()
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _frequent_words(docs: DataFrame, rules: BytePairRules, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words. A histogram of counts sets the cutoff, avoiding a sort."""
    counts = docs.select("text").mapInArrow(
        partial(_count_words, rules), "word binary, count bigint"
    )
    totals = (
        counts.filter(F.length("word") <= LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    totals = materialize(totals.filter("count > 1")).table
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2("count"))
    buckets = sorted(totals.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, n_words in zip(buckets, accumulate(row[1] for row in buckets))
        if n_words <= limit
    ]
    return totals.filter(bucket >= min(top_buckets, default=None))


def _compile_lexicon(
    rules: BytePairRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = {}
    for words in (batch["word"] for batch in batches):
        entries.update(
            zip(words.to_pylist(), map(tuple, rules.merge(words).to_pylist()))
        )
    yield pa.record_batch({"lexicon": [Lexicon.compile(entries).to_bytes()]})


def _token_ids(rules: BytePairRules, lexicon: Lexicon, texts: pa.Array) -> pa.ListArray:
    words, word_offsets = rules.cut_words(texts)
    words = words.dictionary_encode()
    cached = lexicon.look_up(words.dictionary)
    misses = np.flatnonzero(cached.is_null())
    rows = np.arange(len(cached))
    rows[misses] = len(cached) + np.arange(len(misses))
    ids = pa.concat_arrays([cached, rules.merge(words.dictionary.take(misses))]).take(
        rows[words.indices.to_numpy()]
    )
    return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)


def _encode(
    rules: BytePairRules,
    lexicon_file: str,
    with_decoded: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon.memory_map(SparkFiles.get(lexicon_file))
    for batch in split_batches(batches):
        parts, part_offsets = rules.cut_parts(batch["text"], BATCH_BYTES)
        part_ids = [
            _token_ids(rules, lexicon, chunk) for chunk in _split_by_bytes(parts)
        ]
        part_ids = pa.chunked_array(part_ids, pa.list_(pa.int32())).combine_chunks()
        ids = pa.ListArray.from_arrays(
            part_ids.offsets.take(part_offsets), part_ids.values
        )
        encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        yield (
            encoded.append_column("decoded", rules.decode(encoded["ids"]))
            if with_decoded
            else encoded
        )


def _decode(
    rules: BytePairRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in slice_by_size(batch["ids"].value_lengths().fill_null(0).to_numpy()):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][span],
                    "text": rules.decode(batch["ids"][span]),
                }
            )


@dataclass(frozen=True)
class CorpusTokenizer:
    """A tokenizer's rules and the name of the lexicon file distributed to the executors."""

    rules: BytePairRules
    lexicon_file: str

    @classmethod
    def prepare(
        cls, docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS
    ) -> "CorpusTokenizer":
        """Load a ``tokenizers`` JSON file and compile a lexicon of the most frequent words in ``docs``."""
        spark = docs.sparkSession
        rules = read_rules(tokenizer_file)
        words = _frequent_words(
            select_id_and_text(docs), rules, lexicon_words
        ).coalesce(1)
        compiled = words.mapInArrow(
            partial(_compile_lexicon, rules), "lexicon binary"
        ).toArrow()["lexicon"]
        path = scratch_path(spark, "lexicon")
        write_file(
            spark,
            path,
            compiled[0].as_py() if len(compiled) else Lexicon.compile({}).to_bytes(),
        )
        spark.sparkContext.addFile(path)
        return cls(rules, path.rpartition("/")[2])

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full text, without a shuffle.

        No special tokens are added, but any that appear literally in the text are encoded as their ids.
        ``with_decoded`` adds the round-tripped text as ``decoded``. Null and empty texts produce no tokens. Document
        ids pass through unchanged, including nulls and duplicates. Other columns are ignored regardless of name,
        and empty input returns no rows.
        """
        schema = "doc_id bigint, ids array<int>" + (
            ", decoded string" if with_decoded else ""
        )
        return select_id_and_text(docs).mapInArrow(
            partial(_encode, self.rules, self.lexicon_file, with_decoded), schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode rows of ``doc_id`` and ``ids`` to ``doc_id`` and ``text``. A null list decodes to an empty string."""
        id_lists = encoded.select(F.col("doc_id").cast("bigint"), "ids")
        return id_lists.mapInArrow(
            partial(_decode, self.rules), "doc_id bigint, text string"
        )
