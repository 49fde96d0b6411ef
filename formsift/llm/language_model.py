"""Document scoring with a distributed, unpruned n-gram model of an entire corpus.

1. The corpus is split into token blocks within each input partition. A token is the 64-bit hash of a word.
2. Each block counts its n-grams and receives their corpus-wide totals (see ``count_exchange``).
3. Each block uses those totals to build the model states and arcs reachable from its tokens (see ``backoff``),
   then traverses them.

The count exchange runs in several passes over different shards to limit how many shuffle files exist at once.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import sizes_to_offsets, split_batches
from formsift.llm.backoff import (
    END_TOKEN,
    BackoffAutomaton,
    Smoothing,
    distinct_ngrams,
    ngram_hashes,
)
from formsift.llm.corpus import select_id_and_text
from formsift.llm.count_exchange import FAN_IN, REQUEST_SCHEMA, Sharding, answer
from formsift.llm.hashing import word_hashes
from formsift.llm.joins import materialize

BLOCK_TOKENS = 400_000

# ``parts`` lists the documents, or segments of long documents, whose tokens are in the block.
_PART_SCHEMA = "row bigint, doc_id bigint, trained boolean, n_tokens bigint"
_BLOCK_SCHEMA = f"block bigint, tokens binary, parts array<struct<{_PART_SCHEMA}>>"
_SCORE_SCHEMA = f"{_PART_SCHEMA}, n_known bigint, unigram_score double, score double"


def _token_streams(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield tokens and metadata of consecutive documents once ``size`` tokens are buffered or the input ends."""
    tokens, metadata = [], []
    for batch in split_batches(batches):
        words, offsets = word_hashes(batch["text"])
        tokens.append(np.insert(words, offsets[1:], END_TOKEN))
        n_tokens = pa.array(np.diff(offsets) + 1)
        metadata.append(
            batch.select(["row", "doc_id", "trained"]).append_column(
                "n_tokens", n_tokens
            )
        )
        if sum(map(len, tokens)) >= size:
            yield np.concatenate(tokens), pa.concat_batches(metadata)
            tokens, metadata = [], []
    if metadata:
        yield np.concatenate(tokens), pa.concat_batches(metadata)


def _build_token_blocks(
    order: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of fewer than ``2 * size`` tokens, each prefixed with the previous ``order - 1`` tokens as context."""
    block_id = TaskContext.get().partitionId() << 32
    for tokens, metadata in _token_streams(batches, size):
        offsets = sizes_to_offsets(metadata["n_tokens"].to_numpy())
        padded_tokens = np.append(np.full(order - 1, END_TOKEN), tokens)
        for start, end in pairwise(
            np.linspace(0, len(tokens), max(len(tokens) // size, 1) + 1, dtype=np.int64)
        ):
            part_sizes = np.diff(np.clip(offsets, start, end))
            parts = (
                metadata.drop_columns("n_tokens")
                .append_column("n_tokens", pa.array(part_sizes))
                .filter(part_sizes > 0)
            )
            columns = {
                "block": [block_id := block_id + 1],
                "tokens": [
                    zstandard.compress(padded_tokens[start : end + order - 1].tobytes())
                ],
                "parts": pa.ListArray.from_arrays(
                    [0, len(parts)], parts.to_struct_array()
                ),
            }
            yield pa.record_batch(columns)


def _unpack_block(
    blocks: pa.RecordBatch | pa.Table, index: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the decompressed tokens and the parts of the block at ``index``."""
    tokens = np.frombuffer(
        zstandard.decompress(blocks["tokens"][index].as_py()), np.uint64
    )
    return tokens, pa.RecordBatch.from_struct_array(blocks["parts"][index].values)


def _build_count_requests(
    order: int, sharding: Sharding, asked: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's count requests for its n-grams in the shard range ``asked``. ``topic`` is the n-gram length."""
    for blocks in batches:
        for index, block_id in enumerate(blocks["block"].to_pylist()):
            tokens, parts = _unpack_block(blocks, index)
            is_training = np.pad(
                np.repeat(parts["trained"].to_numpy(False), parts["n_tokens"]),
                (order - 1, 0),
            )
            for length, (hashes, is_valid) in enumerate(ngram_hashes(tokens, order), 1):
                shards = sharding.shards(hashes)
                ngrams = distinct_ngrams(
                    hashes, is_valid & (shards >= asked.start) & (shards < asked.stop)
                )
                counts = np.bincount(
                    ngrams.numbers[is_training[ngrams.places]],
                    minlength=len(ngrams.hashes),
                )
                yield from sharding.questions(
                    block_id, length, ngrams.hashes, counts
                ).to_batches()


def _score_blocks(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    order: int,
    sharding: Sharding,
    unigram_mass: int,
    smoothing: Smoothing,
) -> DataFrame:
    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, parts = _unpack_block(block, 0)
        ngrams = [
            distinct_ngrams(hashes, is_valid)
            for hashes, is_valid in ngram_hashes(tokens, order)
        ]
        responses_by_length = (
            responses.filter(pc.equal(responses["topic"], length))
            for length in range(1, order + 1)
        )
        counts = [
            sharding.totals(level.hashes, totals)
            for level, totals in zip(ngrams, responses_by_length)
        ]

        word_ids = ngrams[0].numbers
        token_metrics = {
            "n_known": np.sign(counts[0])[word_ids[order - 1 :]],
            "unigram_score": np.log10((counts[0] + 1) / unigram_mass)[
                word_ids[order - 1 :]
            ],
            "score": BackoffAutomaton.build(
                tokens, ngrams, counts, unigram_mass, smoothing
            ).traverse(word_ids),
        }
        starts = sizes_to_offsets(parts["n_tokens"].to_numpy())[:-1]
        sums = {
            name: np.add.reduceat(values, starts)
            for name, values in token_metrics.items()
        }
        return pa.table(dict(zip(parts.column_names, parts.columns)) | sums)

    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def score_with_ngram_model(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_tokens: int = BLOCK_TOKENS,
    passes: int = 3,
) -> DataFrame:
    """Train an n-gram model on the rows where ``trains`` is true, and score every row with it.

    Each text is tokenized into ASCII-lowercased words followed by one end token. The result has ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (total training tokens),
    ``score`` (the text's log10 probability under the model) and ``unigram_score`` (the same using only unigrams).
    To evaluate one corpus against another, score their union and train on the reference corpus.

    A null or empty text has only the end token. A null in ``trains`` is treated as false. Every row is counted and
    scored, even with a duplicate or null id. With no training rows, all tokens are out of vocabulary and all scores
    are 0. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    if min(order, block_tokens, passes) < 1:
        raise ValueError("order, block_tokens and passes must be at least 1")
    input_df = select_id_and_text(
        docs,
        trains.eqNullSafe(True).alias("trained"),
        F.monotonically_increasing_id().alias("row"),
    )
    n_tokens = F.sum(
        F.aggregate(
            "parts.n_tokens", F.lit(0).cast("bigint"), lambda total, size: total + size
        )
    )
    blocks = materialize(
        input_df.mapInArrow(
            partial(_build_token_blocks, order, block_tokens), _BLOCK_SCHEMA
        ),
        n_tokens=n_tokens,
    )

    shards_per_pass = (
        min((blocks.totals["n_tokens"] or 0) // block_tokens, FAN_IN) // passes + 1
    )
    sharding = Sharding(shards_per_pass * passes)
    responses = []
    unigram_aggs = {
        name: F.sum(F.when(F.col("topic") == 1, F.col(name)))
        for name in ("total", "n_counted")
    }
    for first_shard in range(0, sharding.n_shards, shards_per_pass):
        requests_df = blocks.table.mapInArrow(
            partial(
                _build_count_requests,
                order,
                sharding,
                range(first_shard, first_shard + shards_per_pass),
            ),
            REQUEST_SCHEMA,
        )
        responses.append(
            materialize(answer(requests_df, blocks.n_rows), **unigram_aggs)
        )
    train_tokens, vocab_size = (
        sum(response.totals[name] or 0 for response in responses)
        for name in unigram_aggs
    )

    responses_df = reduce(
        DataFrame.unionByName, (response.table for response in responses)
    ).drop(*unigram_aggs)
    part_scores_df = _score_blocks(
        blocks.table,
        responses_df,
        order,
        sharding,
        train_tokens + vocab_size + 1,
        smoothing,
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "unigram_score", "score")
    ]
    scores_df = (
        part_scores_df.groupBy("row", "doc_id", "trained").agg(*sums).drop("row")
    )
    return scores_df.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
