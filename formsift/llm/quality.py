"""A fastText-style quality classifier using subword embeddings, based on Joulin et al., "Bag of Tricks" (2016).

Words, word bigrams and each word's character n-grams are hashed to rows of an embedding table. A document is
represented by its mean embedding, which a softmax layer maps to probabilities of low and high quality. Shards of the
labelled examples run stochastic gradient descent in parallel, and their weights are averaged after each round.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.functions.scrambling import GOLDEN_GAMMA
from formsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    slice_by_size,
    run_offsets,
    split_batches,
)
from formsift.llm.corpus import select_id_and_text, null_to_empty
from formsift.llm.hashing import is_space, word_hashes
from formsift.llm.joins import materialize
from formsift.sources.tables import create_small_table

NGRAM_SIZES = (3, 4, 5)

# Each word bigram counts this many times, so the dozen or so character n-grams per word do not dominate it.
PAIR_WEIGHT = 6

# The output layer is updated on every step, so its learning rate is scaled down relative to the embeddings.
_OUTPUT_LR_SCALE = 0.05

# Number of characters or words per chunk during feature extraction.
_CHUNK_SIZE = 1 << 16


class TrainingConfig(NamedTuple):
    """Training hyperparameters. Every shard runs ``sweeps`` rounds of ``steps`` steps, regardless of its size.

    Training uses a seeded sample of at most ``max_examples`` labelled documents, without truncation.
    A shard accepts no more documents once it holds ``max_shard_bytes`` of text.
    """

    max_examples: int = 8_000
    max_shard_bytes: int = 64 << 20
    bucket_bits: int = 18
    dimensions: int = 8
    shards: int = 4
    sweeps: int = 3
    steps: int = 2_000
    rate: float = 0.6
    seed: int = 0


def _character_ngrams(
    texts: list[str], chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes of each word's character n-grams, padding with spaces to mark word boundaries."""
    joined = f" {'  '.join(texts)} "
    offsets = sizes_to_offsets(np.array([len(text) + 2 for text in texts]))
    for chunk_start in range(0, len(joined), chunk_size):
        chunk = joined[chunk_start : chunk_start + chunk_size + max(NGRAM_SIZES) - 1]
        characters = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)
        in_word = ~is_space(characters)
        characters *= in_word
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(offsets.clip(chunk_start, chunk_start + chunk_size)),
        )
        hashes = (characters[:-1] + GOLDEN_GAMMA) * GOLDEN_GAMMA + characters[1:]
        is_valid = np.ones(len(characters) - 1, bool)
        for size in range(3, max(NGRAM_SIZES) + 1):
            hashes = hashes[:-1] * GOLDEN_GAMMA + characters[size - 1 :]
            is_valid = is_valid[:-1] & in_word[size - 2 : -1]
            if size in NGRAM_SIZES:
                starts = np.flatnonzero(is_valid[:chunk_size])
                yield text_indices[starts], hashes[starts]


def _word_ngrams(
    texts: list[str], chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes of words and bigrams. Bigrams are hash differences, so all doubled words collide."""
    all_words, offsets = word_hashes(pa.array(texts), lower=False)
    for chunk_start in range(0, len(all_words), chunk_size):
        words = all_words[chunk_start : chunk_start + chunk_size + 1]
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(offsets.clip(chunk_start, chunk_start + len(words))),
        )
        bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1]).repeat(
            PAIR_WEIGHT
        )
        yield text_indices[:chunk_size], words[:chunk_size]
        yield text_indices[bigram_starts], np.diff(words)[bigram_starts]


def _extract_features(
    texts: list[str], bucket_bits: int, chunk_size: int = _CHUNK_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each feature's text index and hash bucket, in chunks. The chunk size does not affect the features."""
    for text_slice in slice_by_size(
        np.array([len(text) for text in texts], np.int64), chunk_size
    ):
        for text_indices, hashes in chain(
            _word_ngrams(texts[text_slice], chunk_size),
            _character_ngrams(texts[text_slice], chunk_size),
        ):
            yield text_slice.start + text_indices, (
                hashes * GOLDEN_GAMMA >> 64 - bucket_bits
            ).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict_scores(
    texts: pa.Array, margins: np.ndarray, bucket_bits: int
) -> list[float]:
    """Predict each text's probability of high quality from per-bucket logit margins (high minus low)."""
    totals = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for text_indices, buckets in _extract_features(texts.to_pylist(), bucket_bits):
        runs = run_offsets(text_indices)
        np.add.at(
            totals,
            text_indices[runs[:-1]],
            np.add.reduceat(margins[buckets], runs[:-1], dtype=np.float64),
        )
        np.add.at(counts, text_indices[runs[:-1]], np.diff(runs))
    probabilities = _softmax(
        np.column_stack([np.zeros(len(texts)), totals / np.maximum(counts, 1)])
    )
    return (probabilities[:, 1] * (counts > 0)).tolist()


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``weights`` has one embedding row per hash bucket, then the two classes' output rows."""

    weights: np.ndarray

    @property
    def bucket_bits(self) -> int:
        """The number of bits in a bucket index."""
        return (len(self.weights) - 3).bit_length()

    def score(self, text: Column | str) -> Column:
        """Return the full text's probability of high quality. Null, empty and blank texts have no features and score 0."""
        # The layers are linear, so the logits of the mean embedding equal the mean of the per-embedding logits.
        logits = self.weights[-2:] @ self.weights[:-2].T
        bucket_bits = self.bucket_bits
        margins = logits[1] - logits[0]

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            return pa.array(
                [
                    score
                    for batch in batches
                    for score in _predict_scores(batch["text"], margins, bucket_bits)
                ],
                "f8",
            )

        return quality(null_to_empty(text))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for storage."""
        return create_small_table(
            spark,
            [(self.weights.shape[1], self.weights.tobytes())],
            "dimensions int, weights binary",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "QualityModel":
        """Load a model serialized by ``to_table``."""
        row = table.first()
        return cls(np.frombuffer(row.weights, np.float32).reshape(-1, row.dimensions))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts, returning ``shard``, ``lot`` (the sampling hash), ``text`` and ``label``."""
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id"
    )
    hashed_labels = matched_labels.withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "doc_id", "label")
    )
    sample = hashed_labels.orderBy("lot").limit(config.max_examples)
    texts = (
        select_id_and_text(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("lot", "label")
    )
    examples = texts.agg(F.max("text").alias("text")).withColumn(
        "shard", F.pmod("lot", config.shards).cast("int")
    )
    examples = examples.repartitionById(config.shards, "shard")
    size = F.octet_length("text")
    bytes_before = F.sum(size).over(Window.partitionBy("shard").orderBy("lot")) - size
    return (
        examples.withColumn("fits", bytes_before < config.max_shard_bytes)
        .filter("fits")
        .drop("fits")
    )


def _sgd_step(
    weights: np.ndarray, text: str, label: int, learning_rate: float, bucket_bits: int
) -> None:
    """Update ``weights`` in place with one SGD step on a single document."""
    features = np.concatenate(
        [
            np.empty(0, np.int64),
            *(buckets for _, buckets in _extract_features([text], bucket_bits)),
        ]
    )
    if not len(features):
        return
    features = np.sort(features.astype(np.int32))
    runs = run_offsets(features)
    buckets = features[runs[:-1]]
    frequencies = (np.diff(runs) / len(features)).astype(np.float32)
    embeddings = weights.take(buckets, axis=0)
    output_weights = weights[-2:]
    mean_embedding = frequencies @ embeddings
    error = _softmax(output_weights @ mean_embedding)
    error[label] -= 1
    # Normalize the step so the mean embedding moves the same distance regardless of the number of features.
    weights[buckets] = embeddings - np.outer(
        frequencies * (learning_rate / (frequencies @ frequencies)),
        error @ output_weights,
    )
    output_weights -= learning_rate * _OUTPUT_LR_SCALE * np.outer(error, mean_embedding)


def _weights_to_arrow(weights: np.ndarray) -> pa.Array:
    """Wrap the weights in a single-element Arrow binary array without copying."""
    return to_binary_array(weights, np.array([0, weights.size]))


def _average_weights(shards: pa.Table) -> pa.Table:
    """Average the shards' weights in proportion to their example counts, summing in a deterministic order."""
    shards = shards.sort_by("shard")
    sizes = shards["size"].to_pylist()
    shard_weights = (
        np.frombuffer(blob.as_buffer(), np.float32) for blob in shards["weights"]
    )
    return pa.table(
        {
            "weights": _weights_to_arrow(
                sum(
                    weights * (size / sum(sizes))
                    for weights, size in zip(shard_weights, sizes)
                )
            )
        }
    )


def _run_training_round(
    examples: DataFrame, weights: np.ndarray, config: TrainingConfig, round_index: int
) -> np.ndarray:
    """Train each shard and return the averaged weights. The learning rate decays linearly to 0 over all rounds."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_weights = weights.copy()
        texts = shard["text"]
        labels = shard["label"].to_pylist()
        order = np.random.default_rng([config.seed, round_index]).permutation(
            np.argsort(shard["lot"].to_numpy())
        )
        for step, row in enumerate(
            np.resize(order, config.steps).tolist(), round_index * config.steps
        ):
            learning_rate = config.rate * (1 - step / (config.sweeps * config.steps))
            _sgd_step(
                local_weights,
                texts[row].as_py(),
                labels[row],
                learning_rate,
                config.bucket_bits,
            )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "size": [len(shard)],
                "weights": _weights_to_arrow(local_weights),
            }
        )

    by_shard = examples.repartitionById(config.shards, "shard").groupBy("shard")
    shard_weights = by_shard.applyInArrow(
        train_shard, "shard int, size bigint, weights binary"
    )
    mean_weights = (
        shard_weights.groupBy()
        .applyInArrow(_average_weights, "weights binary")
        .toArrow()["weights"][0]
    )
    return np.frombuffer(mean_weights.as_buffer(), np.float32).reshape(weights.shape)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The result depends on the seed, not on row order or partitioning. Null labels and labels with no matching
    document are ignored, duplicate labels count once, and the lexicographically largest text is used for a duplicate id.
    A document with both labels is an example of each class. Other columns are ignored regardless of name. With no
    examples, as with empty input, every text containing words scores 0.5.
    """
    # Initialize the embeddings to 0 so that unseen features contribute nothing.
    weights = np.zeros(((1 << config.bucket_bits) + 2, config.dimensions), np.float32)
    weights[-2:] = np.random.default_rng(config.seed).normal(
        0, config.dimensions**-0.5, weights[-2:].shape
    )
    examples = materialize(_sample_training_examples(docs, labels, config))
    for round_index in range(config.sweeps if examples.n_rows else 0):
        weights = _run_training_round(examples.table, weights, config, round_index)
    return QualityModel(weights)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged. Rows are scored individually, regardless of id."""
    return docs.filter(model.score("text") >= threshold)
