"""Turn raw documents into a tokenized training mix: quality filtering, deduplication, source mixing and encoding.

Each stage takes a Spark session, the documents from the previous stage, and the corpus directory.
Every stage except the last preserves the input columns, whatever the schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.corpus import read_documents
from formsift.llm.exact_duplicates import drop_exact_duplicates
from formsift.llm.joins import materialize
from formsift.llm.near_duplicates import drop_near_duplicates
from formsift.llm.quality import drop_low_quality
from formsift.llm.queries import (
    QUALITY_THRESHOLD,
    corpus_quality_model,
    build_default_mixture,
    build_default_tokenizer,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier trained on the corpus labels, including null, empty and blank texts."""
    return drop_low_quality(
        docs, corpus_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping one row with the smallest ID per group.

    Repeated rows are also removed. Null and empty texts are treated as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, linked by similarity >= 0.8 on five-word shingles.

    Null, empty and blank texts never match and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, in shuffled shards. Each document appears at most twice.

    Null, empty and blank texts have no words and are never sampled.
    """
    return build_default_mixture(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, the token ``ids`` and the SHA-256 of the decoded text.

    Null and empty texts have no tokens.
    """
    encoded = build_default_tokenizer(docs).encode(docs, with_decoded=True)
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("minhash_near_dedup", deduplicate_nearly),
    ("mix_sources", mix),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).table
    return docs
