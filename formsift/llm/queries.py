"""Queries that run each operator over a corpus directory, returning one row of results and digests per input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal
from formsift.llm.bpe import CorpusTokenizer
from formsift.llm.corpus import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from formsift.llm.exact_duplicates import group_exact_duplicates, normalize_spaces
from formsift.llm.fingerprints import Fingerprinter, as_hex
from formsift.llm.joins import materialize
from formsift.llm.language_model import score_with_ngram_model
from formsift.llm.mixing import DataMixture, mix_sources
from formsift.llm.near_duplicates import group_near_duplicates
from formsift.llm.quality import QualityModel, fit_quality_model
from formsift.llm.repeated_passages import remove_repeated_passages
from formsift.llm.search import RankingConfig, search
from formsift.llm.secret_scan import PATTERNS, scan_for_secrets
from formsift.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from formsift.llm.warc import WebArchive
from formsift.llm.whitening import Whitening, filter_valid_vectors
from formsift.operators.sizing import collect_at_most

QUALITY_THRESHOLD = 0.3

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def corpus_quality_model(spark: SparkSession, data: str) -> QualityModel:
    """Fit a quality classifier on the corpus, holding out a fifth of the labels for evaluation."""
    return fit_quality_model(
        read_documents(spark, data), read_labels(spark, data).filter(~_in_fold(0, 5))
    )


def build_default_mixture(docs: DataFrame) -> DataMixture:
    """Mix sources with weights 3, 1, 2, 3, ... in name order, targeting 150% of all words in at most two epochs."""
    return mix_sources(docs, (3, 1, 2), volume=1.5, max_epochs=2)


def build_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> CorpusTokenizer:
    """Load the byte-level tokenizer in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``) with a lexicon from ``docs``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return CorpusTokenizer.prepare(docs, os.path.join(directory, "byte_bpe_50k.json"))


def secret_findings(spark: SparkSession, data: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus the spans of all its secrets.

    Spans cover the full match, so an assignment's span starts at the key name.
    """

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    def count_plaintext(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_secrets, lambda secret: secret.kind == kind)
        ).cast("bigint")

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret.encodings) == 0
    )
    return scan_for_secrets(read_documents(spark, data), with_names=True).select(
        "doc_id",
        *(count_plaintext(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        (F.size("secrets") - F.size(plaintext_secrets))
        .cast("bigint")
        .alias("n_encoded"),
        F.array_join(
            F.transform("unsearched", lambda x: F.concat_ws(":", x.start, x.end)), ","
        ).alias("unsearched"),
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on 3-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data), shingle_words=3, threshold=0.85
    )


def source_mix_usage(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of words the default mixture uses from each document, with its source's size and target."""
    return build_default_mixture(read_documents(spark, data)).usage()


def exact_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, with a digest of the normalized text."""
    docs = read_documents(spark, data).withColumn(
        "text_sha256", F.sha2(normalize_spaces("text"), 256)
    )
    return group_exact_duplicates(docs, keep=["text_sha256"])


def repeated_passage_removal(spark: SparkSession, data: str) -> DataFrame:
    """Remove repeats of 100-byte substrings, returning per-document removal counts and a digest of what remains."""
    return remove_repeated_passages(read_documents(spark, data), length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    score = corpus_quality_model(spark, data).score("text")
    scored = read_documents(spark, data).select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def token_digests(
    spark: SparkSession, data: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data)
    encoded = build_default_tokenizer(docs, tokenizer_dir).encode(
        docs, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 6/7 of the corpus."""
    return score_with_ngram_model(
        read_documents(spark, data), trains=~_in_fold(2, 7)
    ).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through its aliases."""
    return filter_urls(read_pages(spark, data), URL_RULES)


def document_fingerprints(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's 1,024-bit fingerprint as a hex string."""
    fingerprint = as_hex(Fingerprinter().fingerprint("text"))
    return read_documents(spark, data).select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def archived_pages(spark: SparkSession, data: str) -> DataFrame:
    """Write pages to WARC and read them back. Duplicate payloads of 1,000 bytes or more become revisit records."""
    return (
        WebArchive.write(read_pages(spark, data), min_revisit_bytes=1000)
        .read()
        .select(
            "page_id",
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )


def _scaled_deviation(train_df: DataFrame, n: Column, dimensions: int) -> Column:
    """Sum (n * x - S)^2 over the elements x of ``embedding``, where S is that dimension's sum over n training rows."""
    by_dimension = (
        train_df.select(F.posexplode("embedding")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = [
        total
        for _, total in sorted(collect_at_most(by_dimension, dimensions, "dimensions"))
    ]

    def squared_deviation(value: Column, total: Column) -> Column:
        deviation = F.try_subtract(F.try_multiply(n, value), total)
        return F.try_multiply(deviation, deviation)

    squares = F.zip_with(
        "embedding", nested_literal(sums, "array<bigint>"), squared_deviation
    )
    return F.aggregate(squares, F.lit(0).cast("bigint"), F.try_add)


def whitened_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Return the first four whitened components of each vector, after quantizing down to multiples of 1/256.

    The transform is fitted on the ``n`` distinct vectors. ``deviation`` is the squared distance from the mean times
    ``n`` squared. It is an integer, or null if it overflows 64 bits.
    """
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = filter_valid_vectors(read_embeddings(spark, data)).select(
        "vec_id", quantized.alias("embedding")
    )
    distinct_vectors = materialize(vectors.select("embedding").distinct()).table
    whitening = Whitening.fit(distinct_vectors, count=4)
    n = F.lit(whitening.n_rows).cast("bigint")
    deviation = _scaled_deviation(distinct_vectors, n, len(whitening.mean))
    whitened = vectors.select(
        "vec_id",
        deviation.alias("deviation"),
        whitening.whitened("embedding").alias("whitened"),
    )
    return (
        whitened.select("vec_id", "deviation", F.posexplode_outer("whitened"))
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(
                nested_literal(whitening.explained.tolist(), "array<double>"), "pos"
            ).alias("explained"),
            F.lit(whitening.identity_error(distinct_vectors)).alias("identity_error"),
        )
    )


def benchmark_matches(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, as candidates for test set contamination."""
    return search(
        read_documents(spark, data), read_benchmark(spark, data), RankingConfig(top=20)
    )
