"""Readers for corpus tables, and unique keys for documents whose ids may be null or duplicated."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.joins import join_unique, salted_join, materialize
from formsift.operators.ordering import add_row_numbers
from formsift.sources.outputs import stored_bytes

WORD = r"[^\x20\x09-\x0D]+"

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20

# Spark's default 64 MB Arrow batches make executors and Python workers buffer far more text than they process at once.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20


def _read_and_repartition(
    spark: SparkSession, path: str, partition_key: str
) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to give every core an input split.

    Also lowers the Arrow batch size for the rest of the session, unless it is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, partition_key)
        if stored_bytes(spark, path) < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``source`` and any other columns."""
    return _read_and_repartition(spark, f"{corpus_dir}/documents.parquet", "doc_id")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return _read_and_repartition(spark, f"{corpus_dir}/pages.parquet", "page_id")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the quality labels for a subset of the documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark items, which should be held out from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text"), *extra_cols
    )


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents with a unique bigint ``key``, their columns nested in a ``row`` struct to avoid name collisions.

    Keys increase with ``doc_id``. Null ids sort last and ties are broken by a content hash, so every row is
    a distinct document regardless of partitioning.
    """

    table: DataFrame
    keys_are_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "KeyedDocuments":
        """Use ``doc_id`` as the key if it is unique and non-null; otherwise assign row numbers as surrogate keys."""
        doc_id = F.col("doc_id").cast("bigint")
        keyed = docs.select(doc_id.alias("key"), F.struct("*").alias("row"))
        if keyed.groupBy("key").count().filter("key IS NULL OR count > 1").isEmpty():
            return cls(keyed, True)
        order_by = {
            "no_id": F.col("key").isNull(),
            "id": F.col("key"),
            "content": F.xxhash64(F.col("row").cast("string")),
        }
        return cls(
            add_row_numbers(
                keyed.withColumns(order_by), list(order_by), "key"
            ).table.select("key", "row"),
            False,
        )

    def texts(self) -> DataFrame:
        """Return ``key`` and ``text``, with null text replaced by an empty string."""
        return self.table.select("key", null_to_empty("row.text").alias("text"))

    def ids(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``key``, ``doc_id`` and the columns in ``keep``."""
        extra_cols = [F.col("row")[name].alias(name) for name in keep]
        return self.table.select(
            "key", F.col("row.doc_id").cast("bigint").alias("doc_id"), *extra_cols
        )

    def with_id_of(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Look up the document id for each key in ``key_col`` and add it as ``output_col``."""
        if self.keys_are_ids:
            return df.withColumn(output_col, F.col(key_col))
        return salted_join(df, self.ids().toDF(key_col, output_col), [key_col])

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the original rows whose ``key`` is not in ``excluded``."""
        return join_unique(
            self.table, materialize(excluded.select("key")), "key", "left_anti"
        ).select("row.*")
