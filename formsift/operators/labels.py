"""Class counts, ordering, encoding and weights for the ``label`` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions.literals import name_to_index
from formsift.functions.vectors import one_hot
from formsift.operators.sizing import collect_at_most, measure
from formsift.sources.outputs import Version
from formsift.sources.tables import create_small_table

# Model and prediction sizes grow with the number of classes, so it must be bounded.
MAX_CLASSES = 1_000

_LABEL_ORDER_SCHEMA = "label_index int, label string"


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(F.col("label").isNotNull())


def class_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count for each label, with labels sorted by code point."""
    return dict(
        sorted(
            collect_at_most(
                filter_labelled(df).groupBy("label").count(), MAX_CLASSES, "classes"
            )
        )
    )


def labels_by_appearance(df: DataFrame, key: str) -> list[str]:
    """Return the distinct labels, ordered by each label's minimum ``key``."""
    min_keys_df = filter_labelled(df).groupBy("label").agg(F.min(key).alias("first"))
    return [
        row.label
        for row in sorted(
            collect_at_most(min_keys_df, MAX_CLASSES, "classes"),
            key=lambda row: row.first,
        )
    ]


def save_labels(version: Version, labels: Sequence[str]) -> None:
    """Write a model's class order to the ``labels`` table."""
    version.write(
        "labels",
        create_small_table(version.spark, enumerate(labels), _LABEL_ORDER_SCHEMA),
    )


def load_labels(version: Version) -> list[str]:
    """Load the ordered labels written by ``save_labels``."""
    return [
        row.label
        for row in sorted(
            collect_at_most(
                version.read("labels", _LABEL_ORDER_SCHEMA), MAX_CLASSES, "classes"
            )
        )
    ]


def encode_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``label_index`` (the index in ``labels``) and its ``one_hot`` vector. Both are null for unlabelled rows."""
    indexed_df = df.withColumn("label_index", name_to_index(labels, F.col("label")))
    return indexed_df.withColumn("one_hot", one_hot(F.col("label_index"), len(labels)))


def balanced_weights(class_counts: Mapping[str, int]) -> dict[str, float]:
    """Compute sample weights that give every class the same total weight."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def class_weights(df: DataFrame) -> DataFrame:
    """Compute ``balanced_weights`` as a table of ``label``, ``n_rows`` and ``weight``, for any number of classes."""
    counts = measure(
        filter_labelled(df).groupBy("label").agg(F.count("*").alias("n_rows")),
        total=F.sum("n_rows"),
    )
    return counts.table.withColumn(
        "weight", F.lit(counts.totals["total"] or 0) / (counts.n_rows * F.col("n_rows"))
    )
