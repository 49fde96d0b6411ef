"""Reproducible splits, folds and batches of the responses. A seed gives the same assignment in any environment."""

from pyspark.sql import DataFrame, SparkSession

from formsift.operators import splits
from formsift.operators.splits import SEED
from formsift.sources.tables import Tables, read_table


def split_three_way(
    spark: SparkSession,
    data: Tables,
    train: float = 0.7,
    validation: float = 0.15,
    seed: int = SEED,
) -> DataFrame:
    """Split the responses into training, validation and test sets of exact sizes."""
    row_ids = read_table(spark, data, "responses").select("row_id")
    return splits.split_three_way(row_ids, "row_id", train, validation, seed)


def split_holdout(
    spark: SparkSession, data: Tables, test: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Hold out an exact fraction of the responses for testing."""
    return splits.split_holdout(
        read_table(spark, data, "responses").select("row_id"), "row_id", test, seed
    )


def split_stratified(
    spark: SparkSession, data: Tables, held_out: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Split the labelled responses into training, validation and test sets, stratified by label."""
    responses = read_table(spark, data, "responses").select("row_id", "label")
    return splits.split_stratified(responses, "row_id", held_out, seed)


def stratified_folds(
    spark: SparkSession, data: Tables, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the labelled responses to cross-validation folds, stratified by label."""
    responses = read_table(spark, data, "responses").select("row_id", "label")
    return splits.stratified_folds(responses, "row_id", folds, seed)


def epoch_batches(
    spark: SparkSession,
    data: Tables,
    epochs: int = 3,
    batch_size: int = 64,
    seed: int = SEED,
) -> DataFrame:
    """Reshuffle the responses for each epoch and assign them to full mini-batches."""
    row_ids = read_table(spark, data, "responses").select("row_id")
    return splits.assign_batches(row_ids, "row_id", batch_size, epochs, seed)
