"""Helpers for loading, preprocessing and saving, shared by several queries and jobs."""

from collections.abc import Collection
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.models.forest import Forest
from formsift.models.network import NetworkModel
from formsift.models.training import (
    HYPERPARAMETER_SCHEMA,
    Hyperparameters,
    TrainingSet,
    training_set,
)
from formsift.operators.cleaning import drop_rare
from formsift.operators.features import (
    FeatureSpace,
    normalize_answer,
    featurize_responses,
    build_forest_features,
)
from formsift.operators.labels import filter_labelled, labels_by_appearance
from formsift.operators.scaling import Scaler
from formsift.operators.words import stop_word_set
from formsift.questionnaire import FOODS
from formsift.sources.outputs import Output, materialize
from formsift.sources.tables import (
    Tables,
    read_responses,
    read_table,
    create_small_table,
)


def load_feature_space(spark: SparkSession, data: Tables) -> FeatureSpace:
    """Build the feature space from the current keyword lists."""
    return FeatureSpace(read_table(spark, data, "keyword_lists"))


def read_stop_words(spark: SparkSession, data: Tables) -> Collection[str]:
    """Read the stop words to exclude from token counts."""
    return stop_word_set(read_table(spark, data, "stop_words"))


def drop_rare_movies(responses: DataFrame) -> DataFrame:
    """Drop responses whose movie occurs only once, as a model cannot learn from it. Null movies are kept."""
    return drop_rare(responses, normalize_answer("q5"), "row_id")


def build_forest_inputs(
    spark: SparkSession, data: Tables, space: FeatureSpace
) -> DataFrame:
    """Build sparse forest ``features`` for the labelled responses, excluding single-occurrence movies."""
    return build_forest_features(
        filter_labelled(drop_rare_movies(read_responses(spark, data))),
        space,
        ["row_id", "label"],
    )


def load_stored_forest(
    spark: SparkSession, data: Tables, space: FeatureSpace
) -> Forest:
    """Load the forest from the ``forest_nodes`` table."""
    return Forest(read_table(spark, data, "forest_nodes"), space.size, FOODS)


def fit_scaler(spark: SparkSession, data: Tables, space: FeatureSpace) -> Scaler:
    """Fit a scaler on all responses, for callers that do not need to reuse the features."""
    return Scaler.fit(
        featurize_responses(read_responses(spark, data), space, []), space.size
    )


class NetworkInputs(NamedTuple):
    """Each response's ``row_id``, ``label`` and sparse ``features``, with the feature space and fitted scaler."""

    rows: DataFrame
    space: FeatureSpace
    scaler: Scaler

    def training_set(self) -> AbstractContextManager[TrainingSet]:
        """Shard the labelled rows into a training set, with classes ordered by first appearance."""
        return training_set(
            self.rows, "row_id", self.scaler, labels_by_appearance(self.rows, "row_id")
        )


def build_network_inputs(spark: SparkSession, data: Tables) -> NetworkInputs:
    """Materialize the features of all responses and fit the scaler on them."""
    space = load_feature_space(spark, data)
    features = materialize(
        featurize_responses(read_responses(spark, data), space, ["row_id", "label"])
    )
    return NetworkInputs(features, space, Scaler.fit(features, space.size))


def load_stored_network(
    spark: SparkSession, data: Tables, scaler: Scaler
) -> NetworkModel:
    """Load the network from the ``network_weights`` table. Raise if its shape does not match the feature vector."""
    return NetworkModel.from_weights(
        read_table(spark, data, "network_weights"), scaler, FOODS
    )


def save_network(
    output: Output,
    model: NetworkModel,
    space: FeatureSpace,
    hyperparameters: Hyperparameters,
) -> None:
    """Save the artifacts that ``mlp_predict`` needs, plus the hyperparameters, in the ``model`` subdirectory."""
    with (output / "model").new_version() as version:
        model.save(version)
        space.save(version)
        version.write(
            "setting",
            create_small_table(output.spark, [hyperparameters], HYPERPARAMETER_SCHEMA),
        )


def read_trials(
    spark: SparkSession, data: Tables, study_kind: str | None = None
) -> DataFrame:
    """Read the trial log, optionally filtered by ``study_kind``, and deduplicate on ``trial_id``."""
    trials = read_table(spark, data, "trial_log")
    return (
        trials.filter(F.col("study_kind") == study_kind) if study_kind else trials
    ).dropDuplicates(["trial_id"])
