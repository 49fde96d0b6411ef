"""Hyperparameter grids and summaries of their trial results."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal

# Means are rounded to this many decimals for comparison, so that floating-point summation order cannot break a tie.
TIE_DECIMALS = 9

# Further decimals of a mean are noise from summation order, and would make tied configurations look different.
_MEAN_DECIMALS = 13


def parameter_grid(search_space: Mapping[str, Sequence]) -> dict[int, dict]:
    """Return every parameter combination keyed by a 1-based ``config_id``, with the last parameter varying fastest."""
    return {
        config_id: dict(zip(search_space, values))
        for config_id, values in enumerate(product(*search_space.values()), 1)
    }


def select_configs(
    search_space: Mapping[str, Sequence], config_ids: Sequence[int] | None = None
) -> dict[int, dict]:
    """Return the grid configurations with the given IDs, or all of them if ``config_ids`` is None."""
    grid = parameter_grid(search_space)
    selected_ids = set(grid if config_ids is None else config_ids)
    if not selected_ids or not selected_ids <= set(grid):
        raise ValueError(
            f"config ids must be some of 1 to {len(grid)}, but are {config_ids}"
        )
    return {config_id: grid[config_id] for config_id in sorted(selected_ids)}


def has_metric(column: str) -> Column:
    """Check whether a trial has a value in the metric column. A failed fit leaves null or NaN."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def best_first_order(mean_col: str, tie_breakers: Sequence[str]) -> list[Column | str]:
    """Return sort keys that order by rounded mean descending, then by ``tie_breakers``."""
    return [F.round(mean_col, TIE_DECIMALS).desc(), *tie_breakers]


def best_config(summary_df: DataFrame, mean_col: str) -> int:
    """Return the ``config_id`` with the highest mean. Ties go to the lowest ID."""
    return (
        summary_df.orderBy(*best_first_order(mean_col, ["config_id"])).first().config_id
    )


def _extreme_run_aggregates() -> list[Column]:
    accuracy = F.col("accuracy")
    return [
        F.min_by("run", F.struct(-accuracy, "run")).alias("best_run"),
        F.max(accuracy).alias("best_accuracy"),
        F.min_by("run", F.struct(accuracy, "run")).alias("worst_run"),
        F.min(accuracy).alias("worst_accuracy"),
    ]


def extreme_runs(runs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's best and worst ``run`` with its ``accuracy``. Ties go to the earliest run."""
    return (
        runs_df.filter(has_metric("accuracy"))
        .groupBy(*by)
        .agg(*_extreme_run_aggregates())
    )


def summarize_runs(
    runs_df: DataFrame, by: Sequence[str], order: Sequence[str] = ("run",)
) -> DataFrame:
    """Return each group's ordered ``accuracies``, their mean and population standard deviation, and ``extreme_runs``.

    The collected list is part of the output and holds one value per fitted model.
    """
    all_equal = F.min("accuracy") == F.max("accuracy")
    return (
        runs_df.filter(has_metric("accuracy"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_runs"),
            F.sort_array(F.collect_list(F.struct(*order, "accuracy")))[
                "accuracy"
            ].alias("accuracies"),
            F.round(F.avg("accuracy"), _MEAN_DECIMALS).alias("mean_accuracy"),
            F.when(all_equal, 0.0)
            .otherwise(F.stddev_pop("accuracy"))
            .alias("std_accuracy"),
            *_extreme_run_aggregates(),
        )
    )


def rank_settings(
    runs_df: DataFrame, study_col: str, param_cols: Sequence[str]
) -> DataFrame:
    """Rank each study's configurations by mean accuracy as ``place``. Ties go to the first in grid order."""
    by_config = runs_df.filter(has_metric("accuracy")).groupBy(study_col, *param_cols)
    means_df = by_config.agg(
        F.count("*").alias("n_runs"), F.avg("accuracy").alias("mean_accuracy")
    )
    rank = F.row_number().over(
        Window.partitionBy(study_col).orderBy(
            *best_first_order("mean_accuracy", param_cols)
        )
    )
    return means_df.withColumn("place", rank).withColumn("is_best", F.col("place") == 1)


def pending_trials(
    trials_df: DataFrame,
    studies_df: DataFrame,
    search_space: Mapping[str, Sequence],
    n_runs: int,
) -> DataFrame:
    """Return the grid runs that each study has not yet completed, with their number of failed attempts."""
    grid = [
        {"config_id": config_id, **params}
        for config_id, params in parameter_grid(search_space).items()
    ]
    grid_type = trials_df.select(
        F.lit(0).alias("config_id"), *search_space
    ).schema.simpleString()
    expected_df = studies_df.select(
        "study_id", F.inline(nested_literal(grid, f"array<{grid_type}>"))
    )
    expected_df = expected_df.withColumn(
        "run", F.explode(F.sequence(F.lit(1), F.lit(n_runs)))
    )

    join_keys = ["study_id", *search_space, "run"]
    attempts_df = trials_df.groupBy(join_keys).agg(
        F.bool_or(has_metric("accuracy")).alias("done"),
        F.count_distinct("trial_id").alias("n_failed"),
    )
    pending_df = expected_df.join(attempts_df, join_keys, "left").filter(
        ~F.col("done").eqNullSafe(True)
    )
    return pending_df.select(
        "study_id",
        "config_id",
        "run",
        *search_space,
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
    )
