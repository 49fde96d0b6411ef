"""Reports on the trial log of past neural network studies, which has one trial per model fit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.models.training import NETWORK_GRID
from formsift.operators import trials
from formsift.operators.splits import SPLITS
from formsift.operators.statistics import stack
from formsift.plans.shared import read_trials
from formsift.sources.tables import Tables, read_table

_STUDY_CONFIG_KEY = ("study_id", *NETWORK_GRID)


def summarize_runs(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the accuracies per study, configuration and split, with their mean and standard deviation."""
    trial_log = read_trials(spark, data)
    accuracy_cols = {split: F.col(f"{split}_accuracy") for split in SPLITS}
    runs = stack(
        trial_log,
        accuracy_cols,
        "split",
        "accuracy",
        [*_STUDY_CONFIG_KEY, "run", "trial_id"],
    )
    summary = trials.summarize_runs(
        runs, [*_STUDY_CONFIG_KEY, "split"], order=["run", "trial_id"]
    )
    return summary.select(
        *_STUDY_CONFIG_KEY,
        "split",
        "n_runs",
        "accuracies",
        "mean_accuracy",
        "std_accuracy",
    )


def extreme_runs(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the best and worst run per study and configuration, by training accuracy."""
    runs = read_table(spark, data, "trial_log").withColumnRenamed(
        "train_accuracy", "accuracy"
    )
    return trials.extreme_runs(runs, _STUDY_CONFIG_KEY)


def rank_settings(spark: SparkSession, data: Tables) -> DataFrame:
    """Rank each sweep's configurations by mean validation accuracy and flag the best one."""
    sweeps = read_trials(spark, data, "sweep").withColumnRenamed(
        "validation_accuracy", "accuracy"
    )
    return trials.rank_settings(sweeps, "study_id", list(NETWORK_GRID))


def pending_trials(spark: SparkSession, data: Tables, runs: int = 10) -> DataFrame:
    """Return the trials each sweep still needs to run after interruptions and failures."""
    trial_log = read_table(spark, data, "trial_log").withColumnRenamed(
        "validation_accuracy", "accuracy"
    )
    sweep_ids = (
        trial_log.filter(F.col("study_kind") == "sweep").select("study_id").distinct()
    )
    return trials.pending_trials(trial_log, sweep_ids, NETWORK_GRID, runs)
