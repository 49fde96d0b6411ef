"""Classification metrics, computed from the ``label`` and ``predicted`` columns.

Each metric first aggregates the rows to a few counts per group, so it scales to any number of rows per class or model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.literals import index_to_name, name_to_index
from formsift.functions.vectors import argmax, is_finite_vector, softmax
from formsift.operators.sizing import collect_at_most
from formsift.operators.statistics import stack

# Probabilities are clipped to this minimum so that a confident misclassification has a finite loss.
PROBABILITY_FLOOR = 1e-15

# A comparison produces one row per pair of models, so the number of models must be bounded.
MAX_MODELS = 500

_SCORES = ("precision", "recall", "f1")


def predict_from_logits(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``probabilities``, ``predicted_index`` and ``predicted``; null unless each class has a finite logit."""
    logits = F.col("logits")
    return (
        df.withColumn("logits", F.when(is_finite_vector(logits, len(classes)), logits))
        .withColumns(
            {"probabilities": softmax(logits), "predicted_index": argmax(logits)}
        )
        .withColumn("predicted", index_to_name(classes, F.col("predicted_index")))
    )


def _is_correct() -> Column:
    """Return whether the prediction matches the label, or null if either is missing."""
    return F.col("label") == F.col("predicted")


def _confusion_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts_df = df.groupBy(*group_cols, "label", "predicted").agg(
        F.count(_is_correct()).alias("n_rows")
    )
    return counts_df.filter(F.col("n_rows") > 0)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def accuracy(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy per group. Rows missing a label or prediction are only counted in ``n_skipped``."""
    counts_df = df.groupBy(*group_cols).agg(
        F.count(_is_correct()).alias("n_rows"),
        F.count_if(_is_correct().isNull()).alias("n_skipped"),
        F.count_if(_is_correct()).alias("n_correct"),
    )
    return counts_df.withColumn("accuracy", F.try_divide("n_correct", "n_rows"))


def confusion_matrix(
    df: DataFrame, classes: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_rows`` for each label and predicted class in ``classes``, with its ``share`` of that label's rows."""
    class_counts = [
        F.sum(F.when(F.col("predicted") == name, F.col("n_rows")).otherwise(0))
        for name in classes
    ]
    wide_df = (
        _confusion_counts(df, group_cols)
        .groupBy(*group_cols, "label")
        .agg(F.array(*class_counts).alias("cells"), F.sum("n_rows").alias("total"))
    )
    cells = {name: F.col("cells")[index] for index, name in enumerate(classes)}
    matrix_df = stack(
        wide_df, cells, "predicted", "n_rows", [*group_cols, "label", "total"]
    )
    return matrix_df.withColumn("share", F.col("n_rows") / F.col("total")).drop("total")


def classification_report(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per ``subject``: each class, 'accuracy', 'macro avg', 'weighted avg'."""
    n_rows = F.col("n_rows")
    support = F.col("support")
    n_correct = F.col("n_correct")
    class_cols = {"label": F.col("label"), "predicted": F.col("predicted")}
    counts_df = _confusion_counts(df, group_cols).withColumn("correct", _is_correct())
    counts_df = stack(
        counts_df, class_cols, "side", "subject", [*group_cols, "correct", "n_rows"]
    )
    is_label = F.col("side") == "label"
    per_class_df = counts_df.groupBy(*group_cols, "subject").agg(
        F.sum(F.when(is_label, n_rows).otherwise(0)).alias("support"),
        F.sum(F.when(~is_label, n_rows).otherwise(0)).alias("n_predicted"),
        F.sum(F.when(is_label & F.col("correct"), n_rows).otherwise(0)).alias(
            "n_correct"
        ),
    )
    per_class_df = per_class_df.withColumns(
        {
            "precision": _safe_divide(n_correct, F.col("n_predicted")),
            "recall": _safe_divide(n_correct, support),
            "f1": _safe_divide(2 * n_correct, support + F.col("n_predicted")),
        }
    )

    # Grouping sets produce the per-class rows and the three summary rows in a single aggregation.
    def make_report_row(subject: Column, scores: Sequence[Column]) -> Column:
        return F.struct(
            subject.alias("subject"),
            *[score.alias(name) for score, name in zip(scores, _SCORES)],
        )

    mean_scores = [F.avg(score) for score in _SCORES]
    summary_rows = F.array(
        make_report_row(
            F.lit("accuracy"),
            [_safe_divide(F.sum(n_correct), F.sum(support))] * len(_SCORES),
        ),
        make_report_row(F.lit("macro avg"), mean_scores),
        make_report_row(
            F.lit("weighted avg"),
            [
                _safe_divide(F.sum(support * F.col(score)), F.sum(support))
                for score in _SCORES
            ],
        ),
    )
    report_rows = F.when(F.grouping("subject") == 1, summary_rows).otherwise(
        F.array(make_report_row(F.col("subject"), mean_scores))
    )
    grouped = per_class_df.groupingSets(
        [[*group_cols, "subject"], list(group_cols)], *group_cols, "subject"
    )
    return grouped.agg(
        report_rows.alias("lines"), F.sum(support).alias("support")
    ).select(*group_cols, F.inline("lines"), "support")


def label_probability(classes: Sequence[str]) -> Column:
    """Return the predicted probability of the true label, or null if the label is not in ``classes``."""
    return F.get("probabilities", name_to_index(classes, F.col("label")))


def log_loss(probability: Column) -> Column:
    """Compute the per-row cross-entropy loss, propagating nulls."""
    return -F.log(
        F.when(probability < PROBABILITY_FLOOR, PROBABILITY_FLOOR).otherwise(
            probability
        )
    )


def cross_entropy(
    df: DataFrame, classes: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mean_loss`` and the number of clipped probabilities per group, omitting groups with no scored rows."""
    probability = F.col("probability")
    losses_df = (
        df.select(*group_cols, label_probability(classes).alias("probability"))
        .groupBy(*group_cols)
        .agg(
            F.count(probability).alias("n_rows"),
            F.count_if(probability < PROBABILITY_FLOOR).alias("n_floored"),
            F.avg(log_loss(probability)).alias("mean_loss"),
        )
    )
    return losses_df.filter(F.col("n_rows") > 0)


def paired_accuracy(df: DataFrame, key: str, recency_col: str) -> DataFrame:
    """Compare each pair of ``model`` values on the keys both have scored, using each model's latest prediction.

    Each key is reduced to an array with one outcome per model, and identical arrays are counted.
    Model pairs are generated from those counts, which avoids a self-join on the input rows.
    """
    models = sorted(
        row.model
        for row in collect_at_most(df.select("model").distinct(), MAX_MODELS, "models")
    )
    outcome = 2 * F.col("predicted_index") + _is_correct().cast("int")
    outcomes_df = df.select(
        key,
        recency_col,
        name_to_index(models, F.col("model")).alias("slot"),
        outcome.alias("outcome"),
    )
    latest_outcomes = [
        F.max_by(
            "outcome",
            F.when(
                (F.col("slot") == model_index) & F.col("outcome").isNotNull(),
                F.col(recency_col),
            ),
        )
        for model_index in range(max(len(models), 1))
    ]
    patterns_df = (
        outcomes_df.groupBy(key)
        .agg(F.array(*latest_outcomes).alias("pattern"))
        .groupBy("pattern")
        .count()
    )

    a, b = F.col("a"), F.col("b")
    pairs_df = (
        patterns_df.select("*", F.posexplode("pattern").alias("slot_a", "a"))
        .select("*", F.posexplode("pattern").alias("slot_b", "b"))
        .filter((F.col("slot_a") < F.col("slot_b")) & a.isNotNull() & b.isNotNull())
    )
    a_correct, b_correct = a % 2 == 1, b % 2 == 1

    def count_keys_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return pairs_df.groupBy(
        *[
            index_to_name(models, F.col(f"slot_{side}")).alias(f"model_{side}")
            for side in "ab"
        ]
    ).agg(
        F.sum("count").alias("n_shared"),
        count_keys_if(F.floor(a / 2) == F.floor(b / 2)).alias("n_same_prediction"),
        count_keys_if(a_correct & b_correct).alias("n_both_correct"),
        count_keys_if(a_correct & ~b_correct).alias("n_only_a_correct"),
        count_keys_if(~a_correct & b_correct).alias("n_only_b_correct"),
        (count_keys_if(a_correct) / F.sum("count")).alias("accuracy_a"),
        (count_keys_if(b_correct) / F.sum("count")).alias("accuracy_b"),
    )
