"""Data profiling queries for answer distributions, parse outcomes and keyword coverage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal
from formsift.functions.numbers import (
    classify_count_text,
    extract_counts,
    extract_prices,
    classify_price_text,
)
from formsift.functions.text import fill_blank, is_blank, is_one_of, lowercase, tokenize
from formsift.functions.vectors import entries
from formsift.operators.features import normalize_answer, featurize_responses
from formsift.operators.labels import filter_labelled
from formsift.operators.parsing import normalize_quantities, parse_quantities
from formsift.operators.statistics import (
    QUARTILES,
    box_stats,
    stack,
    top_per_group,
    value_counts,
)
from formsift.plans.shared import load_feature_space, read_stop_words
from formsift.questionnaire import DICTIONARY_QUESTIONS, QUESTIONS
from formsift.sources.tables import (
    Tables,
    read_responses,
    read_table,
    create_small_table,
)

# Sketch sizes and their error bounds.
QUANTILE_ACCURACY = 1_000  # rank error is at most 0.1% of the number of values
DISTINCT_BITS = 14  # distinct counts have a standard error of 0.8%
TRACKED_ANSWERS = 4_096  # frequency error is at most 0.1% of the number of answers

# Minimum estimated share to report an answer as dominant, set low enough that a true share of 1% is never missed.
DOMINANT_SHARE = 0.0075


def _unpivot_answers(
    responses: DataFrame, answers: Mapping[str, Column] | None = None
) -> DataFrame:
    return stack(
        responses,
        answers or {question: F.col(question) for question in QUESTIONS},
        "question",
        "answer",
    )


def _fill_missing_questions(summary: DataFrame, *counts: str) -> DataFrame:
    """Add a row for each question missing from the summary, and fill nulls in the ``counts`` columns with 0."""
    questions = create_small_table(
        summary.sparkSession, zip(QUESTIONS), "question string"
    )
    return questions.join(summary, "question", "left").fillna(0, list(counts))


def answer_value_counts(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the occurrences of each answer per question. Movie and drink answers are lowercased first."""
    answers = {question: normalize_answer(question) for question in QUESTIONS}
    return value_counts(
        _unpivot_answers(read_table(spark, data, "responses"), answers),
        "answer",
        ["question"],
    )


def answer_profile(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute the null, blank and distinct answer counts and the maximum answer length per question."""
    answer, count = F.col("answer"), F.col("count")
    answer_counts = (
        _unpivot_answers(read_table(spark, data, "responses"))
        .groupBy("question", "answer")
        .count()
    )
    profile = answer_counts.groupBy("question").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(answer.isNull(), count)).alias("n_null"),
        F.sum(F.when(is_blank(answer), count)).alias("n_blank"),
        F.count(answer).alias("n_distinct"),
        F.max(F.length(answer)).alias("max_length"),
    )
    return _fill_missing_questions(profile, "n_rows", "n_null", "n_blank", "n_distinct")


def respondent_id_audit(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the responses, distinct labels and duplicates per respondent id, showing that ids are not unique.

    The first aggregation groups by the full response to avoid skew when many people share a login.
    """

    def build_aggregations(*columns: str) -> list[Column]:
        return [
            *[F.sum(column).alias(column) for column in columns],
            F.min("first_row_id").alias("first_row_id"),
        ]

    return (
        read_table(spark, data, "responses")
        .filter(F.col("id").isNotNull())
        .groupBy("id", "label", *QUESTIONS)
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - 1).alias("n_repeats"),
            F.min("row_id").alias("first_row_id"),
        )
        .groupBy("id")
        .agg(
            F.count_distinct("label").alias("n_labels"),
            *build_aggregations("n_rows", "n_repeats"),
        )
        .select("id", "n_rows", "n_labels", "n_repeats", "first_row_id")
    )


def _read_measures(spark: SparkSession, data: Tables) -> DataFrame:
    parsed = parse_quantities(
        filter_labelled(read_responses(spark, data)),
        {"q2": extract_counts, "q4": extract_prices},
    )
    return stack(
        parsed,
        {name: F.col(name) for name in ("q2_avg", "q4_avg")},
        "measure",
        "value",
        ["label"],
    )


def label_box_stats(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute box-plot statistics of the reported ingredient counts and prices per label."""
    return box_stats(_read_measures(spark, data), "value", ["label", "measure"])


def label_quartiles_approx(spark: SparkSession, data: Tables) -> DataFrame:
    """Approximate the quartiles of ``label_box_stats`` in a single pass with a bounded-size sketch."""
    sketches = (
        _read_measures(spark, data)
        .groupBy("label", "measure")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", list(QUARTILES), QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    estimates = sketches.select(
        "*", F.posexplode("estimates").alias("position", "estimate")
    )
    fraction = nested_literal(QUARTILES, "array<double>")[F.col("position")]
    return estimates.select(
        "label", "measure", fraction.alias("fraction"), "n_values", "estimate"
    )


def distinct_counts_approx(spark: SparkSession, data: Tables) -> DataFrame:
    """Estimate the answer cardinality and vocabulary size per question, to size a text model before building it."""
    stop_words = read_stop_words(spark, data)
    answer, token = F.col("answer"), F.col("token")
    # Hash the answers because the sketch skips empty strings, and to avoid copying the full answer to every token row.
    hashed = _unpivot_answers(read_responses(spark, data)).select(
        "question",
        F.when(answer.isNotNull(), F.xxhash64(answer)).alias("hash"),
        tokenize(fill_blank(answer)).alias("tokens"),
    )
    tokens = hashed.select(
        "question", "hash", F.posexplode_outer("tokens").alias("position", "token")
    )
    answer_hash = F.when(F.zeroifnull("position") == 0, F.col("hash"))

    def estimate_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, DISTINCT_BITS))

    counts = {
        "n_answers": F.count(answer_hash),
        "distinct_answers": estimate_distinct(answer_hash),
        "distinct_tokens": estimate_distinct(
            F.when(~is_one_of(token, stop_words), token)
        ),
    }
    summary = tokens.groupBy("question").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return _fill_missing_questions(summary, *counts)


def frequent_answers_approx(spark: SparkSession, data: Tables) -> DataFrame:
    """Find free-text answers that make up about 1% or more of their question's answers, using a top-k sketch."""
    free_text = {
        question: lowercase(F.col(question)) for question in ("q2", "q4", "q5", "q6")
    }
    top_k = F.call_function(
        "approx_top_k", "answer", F.lit(int(2 / DOMINANT_SHARE)), F.lit(TRACKED_ANSWERS)
    )
    return (
        _unpivot_answers(read_table(spark, data, "responses"), free_text)
        .filter(F.col("answer").isNotNull())
        .groupBy("question")
        .agg(F.count("*").alias("n_answers"), top_k.alias("top"))
        .select(
            "question", "n_answers", F.inline("top").alias("answer", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= DOMINANT_SHARE * F.col("n_answers"))
        .select("question", "answer", "n_answers", "estimated_rows")
    )


def parse_outcomes(spark: SparkSession, data: Tables) -> DataFrame:
    """Count, per label, how often the count and price parsers found digits or fell back to a heuristic."""
    normalized = normalize_quantities(
        filter_labelled(read_responses(spark, data)), ["q2", "q4"]
    )
    outcomes = {
        "q2": classify_count_text(F.col("q2_text")),
        "q4": classify_price_text(F.col("q4_text")),
    }
    counts = value_counts(
        stack(normalized, outcomes, "question", "outcome", ["label"]),
        "outcome",
        ["label", "question"],
    )
    return counts.withColumn(
        "share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("label", "question")),
    )


def feature_means_by_label(spark: SparkSession, data: Tables) -> DataFrame:
    """Compare each feature's mean per label with its mean over all other labels, to find discriminative features."""
    space = load_feature_space(spark, data)
    keys = ["label", "feature_index"]
    features = featurize_responses(
        filter_labelled(read_responses(spark, data)), space, ["label"]
    )
    exploded = features.select("label", entries(F.col("features")))
    sums = exploded.groupBy(keys).agg(
        F.sum("value").alias("total"),
        F.count_if(F.col("value").isNull()).alias("n_gaps"),
    )
    label_counts = (
        filter_labelled(read_table(spark, data, "responses")).groupBy("label").count()
    )
    feature_index = F.explode(F.sequence(F.lit(0), F.lit(space.size - 1)))
    stats = label_counts.withColumn("feature_index", feature_index).join(
        sums, keys, "left"
    )
    stats = stats.withColumns(
        {
            "n_values": F.col("count") - F.zeroifnull("n_gaps"),
            "total": F.zeroifnull("total"),
        }
    )

    def sum_other_labels(column: str) -> Column:
        # Subtracting a label's sum from the grand total would lose floating-point precision on a large outlier.
        window = Window.partitionBy("feature_index").rowsBetween(
            Window.unboundedPreceding, -1
        )
        before, after = (
            F.sum(column).over(window.orderBy(order))
            for order in (F.asc("label"), F.desc("label"))
        )
        return F.zeroifnull(before) + F.zeroifnull(after)

    return stats.select(
        "label",
        F.col("feature_index").cast("bigint"),
        "n_values",
        F.try_divide("total", "n_values").alias("mean_in_label"),
        F.try_divide(sum_other_labels("total"), sum_other_labels("n_values")).alias(
            "mean_in_others"
        ),
    )


def keyword_coverage(spark: SparkSession, data: Tables) -> DataFrame:
    """Count each keyword's total hits and sole hits in its list, to find unused, redundant and duplicate entries."""
    space = load_feature_space(spark, data)
    hits_by_list = F.explode(
        F.array(*(f"{name}_hits" for name in DICTIONARY_QUESTIONS))
    )
    hits = space.with_hits(read_responses(spark, data)).select(
        hits_by_list.alias("hits")
    )
    counts = (
        hits.select(
            F.explode("hits").alias("feature_index"), F.size("hits").alias("n_found")
        )
        .groupBy("feature_index")
        .agg(
            F.count("*").alias("n_hits"),
            F.count_if(F.col("n_found") == 1).alias("n_sole_hits"),
        )
    )
    keywords = space.catalog().filter(F.col("block").isin(*DICTIONARY_QUESTIONS))
    return keywords.join(counts, "feature_index", "left").select(
        F.col("block").alias("dictionary"),
        "pos",
        F.col("name").alias("keyword"),
        F.zeroifnull("n_hits").alias("n_hits"),
        F.zeroifnull("n_sole_hits").alias("n_sole_hits"),
        (F.col("pos") > F.min("pos").over(Window.partitionBy("block", "name"))).alias(
            "is_repeat"
        ),
    )


def top_unmatched_answers(spark: SparkSession, data: Tables, k: int = 50) -> DataFrame:
    """Return the most frequent movie and drink answers that match no keyword, as candidates for the lists."""
    text_columns = {
        name: normalize_answer(DICTIONARY_QUESTIONS[name])
        for name in ("movie", "drink")
    }
    answers = stack(
        read_responses(spark, data), text_columns, "dictionary", "text"
    ).filter(~is_blank(F.col("text")))
    counts = load_feature_space(spark, data).lists.unmatched(
        value_counts(answers, "text", ["dictionary"])
    )
    top_answers = top_per_group(counts, ["dictionary"], [F.desc("n_rows"), "text"], k)
    return top_answers.select(
        "dictionary", "place", F.col("text").alias("answer"), "n_rows"
    )
