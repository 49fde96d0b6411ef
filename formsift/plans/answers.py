"""Per-step queries that show the output of each parser and imputer on the raw responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.numbers import NO_NUMBER, classify_price_text, repair_date_range
from formsift.functions.vectors import multi_hot
from formsift.operators import cleaning, parsing
from formsift.operators.features import normalize_answer, search_text_columns
from formsift.operators.statistics import stack
from formsift.plans.shared import load_feature_space, drop_rare_movies
from formsift.questionnaire import HOT_SAUCE_LEVELS, PEOPLE, QUESTIONS, SETTINGS
from formsift.sources.outputs import materialize
from formsift.sources.tables import Tables, read_responses, read_table


def repair_date_ranges(spark: SparkSession, data: Tables) -> DataFrame:
    """Restore numeric ranges that a spreadsheet converted to dates in the count and price answers."""
    repaired = [
        repair_date_range(F.col(question)).alias(f"{question}_repaired")
        for question in ("q2", "q4")
    ]
    return read_table(spark, data, "responses").select("row_id", *repaired)


def number_words_to_digits(spark: SparkSession, data: Tables) -> DataFrame:
    """Lowercase the count and price answers and convert number words to digits."""
    text_columns = {"q2_text": F.col("q2"), "q4_text": F.col("q4")}
    return parsing.convert_number_words(
        read_responses(spark, data), text_columns
    ).select("row_id", *text_columns)


def parse_ingredient_counts(spark: SparkSession, data: Tables) -> DataFrame:
    """Extract the numbers from each ingredient answer, with their average and range."""
    counts = parsing.parse_count(read_responses(spark, data), "q2")
    return counts.select(
        "row_id", F.col("q2_numbers").alias("numbers"), "q2_avg", "q2_range"
    )


def parse_prices(spark: SparkSession, data: Tables) -> DataFrame:
    """Extract the amounts from each price answer, with their average, range and average excluding vague terms."""
    prices = parsing.parse_price(read_responses(spark, data), "q4")
    plain_avg = F.when(
        classify_price_text(F.col("q4_text")) == "vague", NO_NUMBER
    ).otherwise(F.col("q4_avg"))
    numbers = F.col("q4_numbers").alias("numbers")
    return prices.select(
        "row_id", numbers, "q4_avg", "q4_range", plain_avg.alias("q4_plain_avg")
    )


def bound_flags(spark: SparkSession, data: Tables) -> DataFrame:
    """Flag whether each ingredient answer states a lower bound and whether it states an upper bound."""
    flagged = parsing.add_bound_flags(read_table(spark, data, "responses"), "q2")
    return flagged.select("row_id", "min_ingredient", "max_ingredient")


def checkbox_flags(spark: SparkSession, data: Tables) -> DataFrame:
    """Multi-hot encode the two multi-select answers."""
    flagged = parsing.add_checkbox_flags(
        read_table(spark, data, "responses"), "q3", SETTINGS, "setting_flags"
    )
    return parsing.add_checkbox_flags(flagged, "q7", PEOPLE, "people_flags").select(
        "row_id", "setting_flags", "people_flags"
    )


def keyword_flags(spark: SparkSession, data: Tables) -> DataFrame:
    """Multi-hot encode the ingredient, movie and drink keywords that each response mentions."""
    lists = load_feature_space(spark, data).lists
    hits = lists.with_hits(
        read_responses(spark, data),
        search_text_columns(),
        dict.fromkeys(lists.sizes, 0),
    )
    flags = [
        multi_hot(F.col(f"{name}_hits"), size).alias(f"{name}_flags")
        for name, size in lists.sizes.items()
    ]
    return hits.select("row_id", *flags)


def hot_sauce_levels(spark: SparkSession, data: Tables) -> DataFrame:
    """Ordinal-encode the hot-sauce choice from 0 to 4. Unrecognized values map to 0."""
    levels = parsing.ordinal_encode(
        read_table(spark, data, "responses"), "q8", HOT_SAUCE_LEVELS
    )
    return levels.select("row_id", "q8_level")


def fill_blank_answers(spark: SparkSession, data: Tables) -> DataFrame:
    """Replace null and blank answers with a placeholder token, so that a skipped question becomes a signal."""
    return cleaning.fill_text(read_table(spark, data, "responses"), QUESTIONS).select(
        "row_id", *QUESTIONS
    )


def coerce_numeric_answers(spark: SparkSession, data: Tables) -> DataFrame:
    """Cast the rating, count and price answers to numbers, with non-numeric answers set to 0 in ``filled``."""
    numeric_columns = {question: F.col(question) for question in ("q1", "q2", "q4")}
    answers = stack(
        read_responses(spark, data), numeric_columns, "question", "parsed", ["row_id"]
    )
    return (
        cleaning.coerce_numeric(answers, ["parsed"])
        .withColumn("filled", F.col("parsed"))
        .fillna(0, ["filled"])
    )


def impute_median(spark: SparkSession, data: Tables) -> DataFrame:
    """Impute missing ratings and parsed counts with the median, and count the missing values per row."""
    columns = ("q1_number", "q2_avg", "q2_range")
    parsed = parsing.parse_count(read_responses(spark, data), "q2").withColumnRenamed(
        "q1", "q1_number"
    )
    numbers = materialize(
        cleaning.coerce_numeric(parsed, ["q1_number"]).select("row_id", *columns)
    )
    n_missing = sum(F.col(column).isNull().cast("int") for column in columns)
    return cleaning.impute_median(numbers.withColumn("n_missing", n_missing), columns)


def impute_mode(spark: SparkSession, data: Tables) -> DataFrame:
    """Impute missing answers with the mode of each question."""
    return cleaning.impute_mode(
        read_table(spark, data, "responses").select("row_id", *QUESTIONS), QUESTIONS
    )


def drop_rare_movie_answers(spark: SparkSession, data: Tables) -> DataFrame:
    """Drop responses whose movie answer occurs only once."""
    filtered = drop_rare_movies(read_table(spark, data, "responses"))
    return filtered.select("row_id", normalize_answer("q5").alias("movie"), "label")
