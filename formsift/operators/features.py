"""Feature engineering: the feature vector layout and feature extraction from survey responses."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal
from formsift.functions.numbers import (
    extract_counts,
    extract_prices,
    finite_or_null,
    field_to_double,
)
from formsift.functions.text import (
    contains_any,
    contains_flag,
    lowercase,
    ordinal_level,
)
from formsift.functions.vectors import (
    entries,
    map_values,
    sparse_vector,
    to_dense,
    to_sparse,
)
from formsift.operators.keyword_lists import keyword_lists
from formsift.operators.parsing import parse_quantities
from formsift.operators.sizing import ONE_TASK_ROWS, MeasuredTable, measure
from formsift.questionnaire import (
    CASE_INSENSITIVE_QUESTIONS,
    DICTIONARY_QUESTIONS,
    HOT_SAUCE_LEVELS,
    LOWER_BOUND_PHRASES,
    PEOPLE,
    SETTINGS,
    UPPER_BOUND_PHRASES,
)
from formsift.sources.outputs import Version
from formsift.sources.tables import create_small_table


class FeatureBlock(NamedTuple):
    """Contiguous features from one question. If ``features`` is empty, the keyword list named ``name`` is used."""

    name: str
    question: str
    features: Sequence[str] = ()


# The blocks of the feature vector, in order.
FEATURE_BLOCKS = (
    FeatureBlock("count", "q2", ("Q2avg", "Q2range")),
    FeatureBlock("price", "q4", ("Q4avg", "Q4range")),
    FeatureBlock("ingredient", "q2"),
    FeatureBlock("bound", "q2", ("min_ingredient", "max_ingredient")),
    FeatureBlock("setting", "q3", SETTINGS),
    FeatureBlock("movie", "q5"),
    FeatureBlock("drink", "q6"),
    FeatureBlock("people", "q7", PEOPLE),
    FeatureBlock("hot_sauce", "q8", ("Q8number",)),
)


def normalize_answer(question: str) -> Column:
    """Normalize an answer for counting and matching by lowercasing it if the question is case-insensitive."""
    return (
        lowercase(F.col(question))
        if question in CASE_INSENSITIVE_QUESTIONS
        else F.col(question)
    )


def search_text_columns() -> dict[str, Column]:
    """Map each dictionary to the text column that its keywords are matched against."""
    return {
        dictionary: normalize_answer(question)
        for dictionary, question in DICTIONARY_QUESTIONS.items()
    }


class FeatureSpace:
    """The feature vector's size and layout, defined by a table of ``dictionary``, ``pos`` and ``keyword``.

    Attributes:
        lists: The keyword lists, which may have any length.
        starts: The index of each block's first feature.
        size: The number of features.
    """

    def __init__(self, keywords_df: DataFrame):
        self.lists = keyword_lists(keywords_df, list(DICTIONARY_QUESTIONS))
        self.starts, self.size = {}, 0
        for block in FEATURE_BLOCKS:
            self.starts[block.name] = self.size
            self.size = self.indices(block).stop

    def indices(self, block: FeatureBlock) -> range:
        """Return the range of feature indices for a block."""
        start = self.starts[block.name]
        return range(
            start, start + (len(block.features) or self.lists.sizes[block.name])
        )

    @classmethod
    def load(cls, version: Version) -> "FeatureSpace":
        """Load a feature space written by ``save``."""
        return cls(
            version.read("feature_names").withColumnsRenamed(
                {"block": "dictionary", "name": "keyword"}
            )
        )

    def save(self, version: Version) -> None:
        """Write the catalog to the ``feature_names`` table."""
        catalog_df = self.catalog().coalesce(math.ceil(self.size / ONE_TASK_ROWS))
        version.write("feature_names", catalog_df.sortWithinPartitions("feature_index"))

    def catalog(self) -> DataFrame:
        """Return one row per feature, with ``feature_index``, ``name``, ``question``, ``block`` and ``pos``."""
        static_rows = [
            (block.name, pos, name, pos)
            for block in FEATURE_BLOCKS
            for pos, name in enumerate(block.features)
        ]
        keywords_df = self.lists.entries
        static_df = create_small_table(
            keywords_df.sparkSession,
            static_rows,
            "block string, pos bigint, name string, place int",
        )
        offset = nested_literal(self.starts, "map<string,bigint>")[F.col("block")]
        question = nested_literal(
            {block.name: block.question for block in FEATURE_BLOCKS},
            "map<string,string>",
        )[F.col("block")]
        index = (offset + F.col("place")).alias("feature_index")
        return static_df.union(keywords_df).select(
            index, "name", question.alias("question"), "block", "pos"
        )

    def with_hits(self, responses_df: DataFrame) -> DataFrame:
        """Add ``<dictionary>_hits``: the sorted feature indices of the keywords matched in each response."""
        return self.lists.with_hits(responses_df, search_text_columns(), self.starts)


def featurize_responses(
    responses_df: DataFrame,
    space: FeatureSpace,
    keep: Sequence[str],
    vague: bool = True,
) -> DataFrame:
    """Return the ``keep`` columns and a sparse ``features`` vector for each response.

    The two count features are null when q2 is missing. If ``vague`` is set, words such as "few" are
    parsed as prices. This uses only projections, with no Python UDFs, unless long keyword lists require a join.
    """

    def flags_to_indices(block: str, flags: Iterable[Column]) -> list[Column]:
        return [
            F.array_repeat(F.lit(index), flag)
            for index, flag in enumerate(flags, space.starts[block])
        ]

    flag_indices = F.concat(
        "ingredient_hits",
        *flags_to_indices(
            "bound",
            map(
                partial(contains_any, F.col("q2")),
                (LOWER_BOUND_PHRASES, UPPER_BOUND_PHRASES),
            ),
        ),
        *flags_to_indices(
            "setting", map(partial(contains_flag, F.col("q3")), SETTINGS)
        ),
        "movie_hits",
        "drink_hits",
        *flags_to_indices("people", map(partial(contains_flag, F.col("q7")), PEOPLE)),
    )
    level = ordinal_level(F.col("q8"), HOT_SAUCE_LEVELS)
    flagged_df = space.with_hits(responses_df).withColumns(
        {"set_flags": flag_indices, "level": level}
    )
    parsed_df = parse_quantities(
        flagged_df, {"q2": extract_counts, "q4": partial(extract_prices, vague=vague)}
    )
    indices = F.concat(
        nested_literal([0, 1, 2, 3], "array<int>"),
        "set_flags",
        F.array(F.lit(space.starts["hot_sauce"])),
    )
    values = F.concat(
        F.array("q2_avg", "q2_range", "q4_avg", "q4_range"),
        F.array_repeat(F.lit(1.0), F.size("set_flags")),
        F.array("level"),
    )
    return parsed_df.select(*keep, sparse_vector(indices, values).alias("features"))


def build_forest_features(
    responses_df: DataFrame, space: FeatureSpace, keep: Sequence[str]
) -> DataFrame:
    """Build feature vectors for forest models, ignoring vague price words and filling nulls with 0."""
    imputed = map_values(F.col("features"), lambda value: F.coalesce(value, F.lit(0.0)))
    return featurize_responses(responses_df, space, keep, vague=False).withColumn(
        "features", imputed
    )


def assemble_features(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Retain the ``keep`` columns and assemble the rest, in order, into a sparse ``features`` vector.

    Strings that are not plain numbers become null.
    """
    values = F.array(
        *[field_to_double(field) for field in df.schema if field.name not in keep]
    )
    return df.select(*keep, values.alias("features")).withColumn(
        "features", to_sparse(F.col("features"))
    )


def feature_histogram(df: DataFrame, n_rows: int) -> MeasuredTable:
    """Count ``n_rows`` by ``feature_index`` and ``value``, including nulls and implicit zeros.

    Features with no stored entry in any row are omitted.
    """
    grouped = df.select(entries(F.col("features"))).groupBy("feature_index", "value")
    counts = measure(grouped.agg(F.count("*").alias("n_rows")))
    zeros_df = (
        counts.gathered()
        .groupBy("feature_index")
        .agg(F.lit(0.0), n_rows - F.sum("n_rows"))
    )
    return replace(
        counts, table=counts.table.union(zeros_df).filter(F.col("n_rows") > 0)
    )


def filter_finite_values(histogram: MeasuredTable) -> MeasuredTable:
    """Drop null, infinite and NaN values from a histogram."""
    return replace(
        histogram,
        table=histogram.table.filter(finite_or_null(F.col("value")).isNotNull()),
    )


def with_dense_features(df: DataFrame, size: int) -> DataFrame:
    """Convert the sparse ``features`` column to a dense array of ``size`` doubles."""
    return df.withColumn("features", to_dense(F.col("features"), size))
