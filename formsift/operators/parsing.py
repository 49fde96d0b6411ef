"""Row-level parsers that derive numeric and flag columns from free-text, checkbox and ordinal answers.

All parsers are stateless and shuffle-free, so they also work on streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions import text
from formsift.functions.keywords import find_keyword_indices
from formsift.functions.numbers import (
    extract_counts,
    extract_prices,
    repair_date_range,
    top_two_mean,
    top_two_range,
    words_to_digits,
)
from formsift.functions.vectors import multi_hot
from formsift.questionnaire import LOWER_BOUND_PHRASES, UPPER_BOUND_PHRASES


def convert_number_words(rows: DataFrame, text_cols: Mapping[str, Column]) -> DataFrame:
    """Add each named column in ``text_cols``, lowercased and with number words converted to digits."""
    lowercased_df = rows.withColumns(
        {name: text.lowercase(answer) for name, answer in text_cols.items()}
    )
    return lowercased_df.withColumns(
        {name: words_to_digits(F.col(name)) for name in text_cols}
    )


def normalize_quantities(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<column>_text`` for each column, restoring ranges misread as dates and converting number words to digits."""
    return convert_number_words(
        rows, {f"{column}_text": repair_date_range(F.col(column)) for column in columns}
    )


def parse_quantities(
    rows: DataFrame, extractors: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Parse each column with its number extractor, adding ``<column>_text``, ``_numbers``, ``_avg`` and ``_range``."""
    number_cols = {
        f"{column}_numbers": extract(F.col(f"{column}_text"))
        for column, extract in extractors.items()
    }
    summary_cols = {
        f"{column}_{suffix}": summarize(F.col(f"{column}_numbers"))
        for column in extractors
        for suffix, summarize in (("avg", top_two_mean), ("range", top_two_range))
    }
    return (
        normalize_quantities(rows, extractors)
        .withColumns(number_cols)
        .withColumns(summary_cols)
    )


def parse_count(rows: DataFrame, column: str) -> DataFrame:
    """Apply ``parse_quantities`` to a single column of counts."""
    return parse_quantities(rows, {column: extract_counts})


def parse_price(rows: DataFrame, column: str, vague: bool = True) -> DataFrame:
    """Apply ``parse_quantities`` to a single column of prices."""
    return parse_quantities(rows, {column: partial(extract_prices, vague=vague)})


def add_bound_flags(rows: DataFrame, column: str) -> DataFrame:
    """Add ``min_ingredient`` and ``max_ingredient`` flags for answers that state a lower or an upper bound."""
    answer = F.col(column)
    return rows.withColumns(
        {
            "min_ingredient": text.contains_any(answer, LOWER_BOUND_PHRASES),
            "max_ingredient": text.contains_any(answer, UPPER_BOUND_PHRASES),
        }
    )


def add_checkbox_flags(
    rows: DataFrame, column: str, options: Sequence[str], output_col: str | None = None
) -> DataFrame:
    """Add a multi-hot array (``<column>_flags`` by default) of the options found in the answer."""
    answer = F.col(column)
    return rows.withColumn(
        output_col or f"{column}_flags",
        F.array(*[text.contains_flag(answer, option) for option in options]),
    )


def add_keyword_flags(
    rows: DataFrame,
    column: str,
    keywords: Sequence[str],
    lowercase: bool = False,
    output_col: str | None = None,
) -> DataFrame:
    """Add a multi-hot array (``<column>_flags`` by default) of the keywords found in the answer.

    ``lowercase`` applies only to the answer; keywords are always matched as given.
    """
    output_col = output_col or f"{column}_flags"
    answer = text.lowercase(F.col(column)) if lowercase else F.col(column)
    hits_df = rows.withColumn(output_col, find_keyword_indices(answer, keywords))
    return hits_df.withColumn(output_col, multi_hot(F.col(output_col), len(keywords)))


def ordinal_encode(
    rows: DataFrame, column: str, levels: Sequence[str], default: int = 0
) -> DataFrame:
    """Add ``<column>_level``: the answer's index in ``levels``, or ``default`` if there is no match."""
    return rows.withColumn(
        f"{column}_level", text.ordinal_level(F.col(column), levels, default)
    )
