"""Match answers against ordered keyword lists of any length.

Short lists are inlined as patterns in the query plan, which avoids a shuffle and supports streaming. Long lists stay in
a table that is joined to the deduplicated answers, so each distinct answer is searched once. Both give the same matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions.keywords import has_keyword, find_keyword_indices
from formsift.functions.literals import nested_literal
from formsift.operators.ordering import add_row_numbers
from formsift.operators.sizing import skew_safe_left_join, measure
from formsift.operators.statistics import stack, value_counts
from formsift.operators.substrings import substring_join
from formsift.sources.outputs import materialize

# Maximum total number of keywords to collect to the driver and inline as patterns.
MAX_PATTERN_KEYWORDS = 20_000


class KeywordPatterns:
    """Keyword lists small enough to inline in the query plan.

    Attributes:
        entries: A table of ``dictionary``, ``pos``, ``keyword`` and ``place``, the zero-based index within the list.
        sizes: The length of each list.
        keywords: The keywords of each list, in order.
    """

    def __init__(self, keywords_df: DataFrame, keywords: Mapping[str, list[str]]):
        index = (
            F.row_number().over(
                Window.partitionBy("dictionary").orderBy("pos", "keyword")
            )
            - 1
        )
        self.entries = keywords_df.withColumn("place", index)
        self.keywords = keywords
        self.sizes = {dictionary: len(words) for dictionary, words in keywords.items()}

    def with_hits(
        self, df: DataFrame, text_cols: Mapping[str, Column], offsets: Mapping[str, int]
    ) -> DataFrame:
        """Add ``<dictionary>_hits``: the sorted indices of the keywords matched in each dictionary's text column.

        Indices start at the dictionary's value in ``offsets``. Null text has no matches.
        """
        hits = {
            name: find_keyword_indices(text, self.keywords[name], offsets[name])
            for name, text in text_cols.items()
        }
        return df.withColumns(
            {f"{name}_hits": indices for name, indices in hits.items()}
        )

    def unmatched(self, texts_df: DataFrame) -> DataFrame:
        """Return rows whose ``text`` matches no keyword in their ``dictionary``. Input must be distinct and non-null."""
        dictionary = F.col("dictionary")
        text = F.col("text")
        match_exprs = [
            F.when(dictionary == name, has_keyword(text, words))
            for name, words in self.keywords.items()
        ]
        return texts_df.filter(~F.coalesce(*match_exprs))


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


class KeywordTable:
    """Keyword lists of any length, with the same interface as ``KeywordPatterns``. Only their sizes are collected."""

    def __init__(self, keywords_df: DataFrame, dictionaries: Sequence[str]):
        counts = {
            name: F.count_if(F.col("dictionary") == name) for name in dictionaries
        }
        numbered = add_row_numbers(keywords_df, keywords_df.columns, "place", **counts)
        self.sizes = numbered.totals
        offsets = {
            name: sum(size for other, size in self.sizes.items() if other < name)
            for name in dictionaries
        }
        index = (
            F.col("place")
            - nested_literal(offsets, "map<string,bigint>")[F.col("dictionary")]
        )
        self.entries = numbered.table.withColumn("place", index.cast("int"))

    @property
    def keywords(self) -> Mapping[str, list[str]]:
        """Raise ``ValueError``, since these lists are never collected to the driver."""
        raise ValueError(
            f"more than {MAX_PATTERN_KEYWORDS:,} keywords stay a table, and cannot become a parameter"
        )

    def with_hits(
        self, df: DataFrame, text_cols: Mapping[str, Column], offsets: Mapping[str, int]
    ) -> DataFrame:
        """Add ``<dictionary>_hits`` by joining on a hash of the text. The join handles skew from frequent answers."""
        if df.isStreaming:
            raise ValueError(
                f"beyond {MAX_PATTERN_KEYWORDS:,} keywords, a stream must be searched batch by batch"
            )
        answers_df = value_counts(
            stack(df, text_cols, "dictionary", "text"), "text", ["dictionary"]
        )
        offset = nested_literal(
            {name: offsets[name] for name in text_cols}, "map<string,int>"
        )[F.col("dictionary")]
        keywords_df = (
            self.entries.filter(offset.isNotNull())
            .withColumn("place", offset + F.col("place"))
            .drop("pos")
        )
        matches_df = substring_join(
            answers_df.withColumn("_answer", _digest("text")), keywords_df
        )
        by_answer = matches_df.groupBy(
            "dictionary", "_answer", F.col("n_rows").alias("_n_rows")
        )
        hits_df = materialize(
            by_answer.agg(F.sort_array(F.collect_list("place")).alias("_hits"))
        )
        for name, text in text_cols.items():
            dictionary_hits = measure(
                hits_df.filter(F.col("dictionary") == name).drop("dictionary")
            )
            df = skew_safe_left_join(
                df.withColumn("_answer", _digest(text)),
                dictionary_hits,
                ["_answer"],
                "_n_rows",
            )
            df = df.withColumn(f"{name}_hits", F.coalesce("_hits", F.array())).drop(
                *dictionary_hits.table.columns
            )
        return df

    def unmatched(self, texts_df: DataFrame) -> DataFrame:
        """Return rows with no keyword match, using an anti join against the matched texts."""
        texts_df = materialize(texts_df)
        join_keys = ["dictionary", "text"]
        matches_df = substring_join(
            texts_df.select(join_keys),
            self.entries.select("dictionary", "keyword").distinct(),
        )
        return texts_df.join(
            matches_df.select(join_keys).distinct(), join_keys, "left_anti"
        ).select(texts_df.columns)


def keyword_lists(
    df: DataFrame, dictionaries: Sequence[str]
) -> KeywordPatterns | KeywordTable:
    """Build the keyword lists for ``dictionaries`` from non-null ``dictionary``, ``pos`` and ``keyword`` columns."""
    keywords_df = df.filter(F.col("dictionary").isin(*dictionaries)).select(
        "dictionary", "pos", "keyword"
    )
    rows = sorted(keywords_df.limit(MAX_PATTERN_KEYWORDS + 1).collect())
    if len(rows) > MAX_PATTERN_KEYWORDS:
        return KeywordTable(keywords_df, dictionaries)
    keywords = {
        name: [row.keyword for row in rows if row.dictionary == name]
        for name in dictionaries
    }
    return KeywordPatterns(keywords_df, keywords)
