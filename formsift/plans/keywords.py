"""Keyword matching and candidate mining for keyword lists of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.text import is_blank
from formsift.operators.features import search_text_columns
from formsift.operators.sizing import MeasuredTable, skew_safe_left_join, measure
from formsift.operators.statistics import stack
from formsift.operators.substrings import find_contained_keywords, substring_join
from formsift.questionnaire import DICTIONARY_QUESTIONS
from formsift.sources.outputs import materialize, resolve_output
from formsift.sources.tables import Tables, read_responses, read_table

_CANDIDATE_KEY = ["dictionary", "keyword"]


def _read_keywords(
    spark: SparkSession, data: Tables, keywords: DataFrame | str | None
) -> DataFrame:
    if keywords is None:
        keywords = read_table(spark, data, "keyword_lists")
    elif isinstance(keywords, str):
        keywords = spark.read.parquet(keywords)
    return keywords.filter(F.col("dictionary").isin(*DICTIONARY_QUESTIONS))


def _with_digest(answers: DataFrame) -> DataFrame:
    return answers.withColumn(
        "answer", F.unhex(F.sha2(F.concat_ws(" ", "dictionary", "text"), 256))
    )


def _read_search_texts(spark: SparkSession, data: Tables) -> DataFrame:
    """Return each response's ``text`` per ``dictionary``, with a hash of both as the compact join key ``answer``."""
    answers = stack(
        read_responses(spark, data),
        search_text_columns(),
        "dictionary",
        "text",
        ["row_id", "label"],
    )
    return _with_digest(answers.filter(F.col("text").isNotNull()))


def _count_distinct_answers(answers: DataFrame) -> DataFrame:
    return answers.groupBy("dictionary", "text").agg(F.count("*").alias("n_forms"))


def _join_hits_to_responses(
    answers: DataFrame, hits: MeasuredTable, *columns: str
) -> DataFrame:
    joined = skew_safe_left_join(
        answers.select("row_id", "answer"), hits, ["answer"], "n_forms"
    )
    return joined.filter(F.col("n_forms").isNotNull()).select("row_id", *columns)


def match_keywords(
    spark: SparkSession, data: Tables, keywords: DataFrame | str | None = None
) -> DataFrame:
    """Return one row per response and matched keyword, corresponding to the flags set by ``keyword_flags``.

    The lists stay in a DataFrame, so they can be any size. ``keywords``, a DataFrame or Parquet path, overrides them.
    """
    answers = _read_search_texts(spark, data)
    listed = _read_keywords(spark, data, keywords).select(*_CANDIDATE_KEY, "pos")
    hits = measure(
        substring_join(_with_digest(_count_distinct_answers(answers)), listed).drop(
            "text"
        )
    )
    return _join_hits_to_responses(answers, hits, "dictionary", "pos", "keyword")


def mine_keyword_candidates(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    keywords: DataFrame | str | None = None,
) -> DataFrame:
    """Evaluate every distinct answer and listed keyword as a keyword candidate. Also write each response's hits.

    A good candidate has high ``n_new_hits`` (responses that no listed keyword matches), and most of its ``n_hits`` have
    its ``top_label``. ``keywords``, a DataFrame or Parquet path of any size, overrides the current lists.
    """
    answers = _read_search_texts(spark, data)
    answer_counts = materialize(
        answers.groupBy("dictionary", "text", "label").agg(F.count("*").alias("n_hits"))
    )
    text_counts = answer_counts.groupBy("dictionary", "text").agg(
        F.sum("n_hits").alias("n_forms")
    )
    listed = measure(
        _read_keywords(spark, data, keywords).select(_CANDIDATE_KEY).distinct()
    )
    answer_candidates = answer_counts.filter(~is_blank(F.col("text"))).select(
        "dictionary", "text", F.lit(False)
    )
    all_candidates = listed.table.withColumn("is_listed", F.lit(True)).union(
        answer_candidates
    )
    candidates = materialize(
        all_candidates.groupBy(_CANDIDATE_KEY).agg(
            F.bool_or("is_listed").alias("is_listed")
        )
    )
    # Keep each answer's hits in a single array, and explode it only to aggregate or write.
    hits = measure(
        _with_digest(find_contained_keywords(text_counts, candidates)).drop("text")
    )

    n_hits = F.col("n_hits")
    keyword = F.explode("keywords").alias("keyword")
    keyword_lookup = F.broadcast(listed.table) if listed.is_small else listed.table
    covered = hits.table.select("answer", "dictionary", keyword).join(
        keyword_lookup, _CANDIDATE_KEY, "left_semi"
    )
    covered = covered.select("answer", F.lit(True).alias("is_covered")).distinct()
    answer_counts = (
        _with_digest(answer_counts)
        .select("answer", "label", "n_hits")
        .join(covered, "answer", "left")
    )
    answer_counts = answer_counts.withColumn(
        "n_new_hits", F.when(F.col("is_covered"), 0).otherwise(n_hits)
    )
    sum_exprs = [F.sum(column).alias(column) for column in ("n_hits", "n_new_hits")]
    hits_by_label = (
        hits.table.hint("merge").join(answer_counts, "answer").select("*", keyword)
    )
    hits_by_label = hits_by_label.groupBy(*_CANDIDATE_KEY, "label").agg(*sum_exprs)
    counts = hits_by_label.groupBy(_CANDIDATE_KEY).agg(
        *sum_exprs,
        F.min(F.when(F.col("label").isNotNull(), F.struct(-n_hits, "label")))[
            "label"
        ].alias("top_label"),
        F.max(F.when(F.col("label").isNotNull(), n_hits)).alias("n_top_label"),
    )
    candidate_stats = candidates.join(counts, _CANDIDATE_KEY, "left").fillna(
        0, ["n_hits", "n_new_hits", "n_top_label"]
    )
    with resolve_output(spark, output).new_version() as version:
        hits_by_response = _join_hits_to_responses(
            answers, hits, "dictionary", "keywords"
        )
        version.write("hits", hits_by_response.select("row_id", "dictionary", keyword))
        return version.write("candidates", candidate_stats)
