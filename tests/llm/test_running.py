"""Tests for running the operators from the CLI and with tasks that fail mid-execution."""

import pytest
from pyspark.sql import functions as F

from formsift.llm import joins
from formsift.llm.__main__ import QUERIES, main
from formsift.llm.exact_duplicates import group_exact_duplicates
from formsift.llm.language_model import score_with_ngram_model
from formsift.sources.outputs import resolve_output
from tests.comparing import collect_sorted_rows, read_input_rows
from tests.llm.corpora import documents, assign_random_ids, generate_prose
from tests.test_faults import fail_first_task_attempt


def test_cli_writes_result(spark, small_data, tmp_path):
    main(["secret_findings", "--data", small_data, "--output", str(tmp_path)])
    assert resolve_output(spark, str(tmp_path)).read("result").count() == len(
        read_input_rows(small_data, "documents")
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in ("documents", "labels", "pages", "embeddings", "benchmark"):
        spark.read.parquet(f"{small_data}/{table_name}.parquet").limit(0).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def trained_on_all(docs):
    return score_with_ngram_model(docs, F.lit(True), passes=1)


@pytest.mark.parametrize("operator", [group_exact_duplicates, trained_on_all])
def test_task_retries_do_not_change_results(spark, monkeypatch, operator):
    docs = documents(
        spark, assign_random_ids([generate_prose(seed // 2, 40) for seed in range(30)])
    )
    original_measure = joins.measure
    expected = collect_sorted_rows(operator(docs))
    monkeypatch.setattr(
        joins,
        "measure",
        lambda df, **metrics: original_measure(fail_first_task_attempt(df), **metrics),
    )
    assert collect_sorted_rows(operator(docs)) == expected
