"""End-to-end tests of CLI jobs, including raw file inputs, and checks on the physical plans all jobs depend on."""

import csv

import pytest

from formsift import cli
from formsift.operators.features import featurize_responses
from formsift.plans import answers
from formsift.plans.shared import load_feature_space
from formsift.questionnaire import EXPORT_COLUMNS
from formsift.sources.outputs import resolve_output
from formsift.sources.tables import read_table
from tests.comparing import get_physical_plan, collect_sorted_rows


def test_feature_plan_has_no_shuffle_or_python_udf(spark, small_data):
    responses_df = read_table(spark, small_data, "responses")
    plan = get_physical_plan(
        featurize_responses(responses_df, load_feature_space(spark, small_data), [])
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        "ReadSchema: struct<q2:string,q3:string,q4:string,q5:string,q6:string,q7:string,q8:string>"
        in plan
    )


def test_parser_plan_prunes_unused_columns(spark, small_data):
    assert "ReadSchema: struct<row_id:bigint,q4:string>" in get_physical_plan(
        answers.parse_prices(spark, small_data)
    )


def test_cli_writes_query_result(spark, small_data, tmp_path):
    cli.main(
        [
            "split_holdout",
            "--data",
            small_data,
            "--output",
            str(tmp_path),
            "--test",
            "0.5",
            "--show",
            "0",
        ]
    )
    split_counts_df = (
        resolve_output(spark, str(tmp_path)).read("result").groupBy("split").count()
    )
    assert collect_sorted_rows(split_counts_df) == [("test", 600), ("train", 600)]


def test_rerun_reads_updated_input_files(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("fallback_text\nthe\n")
    cli_args = f"--responses {tmp_path}/all.csv --stop-words {tmp_path}/stop.txt --output {tmp_path}/out"
    for answer in ("first", "corrected"):
        (tmp_path / "all.csv").write_text(
            f"{','.join(EXPORT_COLUMNS)}\n1,the {answer}\n"
        )
        cli.main(f"question_vocabulary {cli_args} --show 0".split())
        assert collect_sorted_rows(
            resolve_output(spark, f"{tmp_path}/out").read("result")
        ) == [("q1", answer, 0, 1, 1)]


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )
