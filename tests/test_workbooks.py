"""The workbooks here, the damaged ones included, are made up for the tests."""

import os
import tracemalloc

from formsift.plans.ingest import read_keyword_workbooks
from formsift.sources import workbooks
from formsift.sources.outputs import resolve_output


def test_each_workbook_yields_three_dictionaries_or_is_quarantined(
    spark, small_data, tmp_path
):
    keywords_df = read_keyword_workbooks(spark, small_data, str(tmp_path))
    dictionary_counts = dict(
        keywords_df.select("workbook_id", "dictionary")
        .distinct()
        .groupBy("workbook_id")
        .count()
        .collect()
    )
    quarantined_ids = [
        row.workbook_id
        for row in resolve_output(spark, str(tmp_path)).read("quarantine").collect()
    ]
    assert set(dictionary_counts.values()) == {3}
    workbook_rows = (
        spark.read.parquet(f"{small_data}/keyword_workbooks.parquet")
        .select("workbook_id")
        .collect()
    )
    assert sorted([*dictionary_counts, *quarantined_ids]) == sorted(
        row.workbook_id for row in workbook_rows
    )
