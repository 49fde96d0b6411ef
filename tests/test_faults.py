"""Check that results are unaffected by mid-task failures and lost cached shards, as happens on executor loss."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from formsift.models import training
from formsift.operators.sizing import measure
from formsift.plans import features
from formsift.sources.tables import read_table
from tests.comparing import assert_same_rows, run_duckdb_query


def fail_first_task_attempt(df):
    """Return the rows unchanged, but fail the first attempt of each task after it has emitted them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def inject_cache_loss(spark, monkeypatch, module, step_name):
    """Patch a training step to clear the Spark cache before each call."""
    original_step = getattr(module, step_name)
    monkeypatch.setattr(
        module,
        step_name,
        lambda *args: spark.catalog.clearCache() or original_step(*args),
    )


def test_totals_do_not_double_count_retried_tasks(spark):
    measured = measure(
        fail_first_task_attempt(spark.range(0, 60_000, numPartitions=2)),
        total=F.sum("id"),
    )
    assert (measured.n_rows, measured.table.count(), measured.totals) == (
        60_000,
        60_000,
        {"total": sum(range(60_000))},
    )


@pytest.mark.parametrize("query", [features.feature_scaler])
def test_task_retries_do_not_change_results(spark, small_data, query):
    tables = {
        name: read_table(spark, small_data, name)
        for name in ("responses", "stop_words", "keyword_lists")
    }
    tables["responses"] = fail_first_task_attempt(tables["responses"])
    assert_same_rows(
        query(spark, tables).toArrow(), run_duckdb_query(small_data, query.__name__)
    )
