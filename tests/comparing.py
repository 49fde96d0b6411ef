"""Helpers for comparing results against SQL or Python reference implementations."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from formsift.plans import sql
from formsift.sources.tables import SCHEMAS


def collect_sorted_rows(df):
    """Collect a DataFrame as sorted tuples, so row order does not depend on partitioning."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_input_rows(data_dir, table_name):
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(data_dir, query_name) -> pa.Table:
    """Run the named query's SQL statement in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql.load_statement(query_name)).to_arrow_table()


def _assert_same_column(name, actual, expected):
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_column(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, name
    actual_values, expected_values = (
        col.drop_null().to_numpy(zero_copy_only=False) for col in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    inexact_type_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        field.name
        for field in actual.schema
        if not any(check(field.type) for check in inexact_type_checks)
    ]
    if "rate" in actual.column_names:
        sort_keys.append("rate")
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )
