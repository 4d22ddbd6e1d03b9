"""Helpers for comparing result tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stackwatch.queries.catalog import equivalent_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def expected_result(query_name: str, data_dir: str) -> pa.Table:
    return run_sql(equivalent_sql(query_name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types, nulls and values match, with an absolute or relative tolerance of 1e-9 for doubles."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col, strict=True))
                if pair[0] != pair[1]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} should be {expected_row}"
            )
