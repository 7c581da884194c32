"""Helpers for comparing Spark results with DuckDB reference results over the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattloom.sources.tables import SCHEMAS, table_path
from wattloom.statements import build_statement


def run_reference_sql(name: str, data_dir) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_path(data_dir, table)}')"
            )
        return connection.sql(build_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-6,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the rounded float columns, ignoring nested columns."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    exact_keys = {
        field.name: table[field.name]
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    }
    sort_keys = exact_keys | {
        field.name: pc.round(table[field.name], 3)
        for field in scalar_fields
        if field.name not in exact_keys
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        assert actual.value_lengths() == expected.value_lengths(), f"lengths of {name}"
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field, actual_values, expected_values in zip(
            actual.type.names, actual.flatten(), expected.flatten()
        ):
            _assert_same_values(
                actual_values, expected_values, f"{name}.{field}", tolerance
            )
    else:
        assert (
            actual.type == expected.type
        ), f"{name} is {actual.type}, not {expected.type}"
        actual_values = np.asarray(actual.drop_null())
        expected_values = np.asarray(expected.drop_null())
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-12,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, name)
