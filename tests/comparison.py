"""Compare query results with reference results from running the SQL files in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blottermap.queries.catalog import load_sql_steps
from blottermap.schemas import INPUT_TABLES


class DuckDbReference:
    """Runs reference queries in DuckDB over one data directory. Steps shared between queries are materialized once."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )

    def result(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", uses=[name])

    def query(self, sql: str, uses: list[str]) -> pa.Table:
        for name in uses:
            for step_name, step_sql in load_sql_steps(name).items():
                self.connection.execute(
                    f"CREATE TABLE IF NOT EXISTS {step_name} AS {step_sql}"
                )
        return self.connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Floating-point columns are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if not ordered:
        actual = _sort_table(actual)
        expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} instead of {expected.slice(row, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort rows for comparison. String lists are concatenated into sort keys, and other list columns are ignored."""
    sort_keys = {}
    for name, column in zip(table.column_names, table.columns):
        if not pa.types.is_list(column.type):
            sort_keys[name] = column
        elif pa.types.is_string(column.type.value_type):
            sort_keys[name] = pc.binary_join(column, "\0")
    key_order = sorted(
        sort_keys,
        key=lambda name: pa.types.is_floating(sort_keys[name].type)
        and "open_data" not in name,
    )
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in key_order]
        )
    )
