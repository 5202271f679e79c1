"""Helpers for comparing query results against reference SQL run on DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.sources.schemas import TABLE_SCHEMAS

# These columns hold the run timestamp, which the reference SQL can't reproduce.
AUDIT_COLUMNS = {"load_time", "modified_time"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement on DuckDB over a data folder's tables and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal as multisets of rows, within floating-point tolerance."""
    columns = expected.column_names
    extra_columns = set(actual.column_names) - set(columns)
    assert extra_columns <= AUDIT_COLUMNS
    assert all(actual[name].null_count == 0 for name in extra_columns)
    assert [
        name for name in actual.column_names if name not in extra_columns
    ] == columns
    assert actual.num_rows == expected.num_rows

    actual = actual.select(columns)
    assert [*map(_kind, actual.schema)] == [*map(_kind, expected.schema)]
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual_sorted = _sort_table(actual.cast(schema))
    expected_sorted = _sort_table(expected.cast(schema))
    for name in columns:
        mismatches = np.flatnonzero(
            ~_equality_mask(actual_sorted[name], expected_sorted[name])
        )[:3]
        assert (
            actual_sorted.take(mismatches).to_pylist()
            == expected_sorted.take(mismatches).to_pylist()
            == []
        )


def _kind(field: pa.Field) -> tuple[str, str]:
    """Return a column's name and type, ignoring engine-specific integer widths."""
    is_integer = pa.types.is_integer(field.type) or field.type == pa.decimal128(38, 0)
    return field.name, "whole number" if is_integer else str(field.type)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then rounded floats, so float error doesn't affect the order."""
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded = [
        pc.round(column, 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(exact + rounded, names=table.column_names)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        actual = actual.to_numpy()
        expected = expected.to_numpy()
        return both_null | (
            abs(actual - expected) <= np.maximum(1e-9 * abs(expected), 1e-7)
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
