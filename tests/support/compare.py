"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, in order if the query has a final ORDER BY."""
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    is_ordered = re.search(r"^ORDER BY .*(\nLIMIT \d+)?\Z", sql, re.MULTILINE)

    def to_rows(table: pa.Table) -> list[tuple]:
        values = [tuple(row.values()) for row in table.to_pylist()]
        return values if is_ordered else sorted(values, key=_exact_values)

    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(to_rows(actual), to_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _exact_values(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
