"""Helpers for order-independent result comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SQL_TABLES = ("staged_filings", "extract_lines", "extract_header", "delivery_files")


def read_table_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str | Path, **overrides) -> list[dict]:
    """Run a DuckDB query against a data directory. Keyword arguments override stored tables with Arrow tables."""
    with duckdb.connect() as connection:
        for name in SQL_TABLES:
            if name in overrides:
                connection.register(name, overrides[name])
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _coerce_value(value, dtype: str):
    return float(value) if dtype == "double" and value is not None else value


def _order(row: Sequence) -> tuple:
    exact_key = tuple(
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    )
    return exact_key, tuple(
        f"{value + 0.0:.5e}" if isinstance(value, float) else "" for value in row
    )


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[Mapping | Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, given as tuples in column order or mappings by column name."""
    columns = df.columns
    expected_rows = [
        tuple(row[col] for col in columns) if isinstance(row, Mapping) else tuple(row)
        for row in expected
    ]
    dtypes = [dtype for _, dtype in df.dtypes]
    expected_rows = [
        tuple(_coerce_value(v, t) for v, t in zip(row, dtypes, strict=True))
        for row in expected_rows
    ]
    actual_rows = sorted(map(tuple, df.collect()), key=_order)
    for row, expected_row in zip(actual_rows, sorted(expected_rows, key=_order)):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"{columns}\nfound    {row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result, which must be non-empty."""
    expected = run_sql(sql, data_dir)
    assert expected, "the data does not exercise this query"
    assert df.columns == list(
        expected[0]
    ), f"{df.columns} differ from {list(expected[0])}"
    assert_rows(df, expected)
