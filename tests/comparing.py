"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.definitions import get_query_sql
from pitwall.schemas import LANDED_SCHEMAS

# Jobs with a column whose exact values are unspecified: job -> [reference query for the other columns, ignored column].
PARTIAL_REFERENCE_JOBS = {
    "extract_snapshots_to_topics": ["published_records", "payload"],
    "race_control_store_job": ["accepted_messages", "id"],
    "existing_store_processor_job": ["existing_store_rows", "id"],
    "lap_store_upsert": ["upserted_laps", "id"],
    "control_store_append": ["appended_messages", "id"],
}


def run_sql(data: str, sql: str, *extra_tables: str) -> pa.Table:
    """Run a DuckDB query against the timing tables and any ``extra_tables`` in a data directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in (*LANDED_SCHEMAS, *extra_tables):
            path = Path(data, f"{name}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a canonical order, with timestamps as epoch microseconds."""
    table = _as_arrow(result)
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timezone-aware timestamps."""
    return _as_arrow(result).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order. Floats use a small tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, data: str, job_name: str
) -> None:
    """Assert that a job's result matches its reference SQL query, ignoring columns with unspecified values."""
    query_name, *ignored_columns = PARTIAL_REFERENCE_JOBS.get(job_name, [job_name])
    assert_same_rows(
        _as_arrow(actual).drop_columns(ignored_columns),
        run_sql(data, get_query_sql(query_name)),
    )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [f"{value:.6g}" for value in row if isinstance(value, float)]
    )
