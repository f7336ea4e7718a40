"""Open store and warehouse tables from a directory path or a ``jdbc:`` URL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pitwall.sinks.constraints import Constraint
from pitwall.sinks.jdbc import JdbcTable
from pitwall.sinks.table import ParquetTable

Table = ParquetTable | JdbcTable


def is_database(location: str) -> bool:
    """Return whether ``location`` is a JDBC URL rather than a directory."""
    return location.startswith("jdbc:")


def open_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType,
    key: Sequence[str],
    constraints: Sequence[Constraint] = (),
) -> Table:
    """Open the table ``name`` at ``location``. Parquet files are sorted by session to match the read pattern.

    For JDBC tables, ``constraints`` are declared when the table is created and enforced by the database.
    """
    if is_database(location):
        return JdbcTable(spark, location, name, schema, key, constraints)
    return ParquetTable(
        spark, f"{location}/{name}", schema, key, sorted_by=["session_key"]
    )
