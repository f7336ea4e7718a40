"""Read the store and determine its current session.

A store location is a ``jdbc:`` URL, a folder written by the processor, or a data
folder with the exported tables ``stored_laps`` and ``stored_control``.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from pitwall.files import Location
from pitwall.schemas import (
    EMPTY_ENVELOPE,
    LAP_TABLE,
    MESSAGE_TABLE,
    STORE_TIME_COLUMNS,
    STORED_TABLES,
    Envelope,
)
from pitwall.sinks.locations import is_database
from pitwall.sinks.store import open_store_table
from pitwall.sinks.table import TOMBSTONE_COLUMN, WRITE_NUMBER_COLUMN, is_above_cursor
from pitwall.sources.tables import read_table, stream_table, table_path
from pitwall.workspace import materialise

log = logging.getLogger(__name__)


def read_store_table(
    spark: SparkSession,
    store: str,
    table_name: str,
    envelope: Envelope = EMPTY_ENVELOPE,
    cursor: int | None = None,
) -> DataFrame:
    """Read a store table, optionally filtered to rows with an ID greater than ``cursor``."""
    if _is_export(spark, store):
        return read_table(spark, store, STORED_TABLES[table_name]).filter(
            is_above_cursor(cursor)
        )
    return open_store_table(spark, store, table_name, envelope).read_above(cursor)


def read_store(
    spark: SparkSession, store: str, envelope: Envelope = EMPTY_ENVELOPE
) -> dict[str, DataFrame]:
    """Return both store tables, keyed by name."""
    return {
        name: read_store_table(spark, store, name, envelope) for name in STORED_TABLES
    }


def stream_store_table(
    spark: SparkSession,
    store: str,
    table_name: str,
    envelope: Envelope = EMPTY_ENVELOPE,
) -> DataFrame:
    """Stream the changes to a table in a file-based store. Exports are append-only."""
    if is_database(store):
        raise ValueError(
            "a database cannot be streamed; poll it with the incremental sync"
        )
    if _is_export(spark, store):
        df = stream_table(spark, store, STORED_TABLES[table_name])
        return df.withColumns(
            {WRITE_NUMBER_COLUMN: lit(0), TOMBSTONE_COLUMN: lit(False)}
        )
    return open_store_table(spark, store, table_name, envelope).stream()


def recency_order(time_column: str, *tiebreakers: str) -> list[Column]:
    """Return the sort keys that determine the current session. Null timestamps sort last, so they rank as latest."""
    return [isnull(time_column), col(time_column), *map(col, tiebreakers)]


def read_latest_row(spark: SparkSession, store: str, table_name: str) -> DataFrame:
    """Return the ``session_key``, ``id`` and ``event_time`` of a table's latest row, if any."""
    df = read_store_table(spark, store, table_name).select(
        "session_key", "id", col(STORE_TIME_COLUMNS[table_name]).alias("event_time")
    )
    return df.orderBy(
        *(column.desc() for column in recency_order("event_time", "id"))
    ).limit(1)


def read_latest_message(spark: SparkSession, store: str) -> DataFrame:
    """Return the latest row of the message table, or an empty DataFrame if the table is empty or unreadable."""
    try:
        return materialise(read_latest_row(spark, store, MESSAGE_TABLE))
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "the message table cannot be read, so laps decide the current session: %s",
            error,
        )
        return read_latest_row(spark, store, LAP_TABLE).limit(0)


def current_session_key(spark: SparkSession, store: str) -> int | None:
    """Return the session key of the latest message, falling back to the latest lap, or None if neither exists."""
    latest_row = (
        read_latest_message(spark, store).first()
        or read_latest_row(spark, store, LAP_TABLE).first()
    )
    return latest_row and latest_row["session_key"]


def _is_export(spark: SparkSession, store: str) -> bool:
    if is_database(store):
        return False
    if not Location(spark, store).exists():
        raise FileNotFoundError(f"there is no store at {store}")
    return any(
        Location(spark, table_path(store, name)).exists()
        for name in STORED_TABLES.values()
    )
