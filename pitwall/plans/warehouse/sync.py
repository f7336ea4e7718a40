"""Incrementally sync the current session from the store to the warehouse, with a cursor per table and session.

A cursor advances only after its write has succeeded, and each run also checks
the warehouse for rows above the saved cursor. A failure at any point therefore
causes neither skipped nor duplicate rows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from pitwall.parallel import map_concurrently
from pitwall.plans.warehouse.served import copy_warehouse_export
from pitwall.schemas import BIGINT, STORED_TABLES, build_schema
from pitwall.session import RETRYABLE_ERRORS
from pitwall.sinks.table import ParquetTable, conform_to_schema, is_above_cursor
from pitwall.sinks.warehouse import (
    UNION_VALUE_COLUMNS,
    open_warehouse,
    union_warehouse_tables,
)
from pitwall.sources.store import current_session_key, read_store_table
from pitwall.workspace import materialise, new_folder

log = logging.getLogger(__name__)

POLL_SECONDS = 10
BACKOFF_SECONDS = 30


class TableSync:
    """Syncs one store table to its warehouse table."""

    def __init__(
        self, spark: SparkSession, name: str, store: str, warehouse: str, state: str
    ):
        self._spark = spark
        self._name = name
        self._store = store
        self.target = open_warehouse(spark, warehouse)[name]
        self.cursors = ParquetTable(
            spark,
            f"{state}/cursors/{name}",
            build_schema("session_key", "id"),
            ["session_key"],
        )

    def restart(self, session_key: int | None) -> DataFrame:
        """Reset all cursors and overwrite the warehouse table with this session. Returns the copied rows."""
        self.cursors.replace(self.cursors.read().limit(0))
        self.target.replace(self._stored().filter(_is_session(session_key)))
        copied = self.target.read()
        new_cursor = _get_max_id(copied)
        # Save the cursor even if no rows were copied, since it also records the table's current session.
        self._save_cursor(session_key, new_cursor)
        return self._with_cursor(copied, new_cursor)

    def advance(self, session_key: int | None) -> DataFrame:
        """Append the session's rows above its cursor, and return them."""
        saved_cursor = self.cursor(session_key)
        rows_above_cursor = self.target.read().filter(
            _is_session(session_key) & is_above_cursor(saved_cursor)
        )
        cursor = _get_max_id(rows_above_cursor, default=saved_cursor)
        pending = materialise(self._stored(cursor).filter(_is_session(session_key)))
        if not pending.isEmpty():
            self.target.write(pending)
        new_cursor = _get_max_id(pending, default=cursor)
        if new_cursor != saved_cursor:
            self._save_cursor(session_key, new_cursor)
        return self._with_cursor(pending, new_cursor)

    def follow(self, session_key: int | None) -> DataFrame:
        """Sync incrementally if the session is unchanged, otherwise run a full reload."""
        is_new_session = (
            self.cursors.read()
            .filter(col("session_key").eqNullSafe(lit(session_key)))
            .isEmpty()
        )
        return (
            self.restart(session_key) if is_new_session else self.advance(session_key)
        )

    def cursor(self, session_key: int | None) -> int | None:
        """Return the saved cursor for a session."""
        return _get_max_id(self.cursors.read().filter(_is_session(session_key)))

    def _stored(self, cursor: int | None = None) -> DataFrame:
        return read_store_table(self._spark, self._store, self._name, cursor=cursor)

    def _save_cursor(self, session_key: int | None, cursor: int | None) -> None:
        self.cursors.write(
            self._spark.sql("SELECT ? AS session_key, ? AS id", [session_key, cursor])
        )

    def _with_cursor(self, copied: DataFrame, cursor: int | None) -> DataFrame:
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: copied %d rows, and the cursor is at %s",
                self._name,
                copied.count(),
                cursor,
            )
        return conform_to_schema(copied, self.target.schema).withColumn(
            "new_cursor", lit(cursor).cast(BIGINT)
        )


def cold_start(
    spark: SparkSession, store: str, warehouse: str, state: str
) -> DataFrame:
    """Create or truncate both warehouse tables and load the store's current session. Returns the warehouse rows."""
    return _run_sync_step(TableSync.restart, spark, store, warehouse, state).drop(
        "new_cursor"
    )


def sync_once(spark: SparkSession, store: str, warehouse: str, state: str) -> DataFrame:
    """Append the current session's new rows to both warehouse tables. Returns the appended rows."""
    return _run_sync_step(TableSync.advance, spark, store, warehouse, state)


def sync_or_reload_once(
    spark: SparkSession, store: str, warehouse: str, state: str
) -> DataFrame:
    """Sync incrementally like :func:`sync_once`, or reload like :func:`cold_start` if the session has changed."""
    return _run_sync_step(TableSync.follow, spark, store, warehouse, state)


def poll_store(
    spark: SparkSession,
    store: str,
    warehouse: str,
    state: str,
    poll_seconds: float = POLL_SECONDS,
    backoff_seconds: float = BACKOFF_SECONDS,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Keep the current session synced to the warehouse by polling, which also works for a database-backed store.

    Retryable errors are retried after the backoff. ``until`` is called after each successful run and stops polling if true.
    """
    while True:
        try:
            sync_or_reload_once(spark, store, warehouse, state)
        except RETRYABLE_ERRORS:
            log.exception(
                "the sync failed and is tried again in %s seconds", backoff_seconds
            )
            time.sleep(backoff_seconds)
            continue
        if until():
            return
        time.sleep(poll_seconds)


def warehouse_cold_start_sync(spark: SparkSession, data: str) -> DataFrame:
    """Run a cold start on a copy of the exported warehouse, overwriting all existing rows.

    Returns the resulting warehouse: the current session's laps and messages, one row per ``table_name`` and
    ``id``.
    """
    folder = new_folder(spark, "cold-start")
    copy_warehouse_export(spark, data, f"{folder}/warehouse")
    return cold_start(spark, data, f"{folder}/warehouse", f"{folder}/state")


def warehouse_incremental_sync(spark: SparkSession, data: str) -> DataFrame:
    """Run one incremental sync on a copy of the exported warehouse. Gaps below the cursor are not backfilled.

    Returns the appended laps and messages, each with the ``new_cursor`` that was saved for its table.
    """
    folder = new_folder(spark, "incremental-sync")
    copy_warehouse_export(spark, data, f"{folder}/warehouse")
    return sync_once(spark, data, f"{folder}/warehouse", f"{folder}/state")


def _run_sync_step(
    step: Callable[[TableSync, int | None], DataFrame],
    spark: SparkSession,
    store: str,
    warehouse: str,
    state: str,
) -> DataFrame:
    """Run ``step`` on both tables for the store's current session, and return the copied rows."""
    session_key = current_session_key(spark, store)
    syncs = {
        name: TableSync(spark, name, store, warehouse, state) for name in STORED_TABLES
    }
    copied = map_concurrently(spark, lambda name: step(syncs[name], session_key), syncs)
    return union_warehouse_tables(copied).select(
        "table_name", "id", *UNION_VALUE_COLUMNS, "new_cursor"
    )


def _is_session(session_key: int | None) -> Column:
    return col("session_key") == lit(session_key)


def _get_max_id(df: DataFrame, default: int | None = None) -> int | None:
    max_row = df.select("id").orderBy(desc("id")).first()
    return max_row["id"] if max_row else default
