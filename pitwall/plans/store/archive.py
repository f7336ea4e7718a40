"""Archive finished sessions, so that the store's size depends only on the open sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, lit, when

from pitwall.operators.joins import union_by_name
from pitwall.parallel import map_concurrently
from pitwall.schemas import (
    EMPTY_ENVELOPE,
    END_MESSAGE,
    LAP_TABLE,
    MESSAGE_TABLE,
    STORED_TABLES,
    Envelope,
)
from pitwall.sinks.locations import Table, open_table
from pitwall.sinks.store import open_store_table
from pitwall.sinks.warehouse import ROW_KEY, union_warehouse_tables
from pitwall.sources.store import current_session_key
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise, new_folder


def archive_sessions(
    spark: SparkSession, store: str, archive: str, envelope: Envelope = EMPTY_ENVELOPE
) -> DataFrame:
    """Move all finished sessions except the current one to the archive, and report each session's location.

    Rows are deleted from the store only after they are archived, and session-end messages are deleted last,
    so the next run can recover from an interruption at any point. A folder-backed store supports only one writer
    at a time, so pause the processor while this runs.
    """
    store_tables = {
        name: open_store_table(spark, store, name, envelope)
        for name in (LAP_TABLE, MESSAGE_TABLE)
    }
    archive_tables = {
        name: open_table(spark, archive, name, table.schema, key=[])
        for name, table in store_tables.items()
    }
    is_current = col("session_key").eqNullSafe(lit(current_session_key(spark, store)))
    messages = union_by_name(
        tables[MESSAGE_TABLE].read() for tables in (store_tables, archive_tables)
    )
    # Unlike equality, a prefix predicate on a large-text column can be pushed down to every database.
    is_end = col("message").startswith(END_MESSAGE) & (
        length("message") == len(END_MESSAGE)
    )
    end_messages = messages.filter(is_end & ~is_current)
    finished_sessions = materialise(end_messages.select("session_key").distinct())

    def copy_to_archive(name: str) -> DataFrame:
        rows_to_move = materialise(store_tables[name].lookup(finished_sessions))
        new_rows = rows_to_move.join(
            archive_tables[name].lookup(rows_to_move.select("session_key")),
            ROW_KEY,
            "left_anti",
        )
        if not new_rows.isEmpty():
            archive_tables[name].write(new_rows)
        return rows_to_move

    for name, rows_to_move in map_concurrently(
        spark, copy_to_archive, store_tables
    ).items():
        if not rows_to_move.isEmpty():
            store_tables[name].purge(rows_to_move)
    status = (
        when(is_current, "current")
        .when(col("archive_rows") > 0, "archived")
        .otherwise("open")
        .alias("status")
    )
    metrics = "store_rows", "archive_rows", "max_id", "last_time"
    return _summarise_row_locations(store_tables, archive_tables).select(
        "table_name", "session_key", status, *metrics
    )


def session_archive_job(spark: SparkSession, data: str) -> DataFrame:
    """Move the finished sessions from a copy of the exported store to an archive, and count the rows in both.

    Returns one row per table and session, whose ``status`` is ``current``, ``archived`` or ``open``.
    """
    folder = new_folder(spark, "session-archive")

    def copy_to_store(name: str) -> None:
        open_store_table(spark, f"{folder}/store", name).write(
            read_table(spark, data, STORED_TABLES[name])
        )

    map_concurrently(spark, copy_to_store, STORED_TABLES)
    return archive_sessions(spark, f"{folder}/store", f"{folder}/archive")


def _summarise_row_locations(
    store_tables: dict[str, Table], archive_tables: dict[str, Table]
) -> DataFrame:
    all_rows = union_by_name(
        union_warehouse_tables(
            {name: table.read() for name, table in tables.items()}
        ).withColumn("moved", lit(is_archived))
        for tables, is_archived in ((store_tables, False), (archive_tables, True))
    )
    return all_rows.groupBy("table_name", "session_key").agg(
        count_if(~col("moved")).alias("store_rows"),
        count_if("moved").alias("archive_rows"),
        F.max("id").alias("max_id"),
        F.max("event_time").alias("last_time"),
    )
