"""Determine the current session for the warehouse and the history of session switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from pitwall.operators.joins import union_by_name
from pitwall.operators.running import (
    WindowFrame,
    greatest,
    with_row_number,
    with_running_aggregates,
)
from pitwall.operators.slices import find_slices
from pitwall.schemas import LAP_TABLE, MESSAGE_TABLE, STORED_TABLES
from pitwall.sources.store import (
    read_latest_message,
    read_latest_row,
    read_store_table,
    recency_order,
)
from pitwall.workspace import materialise


def current_session(spark: SparkSession, data: str) -> DataFrame:
    """Return each store table's latest row, and flag the one that determines the current session.

    Uses the latest message, falling back to the latest lap if the message table is empty or unreadable.
    """
    latest_message = read_latest_message(spark, data)
    session_source = LAP_TABLE if latest_message.isEmpty() else MESSAGE_TABLE
    candidates = {
        MESSAGE_TABLE: latest_message,
        LAP_TABLE: read_latest_row(spark, data, LAP_TABLE),
    }
    return union_by_name(
        df.select(
            lit(STORED_TABLES[name]).alias("source_table"),
            "*",
            lit(name == session_source).alias("is_current"),
        )
        for name, df in candidates.items()
    )


def find_session_changes(messages: DataFrame) -> DataFrame:
    """Return the stored messages that changed the current session."""
    df = messages.select("id", "session_key", "date")
    slices = find_slices(df, [], ["id"])
    recency_key = struct(*recency_order("date", "id"), "session_key")
    windowed = with_running_aggregates(
        df, [], ["id"], slices, newest=greatest(recency_key, WindowFrame.BEFORE)
    )
    is_switch = (recency_key > col("newest")) & (
        col("session_key") != col("newest.session_key")
    )
    # Each with_row_number call reads its input twice, so materialise to avoid recomputing the running aggregate.
    switches = materialise(windowed.filter(isnull("newest") | is_switch))
    numbered = with_row_number(switches, [], ["id"], "switch_number")
    return with_row_number(numbered, ["session_key"], ["id"], "turn").select(
        *("id", "switch_number", "session_key", "date"),
        col("newest.session_key").alias("previous_session_key"),
        (col("turn") > 1).alias("is_return"),
    )


def session_switch_history(spark: SparkSession, data: str) -> DataFrame:
    """Replay the message table to list every session switch at which the sync would truncate the warehouse.

    A null date sorts as the most recent, so no dated message can switch away from that message's session.
    ``is_return`` flags a switch back to a previously current session.
    """
    return find_session_changes(read_store_table(spark, data, MESSAGE_TABLE))
