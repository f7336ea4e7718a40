"""The warehouse: the two dashboard tables, loaded from the store and backed by a directory or a database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitwall.operators.joins import union_by_name
from pitwall.schemas import (
    EMPTY_ENVELOPE,
    DRIVER_DETAILS,
    STORE_TIME_COLUMNS,
    Envelope,
    warehouse_schema,
)
from pitwall.sinks.locations import Table, open_table

ROW_KEY = ["session_key", "id"]

# Value columns of the union of laps and messages.
UNION_VALUE_COLUMNS = [
    *(
        "session_key",
        "event_time",
        "driver_number",
        "lap_duration",
        "lap_number",
        "st_speed",
        "position",
    ),
    *DRIVER_DETAILS,
    *("category", "flag", "message"),
]

Warehouse = dict[str, Table]


def open_warehouse(
    spark: SparkSession, location: str, envelope: Envelope = EMPTY_ENVELOPE
) -> Warehouse:
    """Return both tables by name. They are keyed by session and store id, so redelivered rows are deduplicated."""
    return {
        name: open_table(
            spark, location, name, warehouse_schema(name, envelope), ROW_KEY
        )
        for name in STORE_TIME_COLUMNS
    }


def read_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the current contents of both tables."""
    return {name: table.read() for name, table in warehouse.items()}


def union_warehouse_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union laps and messages, adding ``table_name`` and renaming each time column to ``event_time``."""
    return union_by_name(
        df.withColumnRenamed(STORE_TIME_COLUMNS[name], "event_time").withColumn(
            "table_name", lit(name)
        )
        for name, df in tables.items()
    )
