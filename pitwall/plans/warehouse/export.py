"""Export the store as JSON load batches, for warehouses that are loaded through an insert API."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pitwall.functions.strict_json import to_json_object, build_struct
from pitwall.functions.times import format_timestamp_micros
from pitwall.operators.joins import union_by_name
from pitwall.operators.running import with_row_number
from pitwall.schemas import (
    BIGINT,
    STORE_FIELDS,
    STORE_TIME_COLUMNS,
    STRING,
    build_schema,
)
from pitwall.sinks.topics import encode_json_fields
from pitwall.sources.store import read_store
from pitwall.workspace import new_folder

BATCH_ROWS = 1000

_LINE_SCHEMA = build_schema(
    "table_name",
    "session_key",
    "time_text",
    batch_number=BIGINT,
    insert_id=STRING,
    row=STRING,
)


def export_batches(
    store_tables: Mapping[str, DataFrame], location: str, batch_size: int = BATCH_ROWS
) -> None:
    """Write one JSON line per store row to new partition directories ``location/table_name=NAME``.

    Each line contains the ``row``, its session key, its batch number within the session and an ``insert_id``,
    which the warehouse can use to deduplicate resent rows.
    """

    def to_json_lines(name: str, df: DataFrame) -> DataFrame:
        numbered = with_row_number(df, ["session_key"], ["id"], "place")
        json_line = to_json_object(
            session_key=col("session_key"),
            batch_number=expr(f"(place - 1) div {batch_size}"),
            insert_id=col("id").cast("string"),
            time_text=col("time_text"),
            row=build_struct(**encode_json_fields(["id", *STORE_FIELDS[name]])),
        )
        with_time_text = numbered.withColumn(
            "time_text", format_timestamp_micros(STORE_TIME_COLUMNS[name])
        )
        return with_time_text.select(
            json_line.alias("line"), lit(name).alias("table_name")
        )

    union_by_name(
        to_json_lines(name, df) for name, df in store_tables.items()
    ).write.partitionBy("table_name").text(location)


def warehouse_json_export(spark: SparkSession, data: str) -> DataFrame:
    """Export both store tables as per-session JSON load batches of up to 1000 rows, and return the exported rows.

    Returns one row per store row, with its batch number, insert id and JSON payload.
    """
    location = new_folder(spark, "json-export")
    export_batches(read_store(spark, data), location)
    return spark.read.json(location, schema=_LINE_SCHEMA).select(
        "table_name",
        col("insert_id").cast("bigint").alias("id"),
        *("session_key", "batch_number", "insert_id", "time_text"),
        col("row").alias("payload"),
    )
