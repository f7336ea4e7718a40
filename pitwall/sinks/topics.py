"""Serialise records as JSON and write them to topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from pitwall.functions.strict_json import finite_or_null, to_json_object
from pitwall.schemas import (
    COLUMN_TYPES,
    CONTROL_TOPIC,
    DOUBLE,
    EXTRACTOR_ENVELOPE,
    TIMESTAMP,
    TOPIC_FIELDS,
    build_schema,
)
from pitwall.sinks.table import ParquetTable
from pitwall.workspace import save

NEW_SESSION = "new_session"


def encode_json_fields(fields: Sequence[str]) -> dict[str, Column]:
    """Map each field to its JSON value expression. The timestamp must already be formatted in ``time_text``."""

    def encode_field(field: str) -> Column:
        if COLUMN_TYPES[field] == DOUBLE:
            return finite_or_null(field)
        return expr("time_text" if COLUMN_TYPES[field] == TIMESTAMP else field)

    return {field: encode_field(field) for field in fields}


def topic_payload() -> Column:
    """Serialise a row as a JSON payload with exactly the declared fields of its ``topic``."""
    topic = col("topic")
    return coalesce(
        *(
            when(topic == name, to_json_object(**encode_json_fields(fields)))
            for name, fields in TOPIC_FIELDS.items()
        )
    )


def to_session_control_records(sessions_df: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``payload`` of a new-session control record for each row's ``session_key``."""
    payload = to_json_object(action=lit(NEW_SESSION), session_key=col("session_key"))
    return sessions_df.withColumns({"topic": lit(CONTROL_TOPIC), "payload": payload})


def publish(records_df: DataFrame, location: str) -> DataFrame:
    """Write records to a new location, partitioned by topic, and return the written records."""
    return save(records_df, location, "topic")


def open_topic_log(spark: SparkSession, location: str) -> ParquetTable:
    """Open the append-only log of all topics, which the extractor writes and the processor consumes."""
    return ParquetTable(
        spark,
        location,
        build_schema(*EXTRACTOR_ENVELOPE.columns, "topic", "payload", "arrived_at"),
    )
