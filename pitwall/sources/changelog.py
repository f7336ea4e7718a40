"""Read a keyed changelog of positions, in which a null payload is a tombstone for its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from pitwall.functions.strict_json import get_typed_field, with_parsed_object
from pitwall.functions.values import all_not_null
from pitwall.schemas import CAR_KEY, LANDED_SCHEMAS
from pitwall.sinks.table import ParquetTable, is_table
from pitwall.sources.kafka import is_broker, stream_kafka
from pitwall.sources.tables import stream_files
from pitwall.sources.topics import with_event_time

CHANGELOG = "position_changelog"


def stream_changelog(spark: SparkSession, location: str) -> DataFrame:
    """Stream the changelog from the beginning, reading landed files, the processor's log or a Kafka topic.

    In Kafka all entries for a key share a partition, so the offset defines their order.
    """
    schema = LANDED_SCHEMAS[CHANGELOG]
    if is_broker(location):
        changelog_df = stream_kafka(spark, location, [CHANGELOG]).withColumnRenamed(
            "topic_offset", "ingest_seq"
        )
    elif is_table(spark, location):
        changelog_df = ParquetTable(spark, location, schema).stream()
    else:
        changelog_df = stream_files(spark, location, CHANGELOG)
    return changelog_df.select(*schema.names)


def decode_changelog(changelog_df: DataFrame) -> DataFrame:
    """Add the car key columns from ``record_key``, ``is_deletion``, and the payload's ``date`` and ``position``.

    Keys are compared by parsed value, so their JSON formatting does not matter. ``reason`` holds the
    rejection reason for invalid entries and is null otherwise.
    """
    keyed_df = with_parsed_object(changelog_df, "_key", "record_key", CAR_KEY)
    parsed_df = with_parsed_object(keyed_df, "_value", "payload", ["date", "position"])
    decoded_df = parsed_df.withColumns(
        {
            **{field: get_typed_field("_key", field) for field in CAR_KEY},
            "time_text": get_typed_field("_value", "date"),
            "position": get_typed_field("_value", "position"),
            "is_deletion": isnull("payload"),
        }
    )
    reason = when(~all_not_null(*CAR_KEY), "unreadable key").when(
        isnull("_value") & ~col("is_deletion"), "unreadable payload"
    )
    timestamped_df = with_event_time(
        decoded_df.withColumn("reason", reason).drop("_key", "_value")
    )
    return timestamped_df.withColumnRenamed("event_time", "date").drop("time_text")
