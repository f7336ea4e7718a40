"""Read JSON topics and decode their records using the declared fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from pitwall.functions.strict_json import (
    with_pushdown_barrier,
    get_typed_field,
    with_parsed_object,
)
from pitwall.functions.times import parse_utc_timestamp
from pitwall.schemas import (
    COLUMN_TYPES,
    EXTRACTOR_ENVELOPE,
    KAFKA_ENVELOPE,
    TIMESTAMP,
    TOPIC_FIELDS,
    Envelope,
)
from pitwall.sinks.topics import open_topic_log
from pitwall.sources.kafka import envelope_from_key, is_broker, stream_kafka
from pitwall.sources.tables import stream_files

DATA_TOPICS = tuple(TOPIC_FIELDS)
UNREADABLE = "unreadable"


def stream_topics(
    spark: SparkSession, location: str, envelope: Envelope, topics: Sequence[str]
) -> DataFrame:
    """Stream raw records from the given topics, starting from the earliest.

    ``location`` is a folder or a broker. The envelope identifies the producer: the extractor, another producer
    on a broker, or a tool that lands topic records as Parquet files.
    """
    if is_broker(location):
        kafka_records = stream_kafka(spark, location, topics)
        records = (
            kafka_records
            if envelope == KAFKA_ENVELOPE
            else envelope_from_key(kafka_records, envelope)
        )
    elif envelope == EXTRACTOR_ENVELOPE:
        records = open_topic_log(spark, location).stream()
    else:
        records = stream_files(spark, location, "topic_records")
    columns = dict.fromkeys([*envelope.columns, "topic", "payload", "arrived_at"])
    return records.filter(col("topic").isin(*topics)).select(*columns)


def get_topic_fields(topics: Sequence[str]) -> list[str]:
    """Return the fields declared by any of the given topics."""
    return [
        field
        for field in COLUMN_TYPES
        if any(field in TOPIC_FIELDS[topic] for topic in topics)
    ]


def is_declared(field: str, topic: str = "topic") -> Column:
    """Return a predicate for rows whose topic declares ``field``. ``topic`` names the topic column."""
    quoted_topics = ", ".join(
        f"'{name}'" for name, fields in TOPIC_FIELDS.items() if field in fields
    )
    return expr(f"{topic} IN ({quoted_topics})")


def extract_declared_fields(
    parsed_column: str, topic: str, fields: Sequence[str]
) -> dict[str, Column]:
    """Extract a parsed record's fields, null if not declared by its topic. Timestamps are coalesced into ``time_text``."""
    values = {
        field: when(is_declared(field, topic), get_typed_field(parsed_column, field))
        for field in fields
    }
    timestamps = [
        values.pop(field) for field in fields if COLUMN_TYPES[field] == TIMESTAMP
    ]
    return {**values, "time_text": coalesce(*timestamps, lit(None).cast("string"))}


def decode_topics(records: DataFrame, topics: Sequence[str] = DATA_TOPICS) -> DataFrame:
    """Add the topics' declared fields to every record, parsing each payload once.

    ``is_readable`` is true if the payload is a single JSON object. Missing or wrongly typed fields are null.
    ``time_text`` holds the raw timestamp, and ``event_time`` its UTC value at millisecond precision.
    """
    fields = get_topic_fields(topics)
    parsed = with_parsed_object(records, "_record", "payload", fields)
    values = extract_declared_fields("_record", "topic", fields)
    decoded = parsed.withColumns({"is_readable": isnotnull("_record"), **values}).drop(
        "_record"
    )
    return with_event_time(decoded)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` by parsing ``time_text``. Invalid timestamps become null."""
    return df.withColumn(
        "event_time", with_pushdown_barrier(parse_utc_timestamp("time_text"))
    )


def decoded_column(field: str) -> str:
    """Return the column name of a declared field in decoded records."""
    return "event_time" if COLUMN_TYPES[field] == TIMESTAMP else field


def typed_fields(topic: str) -> list[Column]:
    """Return expressions that select a topic's fields from decoded records, in declaration order."""
    return [
        expr(f"{decoded_column(field)} AS {field}") for field in TOPIC_FIELDS[topic]
    ]


def select_topic_rows(
    decoded: DataFrame, topic: str, *passthrough_columns: str
) -> DataFrame:
    """Return one topic's readable records, with ``passthrough_columns`` and the topic's fields."""
    return decoded.filter((col("topic") == topic) & col("is_readable")).select(
        *passthrough_columns, *typed_fields(topic)
    )
