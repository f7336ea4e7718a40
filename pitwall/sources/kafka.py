"""Read and write topics on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath.

Locations have the form ``kafka://SERVERS/PREFIX``: with ``kafka://broker:9092/timing-`` the lap topic is
``timing-laps``. Additional connector options come from the Spark settings ``spark.pitwall.kafka.<option>``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, lit, struct, substr, to_json

from pitwall.schemas import Envelope, build_schema
from pitwall.session import connector_options

_SCHEME = "kafka://"


def is_broker(location: str) -> bool:
    """Return whether ``location`` is a Kafka URL rather than a directory."""
    return location.startswith(_SCHEME)


def stream_kafka(
    spark: SparkSession, location: str, topics: Iterable[str]
) -> DataFrame:
    """Stream raw records from ``topics``, starting at the earliest offsets."""
    options, prefix = _parse_broker_location(spark, location)
    subscription = {
        "subscribe": ",".join(prefix + topic for topic in topics),
        "startingOffsets": "earliest",
    }
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**subscription | options).load(),
        prefix,
    )


def write_kafka(records_df: DataFrame, location: str) -> None:
    """Write a batch of records to their topics. Delivery is at-least-once, so a failure may cause duplicates."""
    options, prefix = _parse_broker_location(records_df.sparkSession, location)
    to_kafka_rows(records_df, prefix).write.format("kafka").options(**options).save()


def from_kafka_rows(kafka_df: DataFrame, prefix: str) -> DataFrame:
    """Convert Kafka connector rows to topic records."""
    return kafka_df.select(
        substr("topic", lit(len(prefix) + 1)).alias("topic"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("arrived_at"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
    )


def to_kafka_rows(records_df: DataFrame, prefix: str) -> DataFrame:
    """Convert topic records to Kafka connector rows."""
    topic = concat(lit(prefix), "topic").alias("topic")
    return records_df.select(
        topic, col("record_key").alias("key"), col("payload").alias("value")
    )


def envelope_to_key(records_df: DataFrame, envelope: Envelope) -> DataFrame:
    """Serialise each record's envelope columns as JSON in ``record_key``.

    This lets consumers restore the arrival order and deduplicate redelivered records, so any number
    of tasks can produce concurrently.
    """
    return records_df.withColumn("record_key", to_json(struct(*envelope.columns)))


def envelope_from_key(records_df: DataFrame, envelope: Envelope) -> DataFrame:
    """Restore the envelope columns that :func:`envelope_to_key` serialised into the key."""
    parsed_df = records_df.withColumn(
        "_envelope", from_json("record_key", build_schema(*envelope.columns))
    )
    return parsed_df.select(*records_df.columns, "_envelope.*")


def _parse_broker_location(
    spark: SparkSession, location: str
) -> tuple[dict[str, str], str]:
    servers, _, prefix = location.removeprefix(_SCHEME).partition("/")
    return {
        "kafka.bootstrap.servers": servers,
        **connector_options(spark, "kafka"),
    }, prefix
