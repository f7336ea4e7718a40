"""Streaming jobs that decode raw topics into typed tables and compute throughput metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    when,
    window,
    zeroifnull,
)

from pitwall.functions.strict_json import with_parsed_object
from pitwall.operators.joins import union_by_name
from pitwall.parallel import map_concurrently, spread
from pitwall.schemas import (
    BIGINT,
    CAR_KEY,
    DRIVER_DETAILS,
    LANDED_ENVELOPE,
    TIMESTAMP,
    TOPIC_FIELDS,
    TOPIC_TABLES,
    build_schema,
)
from pitwall.sources.tables import stream_files, table_path
from pitwall.sources.topics import (
    DATA_TOPICS,
    decode_topics,
    select_topic_rows,
    stream_topics,
)
from pitwall.streaming.job import StreamJob
from pitwall.workspace import cached


class TopicDecoder(StreamJob):
    """Decodes the four data topics into one typed table each, and sets unreadable payloads aside."""

    name = "topic_decoder"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        self.tables = {
            topic: self.output_table(
                table_name,
                build_schema("ingest_seq", *TOPIC_FIELDS[topic], "arrived_at"),
            )
            for topic, table_name in TOPIC_TABLES.items()
        }
        self.unreadable = self.output_table(
            "unreadable", build_schema("ingest_seq", "topic", "payload", "arrived_at")
        )

    def stream(self) -> DataFrame:
        return stream_topics(self.spark, self.source, LANDED_ENVELOPE, DATA_TOPICS)

    def process(self, batch_df: DataFrame, token: str) -> None:
        malformed_payload = when(~col("is_readable"), col("payload"))
        records = (
            decode_topics(spread(batch_df))
            .withColumn("payload", malformed_payload)
            .drop("time_text")
        )
        with cached(records) as decoded_df:
            output_dfs = {self.unreadable: decoded_df.filter(~col("is_readable"))}
            for topic, table in self.tables.items():
                output_dfs[table] = select_topic_rows(
                    decoded_df, topic, "ingest_seq", "arrived_at"
                )
            map_concurrently(
                self.spark,
                lambda table: table.write(output_dfs[table], token),
                output_dfs,
            )

    def result(self) -> DataFrame:
        """Return the union of the four typed tables."""
        column_mapping = {"date": "event_time", "date_start": "event_time"}
        records = union_by_name(
            table.read()
            .withColumnsRenamed(column_mapping)
            .withColumn("topic", lit(topic))
            for topic, table in self.tables.items()
        )
        return records.select(
            *(
                "ingest_seq",
                "topic",
                *CAR_KEY,
                "event_time",
                "lap_duration",
                "lap_number",
                "st_speed",
                "position",
            ),
            *(*DRIVER_DETAILS, "category", "flag", "message"),
        )


def decode_topics_stream(spark: SparkSession, data: str) -> DataFrame:
    """Decode the landed topics, setting invalid fields to null, and return all parseable records.

    Returns one row per record, including duplicates. Columns that belong to other topics are null.
    """
    return TopicDecoder.run_once(spark, table_path(data, "topic_records"))


class TopicThroughput(StreamJob):
    """Keeps a table of the records, bytes and unreadable payloads of every topic, per minute of arrival."""

    name = "topic_throughput"
    stateful_mode = "update"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        metric_types = dict.fromkeys(
            ["records", "payload_bytes", "largest_bytes", "unreadable"], BIGINT
        )
        schema = build_schema("topic", minute_start=TIMESTAMP, **metric_types)
        self.metrics = self.output_table(
            "throughput", schema, ["topic", "minute_start"]
        )

    def stream(self) -> DataFrame:
        records = with_parsed_object(
            stream_files(self.spark, self.source, "topic_records"),
            "record",
            "payload",
            [],
        )
        payload_size = zeroifnull(octet_length("payload"))
        metrics_df = records.groupBy("topic", window("arrived_at", "1 minute")).agg(
            count("*").alias("records"),
            F.sum(payload_size).alias("payload_bytes"),
            F.max(payload_size).alias("largest_bytes"),
            count_if(isnull("record")).alias("unreadable"),
        )
        return metrics_df.withColumn("minute_start", col("window.start"))

    def process(self, batch_df: DataFrame, token: str) -> None:
        self.metrics.write(batch_df, token)

    def result(self) -> DataFrame:
        return self.metrics.read()


def topic_throughput_stream(spark: SparkSession, data: str) -> DataFrame:
    """Compute per-minute throughput for each topic, and return the metrics table.

    Missing minutes indicate a stalled producer; malformed payloads indicate a faulty one.
    """
    return TopicThroughput.run_once(spark, table_path(data, "topic_records"))
