"""Kafka source and sink tests, using a Parquet folder of connector rows as a fake broker with a dummy address."""

import json
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from pitwall.schemas import EXTRACTOR_ENVELOPE, KAFKA_ENVELOPE
from pitwall.sources import topics
from pitwall.sources.kafka import (
    from_kafka_rows,
    stream_kafka,
    to_kafka_rows,
    write_kafka,
)
from pitwall.streaming import extractor, processor
from pitwall.streaming.job import run_until_caught_up
from tests.tables import at, land

BROKER = "kafka://broker.invalid:9092/timing-"
CONNECTOR_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.fixture
def broker(tmp_path, monkeypatch):
    """Patch in a fake broker and return its folder. Every record is written twice to simulate a retry."""
    broker_dir = str(tmp_path / "broker")

    def fake_write_kafka(df, _):
        kafka_df = to_kafka_rows(df.union(df), "timing-").withColumn(
            "offset", monotonically_increasing_id()
        )
        columns = (
            "binary(key) AS key",
            "binary(value) AS value",
            "topic",
            "0 AS partition",
            "offset",
        )
        kafka_df.selectExpr(*columns, "now() AS timestamp").write.mode(
            "append"
        ).parquet(broker_dir)

    def fake_stream_kafka(spark, *_):
        return from_kafka_rows(
            spark.readStream.schema(CONNECTOR_SCHEMA).parquet(broker_dir), "timing-"
        )

    monkeypatch.setattr(extractor, "write_kafka", fake_write_kafka)
    monkeypatch.setattr(processor, "write_kafka", fake_write_kafka)
    monkeypatch.setattr(topics, "stream_kafka", fake_stream_kafka)
    return broker_dir


def test_records_round_trip_through_broker(spark, tmp_path, broker):
    report = {
        "session_key": 1,
        "driver_number": 44,
        "date": "2024-01-31T10:00:00.000Z",
        "position": 3,
    }
    bodies = {
        "race_control": [{"session_key": 1, "message": "GO 🏁"}],
        "position": [report],
    }
    poll_metadata = {"feed_id": 9, "fetched_at": at(0), "http_status": 200}
    snapshots = [
        {
            **poll_metadata,
            "snapshot_id": snapshot_id,
            "endpoint": endpoint,
            "body": json.dumps(elements),
        }
        for snapshot_id, (endpoint, elements) in enumerate(bodies.items())
    ]
    paths = str(tmp_path / "output"), str(tmp_path / "state")
    run_until_caught_up(
        extractor.Extractor(
            spark, land(tmp_path, "api_snapshots", snapshots), *paths, broker=BROKER
        )
    )
    message_job = processor.MessageAppend(spark, BROKER, *paths, EXTRACTOR_ENVELOPE)
    run_until_caught_up(
        message_job, processor.PositionChangelog(spark, BROKER, *paths, KAFKA_ENVELOPE)
    )

    assert message_job.result().select(
        "feed_id", "snapshot_id", "message"
    ).collect() == [(9, 0, "GO 🏁")]
    changelog_record = (
        spark.read.parquet(broker).filter("topic = 'timing-position_changelog'").first()
    )
    assert json.loads(changelog_record["key"]) == {
        "driver_number": 44,
        "session_key": 1,
    }
    assert json.loads(changelog_record["value"]) == report


def test_options_are_passed_to_connector(spark):
    mock_spark = MagicMock()
    mock_spark.conf.getAll = {
        "spark.pitwall.kafka.maxOffsetsPerTrigger": "500",
        "spark.master": "local",
    }
    connection_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "500",
    }
    stream_kafka(mock_spark, BROKER, ["laps", "position"])
    mock_spark.readStream.format.assert_called_once_with("kafka")
    subscription_options = {
        "subscribe": "timing-laps,timing-position",
        "startingOffsets": "earliest",
    }
    mock_spark.readStream.format().options.assert_called_once_with(
        **connection_options, **subscription_options
    )

    mock_df = MagicMock(sparkSession=mock_spark)
    write_kafka(mock_df, BROKER)
    mock_df.select().write.format.assert_called_once_with("kafka")
    mock_df.select().write.format().options.assert_called_once_with(
        **connection_options
    )
