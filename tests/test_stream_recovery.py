"""Tests that streams produce the expected results despite incremental input, write failures and crashes."""

import logging

import pytest
from pyspark.errors import StreamingQueryException
from pitwall.sources.tables import table_path
from pitwall.streaming.cars import LiveLeaderboard, PositionTimeline, ReportStretches
from pitwall.streaming.changelog import ChangelogFollower
from pitwall.streaming.extractor import Extractor
from pitwall.streaming.follower import SessionFollower
from pitwall.streaming.job import run_until_caught_up
from pitwall.streaming.laps import LapChanges, LapDrivers, LapPositions
from pitwall.streaming.messages import LapMessages, MessageDedup, SessionEnds
from pitwall.streaming.processor import LapEnrichment, MessageAppend, PositionChangelog
from pitwall.streaming.services import Services, live_service_freshness
from pitwall.streaming.topics import TopicDecoder, TopicThroughput
from tests.tables import at, split_into_batches, land

STREAMS = {
    "extract_snapshots_to_topics": (Extractor, ["api_snapshots"]),
    "position_changelog_job": (PositionChangelog, ["topic_records"]),
    "lap_enrichment_job": (LapEnrichment, ["topic_records"]),
    "race_control_store_job": (MessageAppend, ["topic_records"]),
    "decode_topics_stream": (TopicDecoder, ["topic_records"]),
    "topic_throughput_stream": (TopicThroughput, ["topic_records"]),
    "warehouse_session_follow_stream": (
        SessionFollower,
        ["stored_laps", "stored_control"],
    ),
    "lap_changes_stream": (LapChanges, ["laps"]),
    "laps_asof_position_stream": (LapPositions, ["laps", "positions"]),
    "laps_driver_revision_stream": (LapDrivers, ["laps", "drivers"]),
    "control_replay_dedup_stream": (MessageDedup, ["race_control"]),
    "session_end_stream": (SessionEnds, ["race_control"]),
    "laps_control_messages_stream": (LapMessages, ["laps", "race_control"]),
    "live_leaderboard_stream": (LiveLeaderboard, ["positions", "laps", "drivers"]),
    "position_silence_stream": (ReportStretches, ["positions"]),
    "position_timeline_stream": (PositionTimeline, ["positions"]),
    "changelog_follow_job": (ChangelogFollower, ["laps", "position_changelog"]),
}
ORDER_DEPENDENT = [
    "extract_snapshots_to_topics",
    "lap_changes_stream",
    "laps_asof_position_stream",
]


def create_job(base_dir, spark, job_class, tables):
    data_dir = str(base_dir / "data")
    source = (
        table_path(data_dir, tables[0])
        if tables[0] in ("api_snapshots", "topic_records")
        else data_dir
    )
    return job_class(spark, source, str(base_dir / "output"), str(base_dir / "state"))


def test_lag_persists_until_last_stage_consumes_snapshot(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "pitwall")
    snapshot = {
        "feed_id": 9,
        "endpoint": "race_control",
        "http_status": 200,
        "body": '[{"session_key": 1}]',
    }
    land(
        tmp_path / "data",
        "api_snapshots",
        [{**snapshot, "snapshot_id": n, "fetched_at": at(n)} for n in (10, 15)],
    )
    services = create_job(tmp_path, spark, Services, ["api_snapshots"])

    def get_lag_metrics():
        columns = "lag_ms", "pending_snapshots", "pending_records", "pending_rows"
        return services.freshness(at(60)).select(*columns).first()

    lag_metrics = [get_lag_metrics()]
    for stage in services.stages:
        run_until_caught_up(*stage)
        lag_metrics.append(get_lag_metrics())
    assert lag_metrics == [
        (50_000, 2, 0, 0),
        (50_000, 0, 1, 0),
        (50_000, 0, 0, 1),
        (0, 0, 0, 0),
    ]
    assert "extractor published {'control': 1, 'race_control': 1}" in caplog.text
    assert "message_append processed {'race_control': 1}" in caplog.text
    assert "session_follower copied {'race_control': 1}" in caplog.text


@pytest.mark.parametrize("name", ORDER_DEPENDENT)
def test_out_of_order_batch_is_rejected(spark, awkward_data, tmp_path, name):
    def process_batch(batch_index):
        for table in STREAMS[name][1]:
            land(
                tmp_path / "data",
                table,
                split_into_batches(awkward_data, table, 2)[batch_index],
            )
        run_until_caught_up(create_job(tmp_path, spark, *STREAMS[name]))

    process_batch(1)
    with pytest.raises(StreamingQueryException, match="breaks the order"):
        process_batch(0)
