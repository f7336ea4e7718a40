"""Tests for streaming job behavior across micro-batches. The malformed payloads are synthetic."""

import json
import shutil
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pitwall.schemas import (
    ENRICHED_LAP_FIELDS,
    LANDED_ENVELOPE,
    LAP_TABLE,
    MESSAGE_FIELDS,
    build_schema,
)
from pitwall.sinks import table as tables
from pitwall.sinks.store import LapStore, MessageStore
from pitwall.sinks.table import list_superseded_folders
from pitwall.streaming.arrivals import ROWS_PER_BATCH_SETTING
from pitwall.streaming.cars import LiveLeaderboard, PositionTimeline, ReportStretches
from pitwall.streaming.changelog import ChangelogFollower
from pitwall.streaming.extractor import Extractor
from pitwall.streaming.follower import SessionFollower, run_continuous_sync
from pitwall.streaming.job import run_until_caught_up, serve
from pitwall.streaming.laps import LapChanges, LapPositions
from pitwall.streaming.processor import (
    LapEnrichment,
    MessageAppend,
    PositionChangelog,
    Processor,
)
from tests.failures import INJECTED_FAILURE_MESSAGE, failing_write
from tests.tables import (
    at,
    make_data_folder,
    make_dataframe,
    land,
    new_database,
    numbered,
    make_topic_record,
)

LAP = {"date_start": at(100), "lap_duration": 90.0, "lap_number": 1, "st_speed": 300}


class IncrementalJobRunner:
    """Append input batches to a data directory, restarting the job for each batch."""

    def __init__(self, spark, folder, job_class, table=None):
        self._data = folder / "data"
        self._arrived = 0
        source = make_data_folder(self._data) + (f"/{table}.parquet" if table else "")
        self.restarted = lambda: job_class(
            spark, source, str(folder / "output"), str(folder / "state")
        )

    def land(self, **rows_by_table):
        for name, rows in rows_by_table.items():
            land(self._data, name, numbered(rows, self._arrived + 1))
            self._arrived += len(rows)

    def deliver(self, **rows_by_table):
        self.land(**rows_by_table)
        job = self.restarted()
        run_until_caught_up(job)
        return job


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_late_positions_and_drivers_update_or_delete_stored_lap(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, LapEnrichment, "topic_records")

    def process_batch(*records):
        return collect_sorted_rows(
            runner.deliver(topic_records=records).laps.table.read(),
            "id",
            "position",
            "team_name",
        )

    assert (
        process_batch(
            make_topic_record("laps", **LAP), {"topic": "laps", "payload": '{"lap_nu'}
        )
        == []
    )
    assert process_batch(
        make_topic_record("position", date=at(-90_000), position=5)
    ) == [(1, 5, None)]
    assert process_batch(
        make_topic_record("drivers", team_name="Alpha"),
        make_topic_record("drivers", team_name="x" * 256),
    ) == [(1, 5, "Alpha")]
    assert process_batch(
        make_topic_record("position", date=at(100), position=3),
        make_topic_record("position", date=at(101)),
    ) == [(1, 3, "Alpha")]
    assert (
        process_batch(make_topic_record("position", date=at(100), position=None)) == []
    )
    assert sorted(runner.restarted().skipped_counts().collect()) == [
        ("drivers", "team_name: too_long", 1),
        ("laps", "unreadable", 1),
    ]


def test_changelog_appends_entry_only_for_newer_report(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, PositionChangelog, "topic_records")
    for second, position in ((10, 5), (5, 9), (10, None)):
        job = runner.deliver(
            topic_records=[
                make_topic_record("position", date=at(second), position=position)
            ]
        )
    entries = job.changelog.read().orderBy("ingest_seq").collect()
    record_key = {"driver_number": 44, "session_key": 1}
    assert [json.loads(entry["record_key"]) for entry in entries] == [
        record_key,
        record_key,
    ]
    assert [json.loads(entry["payload"]) for entry in entries] == [
        {**record_key, "date": "2024-03-10T06:58:10.000Z", "position": position}
        for position in (5, None)
    ]


def test_message_ids_increase_across_restarts_and_rejected_rows_have_reasons(
    spark, tmp_path
):
    runner = IncrementalJobRunner(spark, tmp_path, MessageAppend, "topic_records")
    runner.deliver(
        topic_records=[
            make_topic_record("race_control"),
            make_topic_record("race_control", session_key=None),
        ]
    )
    job = runner.deliver(
        topic_records=[
            make_topic_record("race_control", flag="🏁" * 51),
            make_topic_record("race_control", flag="🏁" * 50),
        ]
    )
    assert collect_sorted_rows(job.result(), "ingest_seq", "id") == [(1, 1), (4, 2)]
    assert collect_sorted_rows(job.set_aside.read(), "ingest_seq", "reason") == [
        (2, "session_key: not_null"),
        (3, "flag: too_long"),
    ]


def test_processor_raises_on_sink_failure_and_resumes(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, Processor, "topic_records")
    runner.land(
        topic_records=[
            make_topic_record("laps", **LAP),
            make_topic_record("position", date=at(0), position=2),
            make_topic_record("race_control"),
        ]
    )
    with failing_write(table=LAP_TABLE), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        runner.restarted().run()
    runner.restarted().run()
    assert collect_sorted_rows(
        runner.restarted().summary(), "output_name", "row_count", "position_sum"
    ) == [
        ("driver_laps", 1, 2),
        ("position_latest", 1, 2),
        ("race_control", 1, None),
    ]


def test_extractor_publishes_appended_records_and_logs_errors(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, Extractor, "api_snapshots")
    lap = {
        **LAP,
        "session_key": 1,
        "driver_number": 44,
        "date_start": "2024-01-31 10:00:00.123987+02:00",
    }

    def make_snapshot(snapshot_id, endpoint, *elements, http_status=200):
        response = {
            "endpoint": endpoint,
            "http_status": http_status,
            "body": json.dumps(elements),
        }
        return {
            "snapshot_id": snapshot_id,
            "feed_id": 9,
            "fetched_at": at(snapshot_id),
            **response,
        }

    incomplete_lap = {**lap, "lap_number": 2, "lap_duration": None}
    second_lap = {**lap, "lap_number": 2}
    runner.deliver(
        api_snapshots=[
            make_snapshot(1, "race_control", {"session_key": 1, "date": "soon"}),
            make_snapshot(2, "laps", lap),
        ]
    )
    next_batch = [
        make_snapshot(3, "laps", lap, lap, incomplete_lap),
        make_snapshot(4, "laps", lap, lap, second_lap, second_lap, http_status=503),
    ]
    job = runner.deliver(api_snapshots=next_batch)
    published_rows = job.topics.read().orderBy("snapshot_id", "element_index").collect()
    assert [(row["topic"], json.loads(row["payload"])) for row in published_rows] == [
        ("control", {"action": "new_session", "session_key": 1}),
        (
            "race_control",
            {
                "session_key": 1,
                "date": "soon",
                "category": None,
                "flag": None,
                "message": None,
            },
        ),
        ("laps", {**lap, "date_start": "2024-01-31T10:00:00.123Z"}),
    ]
    assert collect_sorted_rows(job.problems.read(), "snapshot_id", "reason") == [
        (1, "invalid_time"),
        (4, "http_error"),
    ]


def test_extractor_converts_timezone_offsets_to_utc_when_enabled(spark, tmp_path):
    body = json.dumps(
        [{"date": "2024-01-31 10:00:00.123987+02:00"}, {"date": "soon"}, {}]
    )
    snapshot = {
        "snapshot_id": 1,
        "feed_id": 9,
        "endpoint": "position",
        "http_status": 200,
        "body": body,
    }
    source = land(tmp_path, "api_snapshots", [snapshot])
    job = Extractor(
        spark,
        source,
        str(tmp_path / "output"),
        str(tmp_path / "state"),
        convert_offsets=True,
    )
    run_until_caught_up(job)
    assert collect_sorted_rows(job.result(), "time_text") == [
        ("2024-01-31T08:00:00.123Z",),
        ("soon",),
        (None,),
    ]


def test_report_over_five_seconds_late_is_quarantined(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, LapPositions)
    assert collect_sorted_rows(
        runner.deliver(laps=[LAP], positions=[{"date": at(105)}]).result(), "position"
    ) == [(None,)]
    job = runner.deliver(
        positions=[
            {"date": at(100), "position": 2},
            {"date": at(99.999999), "position": 3},
        ]
    )
    assert collect_sorted_rows(job.result(), "position") == [(2,)]
    assert collect_sorted_rows(job.late_reports.read(), "position") == [(3,)]


def test_correction_can_invalidate_best_lap(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, LiveLeaderboard)
    runner.deliver(
        laps=[LAP, {**LAP, "lap_number": 2, "lap_duration": 80.0}],
        positions=[{"date": at(0)}],
    )
    leaderboard_df = runner.deliver(
        laps=[{**LAP, "lap_number": 2, "lap_duration": 0.0}]
    ).result()
    assert collect_sorted_rows(
        leaderboard_df, "timed_laps", "last_lap_number", "best_lap_duration"
    ) == [(1, 1, 90.0)]


def test_future_dated_report_does_not_drop_timeline_rows(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, PositionTimeline)
    runner.deliver(
        positions=[
            {"date": at(59), "position": 6},
            {"date": at(86_400), "session_key": 2, "position": 4},
        ]
    )
    runner.deliver(
        positions=[{"date": at(0), "position": 5}, {"date": at(66), "position": 3}]
    )
    job = runner.deliver(positions=[{"date": at(58), "position": 1}])
    assert collect_sorted_rows(
        job.result(), "position", "best_position", "reports"
    ) == [(3, 3, 1), (4, 4, 1), (6, 1, 3)]


@pytest.mark.parametrize("kind", [LiveLeaderboard, ReportStretches])
def test_batch_looks_up_only_one_row_of_long_history(
    spark, tmp_path, monkeypatch, kind
):
    def make_events(lap_numbers):
        laps = [{**LAP, "lap_number": lap_number} for lap_number in lap_numbers]
        return {
            "laps": laps,
            "positions": [{"date": at(lap_number * 100)} for lap_number in lap_numbers],
        }

    def lookup_spy(*args, **kwargs):
        lookup_results.append(original_lookup(*args, **kwargs))
        return lookup_results[-1]

    runner = IncrementalJobRunner(spark, tmp_path, kind)
    original_lookup = tables.ParquetTable.lookup
    lookup_results = []
    runner.deliver(**make_events(range(200)))
    monkeypatch.setattr(tables.ParquetTable, "lookup", lookup_spy)
    runner.deliver(**make_events([200]))
    assert sum(df.count() for df in lookup_results) == 1


def test_empty_topics_cause_no_writes(spark, tmp_path):
    IncrementalJobRunner(spark, tmp_path, LapEnrichment, "topic_records").deliver(
        topic_records=[make_topic_record("drivers")]
    )
    assert [folder.parent.name for folder in tmp_path.rglob("write-*")] == ["drivers"]


def test_new_stream_rejects_table_with_expired_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    store = MessageStore(spark, str(tmp_path / "store"), LANDED_ENVELOPE)
    for seq in range(3):
        store.append(
            make_dataframe(
                spark,
                build_schema("ingest_seq", *MESSAGE_FIELDS),
                [(seq, 1, None, None, None, None)],
            )
        )
    expired_folders = [
        Path(folder).name
        for folder in list_superseded_folders(spark, str(tmp_path / "store"))
    ]
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "thinned",
        ignore=shutil.ignore_patterns(*expired_folders),
    )
    with pytest.raises(LookupError, match="expired"):
        run_until_caught_up(
            SessionFollower(
                spark,
                *(str(tmp_path / name) for name in ("thinned", "warehouse", "state")),
            )
        )


def test_published_changelog_can_be_consumed(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, PositionChangelog, "topic_records")
    runner.land(laps=[LAP])
    for second, position, expected in ((0, 5, 5), (50, 4, 4), (200, 3, 4)):
        changelog = runner.deliver(
            topic_records=[
                make_topic_record("position", date=at(second), position=position)
            ]
        ).changelog
        locations = (str(tmp_path / name) for name in ("data", "followed", "state"))
        consumer = ChangelogFollower(spark, *locations, changelog.location)
        run_until_caught_up(consumer)
        assert collect_sorted_rows(consumer.result(), "output_name", "position") == [
            ("current", position),
            ("lap", expected),
        ]


def test_late_report_merges_two_activity_windows(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, ReportStretches)
    windows_df = runner.deliver(positions=[{"date": at(0)}, {"date": at(120)}]).result()
    assert collect_sorted_rows(windows_df, "reports", "silence_before_ms") == [
        (1, 120_000),
        (1, None),
    ]
    assert collect_sorted_rows(
        runner.deliver(positions=[{"date": at(60)}]).result(),
        "reports",
        "silence_before_ms",
    ) == [(3, None)]


@pytest.mark.parametrize("in_database", [False, True])
def test_session_sync_propagates_updates_and_switches_back_to_earlier_session(
    spark, tmp_path, in_database
):
    store = str(tmp_path / "store")
    warehouse = new_database() if in_database else str(tmp_path / "warehouse")

    def upsert_lap(session_key, duration):
        row = (session_key, at(session_key), 44, duration, 1, 300, 2, None, None, None)
        LapStore(spark, store).upsert(
            make_dataframe(spark, build_schema(*ENRICHED_LAP_FIELDS), [row])
        )

    def append_message(seq, session_key):
        row = (seq, session_key, at(seq), None, None, None)
        MessageStore(spark, store, LANDED_ENVELOPE).append(
            make_dataframe(spark, build_schema("ingest_seq", *MESSAGE_FIELDS), [row])
        )

    def sync_and_collect():
        sync = SessionFollower(spark, store, warehouse, str(tmp_path / "state"))
        run_until_caught_up(sync)
        return collect_sorted_rows(sync.result(), "session_key", "lap_duration")

    upsert_lap(1, 90.0)
    upsert_lap(2, 70.0)
    assert sync_and_collect() == [(2, 70.0)]
    append_message(1, session_key=1)
    assert sync_and_collect() == [(1, 90.0), (1, None)]
    upsert_lap(1, 91.0)
    assert sync_and_collect() == [(1, 91.0), (1, None)]
    append_message(2, session_key=2)
    assert sync_and_collect() == [(2, 70.0), (2, None)]


def test_service_restarts_failed_job_and_processes_new_input(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, LapChanges)
    runner.land(laps=[LAP])
    job = runner.restarted()
    deadline = time.monotonic() + 300
    job.backoff_seconds = 0.1
    pending_laps = [{**LAP, "lap_number": 2}]

    def land_pending_and_check_done():
        if pending_laps:
            runner.land(laps=[pending_laps.pop()])
        return job.result().count() == 2 or time.monotonic() > deadline

    with failing_write():
        serve([[job]], land_pending_and_check_done, max_failures=1, poll_seconds=0.25)
    assert collect_sorted_rows(job.result(), "lap_number") == [(1,), (2,)]
    assert not spark.streams.active


def test_continuous_sync_waits_for_store_to_exist(spark, tmp_path, caplog):
    make_data_folder(tmp_path / "coming", stored_control=[{"id": 1, "session_key": 5}])
    locations = [str(tmp_path / name) for name in ("store", "warehouse", "state")]
    threading.Timer(2, (tmp_path / "coming").rename, [locations[0]]).start()
    run_continuous_sync(spark, *locations, backoff_seconds=0.5, until=lambda: True)
    assert "there is no store" in caplog.text
    assert collect_sorted_rows(
        SessionFollower(spark, *locations).result(), "id", "session_key"
    ) == [(1, 5)]


def test_service_stops_when_job_exceeds_max_failures(spark, tmp_path):
    job = IncrementalJobRunner(spark, tmp_path, LapChanges).restarted()
    with failing_write(), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        serve([[job]], max_failures=0)


def test_retried_batch_keeps_original_chunks_after_config_change(spark, tmp_path):
    spark_session = spark.newSession()
    spark_session.conf.set(ROWS_PER_BATCH_SETTING, "1")
    runner = IncrementalJobRunner(spark_session, tmp_path, LapChanges)
    runner.land(laps=[LAP, {**LAP, "lap_number": 2}])
    with failing_write(2, "/output/"), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        runner.deliver()
    spark_session.conf.unset(ROWS_PER_BATCH_SETTING)
    assert collect_sorted_rows(runner.deliver().result(), "lap_number") == [(1,), (2,)]


def test_partially_written_unchunked_batch_is_not_split_on_retry(spark, tmp_path):
    spark_session = spark.newSession()
    runner = IncrementalJobRunner(spark_session, tmp_path, LapChanges)
    with failing_write(table="/state/"), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        runner.deliver(laps=[LAP, {**LAP, "lap_number": 2}])
    spark_session.conf.set(ROWS_PER_BATCH_SETTING, "1")
    assert collect_sorted_rows(runner.deliver().result(), "lap_number") == [(1,), (2,)]
