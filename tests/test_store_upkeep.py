"""Tests for streaming into an externally managed store and archiving finished sessions."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from pitwall.plans.store.archive import archive_sessions
from pitwall.schemas import LAP_TABLE, MESSAGE_TABLE, STORE_FIELDS, STORED_TABLES
from pitwall.sinks.store import IdAllocator, open_store_table
from pitwall.sources.tables import read_table
from pitwall.streaming.existing_store import ExistingStoreProcessor
from pitwall.streaming.follower import SessionFollower
from pitwall.streaming.job import run_until_caught_up
from tests.comparing import assert_matches_reference_sql
from tests.failures import (
    INJECTED_FAILURE_MESSAGE,
    inject_failure_before_commit,
    failing_write,
)
from tests.tables import (
    at,
    make_dataframe,
    land,
    new_database,
    numbered,
    make_topic_record,
)


@pytest.fixture(params=["folder", "database"])
def store(request, tmp_path):
    return str(tmp_path / "store") if request.param == "folder" else new_database()


def test_existing_store_keeps_schema_and_restores_original_lap_after_retraction(
    spark, tmp_path, store
):
    def create_processor():
        return ExistingStoreProcessor(
            spark, f"{tmp_path}/topic_records.parquet", store, str(tmp_path / "state")
        )

    lap_table, message_table = create_processor().tables.values()
    original_lap = (
        7,
        1,
        datetime(2024, 3, 10, 2, 30),
        44,
        95.0,
        1,
        280,
        9,
        "OLD",
        None,
        None,
    )
    lap_table.write(make_dataframe(spark, lap_table.schema, [original_lap]))
    lap = make_topic_record("laps", date_start=at(100), lap_number=1)
    message = make_topic_record("race_control", date=at(0.1239))
    land(
        tmp_path,
        "topic_records",
        numbered(
            [
                lap,
                make_topic_record("position", date=at(0), position=2),
                message,
                message,
            ]
        ),
    )
    for job in create_processor().jobs:
        with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
            run_until_caught_up(inject_failure_before_commit(job))
    assert lap_table.read().collect() == [
        (7, 1, datetime(2024, 3, 10, 6, 59, 40), 44, None, 1, None, 2, None, None, None)
    ]

    land(
        tmp_path,
        "topic_records",
        numbered(
            [message, make_topic_record("position", date=at(50), position=None)],
            first=4,
        ),
    )
    run_until_caught_up(*create_processor().jobs)
    assert lap_table.read().collect() == [original_lap]
    assert sorted(row[:3] for row in message_table.read().collect()) == [
        (row_id, 1, datetime(2024, 3, 10, 6, 58, 0, 123_000)) for row_id in (1, 2)
    ]
    if store.startswith("jdbc:"):
        assert {
            name: spark.read.jdbc(store, f'"{name}"').columns[1:]
            for name in STORE_FIELDS
        } == STORE_FIELDS


def test_archive_resumes_after_failure_and_is_idempotent(
    spark, awkward_data, tmp_path, store
):
    archive_dir = tmp_path / "archive"
    for name, source_table in STORED_TABLES.items():
        # Derby does not support NaN or infinity.
        df = read_table(spark, awkward_data, source_table).withColumn(
            "lap_duration", lit(90.0)
        )
        open_store_table(spark, store, name).write(df)
    failing_tables = [f"/archive/{LAP_TABLE}"] + [f"/store/{MESSAGE_TABLE}"] * (
        not store.startswith("jdbc:")
    )
    for table in failing_tables:
        with failing_write(table=table), pytest.raises(
            OSError, match=INJECTED_FAILURE_MESSAGE
        ):
            archive_sessions(spark, store, str(archive_dir))
    assert_matches_reference_sql(
        archive_sessions(spark, store, str(archive_dir)),
        awkward_data,
        "session_archive_job",
    )
    write_dirs = set(tmp_path.rglob("write-*"))
    assert_matches_reference_sql(
        archive_sessions(spark, store, str(archive_dir)),
        awkward_data,
        "session_archive_job",
    )
    assert set(tmp_path.rglob("write-*")) == write_dirs


def test_archive_preserves_id_high_water_mark_and_current_session(spark, tmp_path):
    table = open_store_table(spark, str(tmp_path), MESSAGE_TABLE)
    rows = [(1, 1, at(9), None, None, ""), (2, 2, at(0), None, None, "CHEQUERED FLAG")]
    table.write(make_dataframe(spark, table.schema, rows))
    archive_sessions(spark, str(tmp_path), str(tmp_path / "archive"))
    assert (table.read().count(), IdAllocator(table).last) == (1, 2)
    assert SessionFollower.run_once(spark, str(tmp_path)).select(
        "id", "session_key"
    ).collect() == [(1, 1)]
