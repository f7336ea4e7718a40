"""Tests for batch job side outputs and for columns whose exact values are unspecified."""

import json
import math
from collections import Counter
from datetime import UTC, datetime

from pitwall.catalog import JOBS_BY_AREA, JOBS
from pitwall.definitions import list_query_names
from pitwall.plans.dashboard.refresh import read_chart, refresh_charts
from pitwall.plans.ingest.changelog import compact_changelog
from pitwall.plans.ingest.snapshots import publish_session_changes, flatten_archive
from pitwall.plans.store.loading import (
    update_driver_details,
    load_laps,
    open_quarantine_table,
)
from pitwall.plans.timing.laps import split_by_completeness
from pitwall.schemas import (
    LANDED_SCHEMAS,
    STORE_TIME_COLUMNS,
    STORED_TABLES,
    TOPIC_FIELDS,
    TOPIC_TABLES,
    TOPIC_TIME_COLUMNS,
)
from pitwall.sinks.store import LapStore
from pitwall.sources.store import read_store
from pitwall.sources.tables import read_table
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_records,
    run_sql,
)
from tests.tables import make_data_folder


def to_json_dict(row, format_timestamp):
    def to_json_value(value):
        if isinstance(value, datetime):
            return format_timestamp(value.astimezone(UTC))
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return {name: to_json_value(value) for name, value in row.items()}


def test_encoded_records_round_trip_to_source_rows(spark, awkward_data):
    encoded_records = to_records(JOBS["encode_topic_records"](spark, awkward_data))
    expected = {
        (topic, row["ingest_seq"]): to_json_dict(
            row, lambda ts: ts.isoformat(timespec="milliseconds")[:23] + "Z"
        )
        for topic, table in TOPIC_TABLES.items()
        for row in to_records(run_sql(awkward_data, f"FROM {table}"))
    }
    assert sorted(
        (record["topic"], record["ingest_seq"]) for record in encoded_records
    ) == sorted(expected)
    for record in encoded_records:
        row, payload = expected[record["topic"], record["ingest_seq"]], json.loads(
            record["payload"]
        )
        assert "\n" not in record["payload"]
        assert list(payload.items()) == [
            (field, row[field]) for field in TOPIC_FIELDS[record["topic"]]
        ]
        assert record["null_fields"] == list(payload.values()).count(None)
        assert record["time_text"] == payload.get(
            TOPIC_TIME_COLUMNS.get(record["topic"])
        )
        assert (record["session_key"], record["message"]) == (
            payload["session_key"],
            payload.get("message"),
        )


def test_exported_records_round_trip_to_stored_rows(spark, awkward_data):
    exported_records = to_records(JOBS["warehouse_json_export"](spark, awkward_data))
    expected = {
        (name, row["id"]): to_json_dict(row, datetime.isoformat)
        for name, table in STORED_TABLES.items()
        for row in to_records(run_sql(awkward_data, f"FROM {table}"))
    }
    assert sorted(
        (record["table_name"], record["id"]) for record in exported_records
    ) == sorted(expected)
    for record in exported_records:
        row = expected[record["table_name"], record["id"]]
        assert json.loads(record["payload"]) == row
        assert (record["insert_id"], record["time_text"]) == (
            str(row["id"]),
            row[STORE_TIME_COLUMNS[record["table_name"]]],
        )


def test_export_splits_each_session_into_batches_of_1000_rows(
    spark, tmp_path, tiny_slices
):
    messages = [
        {"id": 3 * index, "session_key": min(index, 1)} for index in range(2003)
    ]
    exported_df = JOBS["warehouse_json_export"](
        spark, make_data_folder(tmp_path, stored_control=messages)
    )
    batch_by_id = dict(exported_df.select("id", "batch_number").collect())
    assert batch_by_id == {0: 0} | {
        3 * index: (index - 1) // 1000 for index in range(1, 2003)
    }


def test_every_snapshot_is_flattened_or_quarantined_with_reason(
    spark, awkward_data, tmp_path
):
    snapshots_df = read_table(spark, awkward_data, "api_snapshots")
    output_df = flatten_archive(snapshots_df, str(tmp_path / "records"))
    assert (
        output_df.select("snapshot_id", "destination").distinct().count()
        == snapshots_df.count()
    )
    reasons = (
        spark.read.parquet(str(tmp_path / "records/destination=set_aside"))
        .select("reason")
        .distinct()
        .collect()
    )
    assert sorted(reasons) == [
        ("empty",),
        ("http_error",),
        ("malformed",),
        ("unknown_endpoint",),
    ]


def test_session_changes_are_written_to_control_topic(spark, awkward_data, tmp_path):
    publish_session_changes(
        read_table(spark, awkward_data, "api_snapshots"), str(tmp_path / "topics")
    )
    events = spark.read.parquet(str(tmp_path / "topics/topic=control")).collect()
    assert events
    for event in events:
        assert json.loads(event["payload"]) == {
            "action": "new_session",
            "session_key": event["session_key"],
        }


def test_changelog_compaction_preserves_table_state(spark, awkward_data, tmp_path):
    compacted_df = compact_changelog(
        read_table(spark, awkward_data, "position_changelog"), str(tmp_path / "once")
    )
    recompacted_df = compact_changelog(
        compacted_df.select(*LANDED_SCHEMAS["position_changelog"].names),
        str(tmp_path / "twice"),
    )
    assert_same_rows(
        recompacted_df.drop("entries", "deletions"),
        compacted_df.drop("entries", "deletions"),
    )
    reasons = (
        spark.read.parquet(str(tmp_path / "once/set_aside"))
        .select("reason")
        .distinct()
        .collect()
    )
    assert sorted(reasons) == [("unreadable key",), ("unreadable payload",)]


def test_incomplete_laps_are_quarantined(spark, awkward_data, tmp_path):
    split_by_completeness(
        read_table(spark, awkward_data, "laps"), str(tmp_path / "laps")
    )
    for destination, is_complete in (("clean", True), ("quarantine", False)):
        output_df = spark.read.parquet(
            str(tmp_path / f"laps/destination={destination}")
        )
        assert output_df.selectExpr(
            "is_complete", "missing_fields = ''"
        ).distinct().collect() == [(is_complete,) * 2]


def test_lap_load_is_idempotent(spark, awkward_data, tmp_path):
    store = LapStore(spark, str(tmp_path))
    quarantine_table = open_quarantine_table(spark, str(tmp_path / "refused"))
    store.table.write(read_table(spark, awkward_data, "stored_laps"))
    topic_dfs = [
        read_table(spark, awkward_data, name)
        for name in ("laps", "positions", "drivers")
    ]
    first_write, second_write = (
        load_laps(store, quarantine_table, *topic_dfs) for _ in range(2)
    )
    assert not store.table.written(first_write).isEmpty()
    assert store.table.written(second_write).isEmpty()
    violations_df = JOBS["store_constraint_violations"](spark, awkward_data).filter(
        "source_table != 'race_control'"
    )
    assert (
        quarantine_table.read().count()
        == violations_df.select("source_table", "ingest_seq").distinct().count()
    )
    assert not update_driver_details(store, topic_dfs[2]).isEmpty()
    assert update_driver_details(store, topic_dfs[2]).isEmpty()


def test_new_ids_are_unique_and_greater_than_existing_ids(
    spark, awkward_data, tiny_slices
):
    laps_df = JOBS["lap_store_upsert"](spark, awkward_data).select("id", "previous_id")
    messages_df = JOBS["control_store_append"](spark, awkward_data)
    for df in (
        laps_df,
        messages_df.selectExpr("id", "if(origin = 'stored', origin_id, NULL)"),
    ):
        id_pairs = df.collect()
        max_old_id = max(old_id for _, old_id in id_pairs if old_id is not None)
        assert max(Counter(new_id for new_id, _ in id_pairs).values()) == 1
        assert all(
            new_id > max_old_id if old_id is None else new_id == old_id
            for new_id, old_id in id_pairs
        )


def test_enriched_laps_are_registered_as_view(spark, awkward_data):
    JOBS["enriched_laps"](spark, awkward_data)
    assert_matches_reference_sql(
        spark.sql("SELECT * FROM enriched_laps"), awkward_data, "enriched_laps"
    )


def test_charts_deduplicate_warehouse_rows(spark, awkward_data, tmp_path):
    duplicated_dfs = {
        name: df.union(df) for name, df in read_store(spark, awkward_data).items()
    }
    report_df = refresh_charts(duplicated_dfs, str(tmp_path))
    row_counts = dict(report_df.groupBy("chart").sum("row_count").collect())
    charts = {job.__name__ for job in JOBS_BY_AREA["dashboard"]} - {"dashboard_refresh"}
    assert {folder.name for folder in tmp_path.iterdir()} == charts
    for chart in charts:
        chart_df = read_chart(spark, str(tmp_path), chart)
        assert chart_df.count() == row_counts.get(chart, 0)
        if chart in list_query_names():
            assert_matches_reference_sql(chart_df, awkward_data, chart)
        else:
            assert_same_rows(chart_df, JOBS[chart](spark, awkward_data))


def test_lap_without_position_is_included_in_pace_charts(spark, tmp_path):
    lap = {
        "id": 1,
        "session_key": 1,
        "driver_number": 44,
        "lap_number": 1,
        "lap_duration": 90.0,
    }
    report_df = JOBS["dashboard_refresh"](
        spark, make_data_folder(tmp_path, served_laps=[lap])
    )
    charts = {row["chart"] for row in report_df.collect()}
    assert "fastest_lap_ranking" in charts and "session_leaderboard" not in charts
