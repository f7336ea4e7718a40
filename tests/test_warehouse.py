"""Tests that warehouse sync and repair jobs can be safely rerun after a failure at any step."""

from pathlib import Path

import pytest

from pitwall.plans.warehouse.audit import reconcile
from pitwall.plans.warehouse.repair import (
    backfill_sessions,
    backfill_missing_rows,
    merge_revisions,
)
from pitwall.plans.warehouse.served import copy_warehouse_export
from pitwall.plans.warehouse.sessions import current_session
from pitwall.plans.warehouse.sync import TableSync, cold_start, poll_store, sync_once
from pitwall.schemas import (
    LANDED_ENVELOPE,
    LAP_TABLE,
    MESSAGE_FIELDS,
    MESSAGE_TABLE,
    build_schema,
)
from pitwall.sinks.store import MessageStore
from pitwall.sinks.warehouse import open_warehouse, read_warehouse
from pitwall.sources.store import read_store
from tests.comparing import to_sorted_rows
from tests.failures import INJECTED_FAILURE_MESSAGE, failing_write
from tests.tables import at, make_data_folder, make_dataframe, land, new_database


def stored_laps(*ids, session_key=0):
    return [
        {
            "id": id_,
            "session_key": session_key,
            "driver_number": 1,
            "lap_number": id_ % 1000,
        }
        for id_ in ids
    ]


@pytest.fixture
def locations(tmp_path):
    return str(tmp_path / "served"), str(tmp_path / "state")


@pytest.mark.parametrize("failing_table", ["/served/", "/cursors/"])
def test_failed_sync_preserves_cursor_and_completes_on_retry(
    spark, tmp_path, locations, failing_table
):
    sync = TableSync(
        spark,
        LAP_TABLE,
        make_data_folder(tmp_path / "store", stored_laps=stored_laps(1, 2)),
        *locations,
    )
    sync.advance(0)
    land(tmp_path / "store", "stored_laps", stored_laps(3, 2**40))
    with failing_write(table=failing_table), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        sync.advance(0)
    assert sync.cursor(0) == 2
    sync.advance(0)
    assert sync.cursor(0) == 2**40
    assert sorted(row["id"] for row in sync.target.read().collect()) == [1, 2, 3, 2**40]


def test_cold_start_is_idempotent_and_leaves_nothing_to_sync(
    spark, awkward_data, locations
):
    initial_rows = to_sorted_rows(
        cold_start(spark, awkward_data, *locations).select("table_name", "id")
    )
    assert initial_rows
    assert (
        to_sorted_rows(
            cold_start(spark, awkward_data, *locations).select("table_name", "id")
        )
        == initial_rows
    )
    assert sync_once(spark, awkward_data, *locations).isEmpty()


def test_database_polling_recovers_from_failure_and_switches_sessions(spark, locations):
    database = new_database()
    session_keys, ids_per_poll = [7, 7, 8, 7], []

    def append_next_message():
        row = (
            len(ids_per_poll),
            session_keys[len(ids_per_poll)],
            at(len(ids_per_poll)),
            None,
            None,
            "text",
        )
        MessageStore(spark, database, LANDED_ENVELOPE).append(
            make_dataframe(spark, build_schema("ingest_seq", *MESSAGE_FIELDS), [row])
        )

    def record_poll_and_check_done():
        ids_per_poll.append(
            sorted(
                row["id"]
                for row in open_warehouse(spark, locations[0])[MESSAGE_TABLE]
                .read()
                .collect()
            )
        )
        if len(ids_per_poll) < len(session_keys):
            append_next_message()
        return len(ids_per_poll) == len(session_keys)

    append_next_message()
    with failing_write(table=f"/served/{MESSAGE_TABLE}"):
        poll_store(
            spark,
            database,
            *locations,
            poll_seconds=0,
            backoff_seconds=0,
            until=record_poll_and_check_done,
        )
    assert ids_per_poll == [[1], [1, 2], [3], [1, 2, 4]]


def test_jdbc_warehouse_supports_sync_session_switch_and_repair(spark, tmp_path):
    store = tmp_path / "store"
    database = new_database()
    sync = TableSync(
        spark,
        LAP_TABLE,
        make_data_folder(store, stored_laps=stored_laps(1)),
        database,
        str(tmp_path),
    )

    def append_and_sync(session_key, *ids):
        land(store, "stored_laps", stored_laps(*ids, session_key=session_key))
        sync.follow(session_key)
        return sorted(row["id"] for row in sync.target.read().collect())

    assert append_and_sync(0, 2) == [1, 2]
    assert append_and_sync(5, 4) == [4]
    assert append_and_sync(5, 3, 6) == [4, 6]
    merge_revisions(sync.target, read_store(spark, str(store))[LAP_TABLE])
    assert append_and_sync(5) == [3, 4, 6]


def test_sync_without_new_rows_writes_nothing(spark, tmp_path, locations):
    sync = TableSync(
        spark,
        LAP_TABLE,
        make_data_folder(tmp_path / "store", stored_laps=stored_laps(1)),
        *locations,
    )
    sync.advance(0)
    with failing_write():
        assert sync.advance(0).isEmpty()


def test_current_session_falls_back_to_laps_when_messages_are_unreadable(
    spark, tmp_path
):
    data_dir = make_data_folder(tmp_path, stored_laps=stored_laps(1, session_key=5))
    # Simulate a corrupt Parquet file.
    Path(data_dir, "stored_control.parquet", "broken.parquet").write_bytes(
        b"not parquet at all"
    )
    assert current_session(spark, data_dir).collect() == [
        ("stored_laps", 5, 1, None, True)
    ]


def test_backfill_after_partial_failure_adds_no_duplicate_ids(
    spark, awkward_data, tmp_path
):
    warehouse = copy_warehouse_export(spark, awkward_data, str(tmp_path))
    store_dfs = read_store(spark, awkward_data)
    expected = to_sorted_rows(
        reconcile(store_dfs, read_warehouse(warehouse)).filter("status != 'missing'")
    )
    with failing_write(table=MESSAGE_TABLE), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        backfill_missing_rows(warehouse, store_dfs)
    assert {
        row["table_name"]
        for row in backfill_missing_rows(warehouse, store_dfs).collect()
    } == {MESSAGE_TABLE}
    assert to_sorted_rows(reconcile(store_dfs, read_warehouse(warehouse))) == expected


def test_merge_counts_removed_rows_and_is_idempotent(spark, tmp_path):
    warehouse_laps = [*stored_laps(1, 1, 1, 2, 9), {**stored_laps(2)[0], "st_speed": 1}]
    data_dir = make_data_folder(
        tmp_path / "data", stored_laps=stored_laps(1, 2, 3), served_laps=warehouse_laps
    )
    table = copy_warehouse_export(spark, data_dir, str(tmp_path))[LAP_TABLE]
    store_df = read_store(spark, data_dir)[LAP_TABLE]
    assert merge_revisions(table, store_df).removed_rows == 4
    assert merge_revisions(table, store_df).findings.isEmpty()
    assert to_sorted_rows(table.read()) == to_sorted_rows(store_df)


def test_session_backfill_is_idempotent(spark, awkward_data, tmp_path):
    table = copy_warehouse_export(spark, awkward_data, str(tmp_path))[LAP_TABLE]
    store_df = read_store(spark, awkward_data)[LAP_TABLE]
    assert {row["action"] for row in backfill_sessions(table, store_df).collect()} == {
        "created",
        "kept",
        "replaced",
    }
    assert {row["action"] for row in backfill_sessions(table, store_df).collect()} == {
        "kept"
    }


def test_idle_polls_do_not_truncate_table_again_when_session_has_no_rows(
    spark, tmp_path, locations
):
    sync = TableSync(
        spark,
        MESSAGE_TABLE,
        make_data_folder(tmp_path / "store", stored_laps=stored_laps(1)),
        *locations,
    )
    for _ in range(3):
        sync.follow(0)
    assert len(list(Path(sync.target.location).iterdir())) == 1
