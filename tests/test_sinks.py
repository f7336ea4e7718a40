"""Tests for table and store sinks, backed by Parquet directories and an embedded database."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from pitwall.schemas import (
    ENRICHED_LAP_FIELDS,
    LANDED_ENVELOPE,
    MESSAGE_FIELDS,
    MESSAGE_TABLE,
    build_schema,
    warehouse_schema,
)
from pitwall.sinks import table as tables
from pitwall.sinks.store import LapStore, MessageStore, open_store_table
from pitwall.sinks.table import ParquetTable, list_superseded_folders
from tests.comparing import to_sorted_rows
from tests.failures import INJECTED_FAILURE_MESSAGE, failing_write
from tests.tables import at, make_dataframe, new_database

SCHEMA = build_schema("session_key", "message")


@pytest.fixture
def keyed(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "keyed"), SCHEMA, ["session_key"])


@pytest.fixture(params=["folder", "database"])
def store_location(request, tmp_path):
    return str(tmp_path) if request.param == "folder" else new_database()


def laps(spark, durations):
    rows = [
        (1, at(lap), 44, duration, lap, 300, 2, "ABC", "Ærø 🏁", None)
        for lap, duration in durations.items()
    ]
    return make_dataframe(spark, build_schema(*ENRICHED_LAP_FIELDS), rows)


def test_write_upserts_and_deletes_by_key_and_preserves_earlier_snapshots(spark, keyed):
    assert keyed.read().isEmpty()
    keyed.write(
        make_dataframe(spark, SCHEMA, [(1, "a"), (2, "a"), (None, "a")]), "first"
    )
    snapshot_df = keyed.read()
    keyed.write(
        make_dataframe(spark, SCHEMA, [(None, "b"), (3, "b")]),
        "second",
        remove=snapshot_df.filter("session_key = 2"),
    )
    assert dict(keyed.read().collect()) == {1: "a", 3: "b", None: "b"}
    assert (
        to_sorted_rows(snapshot_df)
        == to_sorted_rows(keyed.read(before="second"))
        == [(1, "a"), (2, "a"), (None, "a")]
    )


def test_write_is_atomic_and_idempotent(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    df = make_dataframe(spark, SCHEMA, [(1, "a")])
    with failing_write(), pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        table.write(df, "batch")
    assert table.read().isEmpty()
    table.write(df, "batch")
    table.write(df, "batch")
    assert to_sorted_rows(table.read()) == [(1, "a")]


def test_compaction_preserves_read_results(spark, keyed, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    expected = {}
    for index in range(7):
        upsert_key = index % 4
        delete_key = (index * 3 + 1) % 4
        expected_before = dict(expected)
        expected.pop(delete_key, None)
        expected[upsert_key] = str(index)
        keyed.write(
            make_dataframe(spark, SCHEMA, [(upsert_key, str(index))]),
            f"t{index}",
            make_dataframe(spark, SCHEMA, [(delete_key, "")]),
        )
        assert dict(keyed.read().collect()) == expected
        assert dict(keyed.read(before=f"t{index}").collect()) == expected_before
    superseded_folders = list_superseded_folders(spark, str(tmp_path))
    active_files = [
        *keyed.read().inputFiles(),
        *keyed.read(before="t6").inputFiles(),
        *keyed.written("t6").inputFiles(),
    ]
    assert superseded_folders
    assert not any(
        folder in file for folder in superseded_folders for file in active_files
    )


def test_required_column_rejects_nulls(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), warehouse_schema(MESSAGE_TABLE))
    with pytest.raises(PySparkException, match="id is required"):
        table.write(
            make_dataframe(
                spark,
                build_schema(*table.schema.names),
                [(None, 1, None, None, None, None)],
            )
        )


def test_upsert_preserves_existing_ids_and_assigns_higher_ids_to_new_laps(
    spark, store_location
):
    def read_stored_laps():
        return sorted(
            LapStore(spark, store_location)
            .table.read()
            .select("id", "lap_number", "lap_duration")
            .collect()
        )

    LapStore(spark, store_location).upsert(laps(spark, {1: 90.0, 2: None, 3: 92.0}))
    assert read_stored_laps() == [(1, 1, 90.0), (2, 2, None), (3, 3, 92.0)]
    for _ in range(2):
        recomputed_df = laps(spark, dict.fromkeys([0, 2, 3]))
        LapStore(spark, store_location).upsert(
            laps(spark, {0: 89.0, 2: 91.0}), "batch", covering=recomputed_df
        )
        assert read_stored_laps() == [(1, 1, 90.0), (2, 2, 91.0), (4, 0, 89.0)]
    stored_lap_df = (
        LapStore(spark, store_location).table.read().filter(col("id") == 1).drop("id")
    )
    assert to_sorted_rows(stored_lap_df) == to_sorted_rows(laps(spark, {1: 90.0}))


def test_messages_are_deduplicated_by_ingest_seq_not_text(spark, store_location):
    def append_messages(*ingest_seqs):
        rows = [(seq, 1, None, "Flag", None, "SAME TEXT") for seq in ingest_seqs]
        store = MessageStore(spark, store_location, LANDED_ENVELOPE)
        store.append(
            make_dataframe(spark, build_schema("ingest_seq", *MESSAGE_FIELDS), rows)
        )
        return sorted(store.table.read().select("id", "ingest_seq").collect())

    assert append_messages(20, 10, 10) == [(1, 10), (2, 20)]
    assert append_messages(20, 30) == [(1, 10), (2, 20), (3, 30)]


def test_orphaned_write_is_listed_for_cleanup(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    df = make_dataframe(spark, SCHEMA, [(1, "a")])
    with failing_write(), pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        table.write(df)
    table.write(df)
    table.write(df)
    assert (
        list(map(Path, list_superseded_folders(spark, str(tmp_path))))
        == list(tmp_path.glob("_pending-*"))
        != []
    )


def test_database_enforces_constraints_and_failed_writes_leave_no_staging_table(spark):
    database = new_database()
    table = open_store_table(spark, database, MESSAGE_TABLE)
    invalid_rows = {
        "id is required": (None, 1, ""),
        "cannot accept a NULL": (1, None, ""),
        "truncation": (1, 1, "x" * 101),
    }
    for error, (row_id, session_key, flag) in invalid_rows.items():
        with pytest.raises((PySparkException, Py4JJavaError), match=error):
            table.write(
                make_dataframe(
                    spark,
                    build_schema(*table.schema.names),
                    [(row_id, session_key, None, None, flag, None)],
                )
            )
    table_names_df = (
        spark.read.jdbc(database, "SYS.SYSTABLES")
        .filter("TABLETYPE = 'T'")
        .select("TABLENAME")
    )
    assert to_sorted_rows(table_names_df) == [
        (MESSAGE_TABLE,),
        (f"{MESSAGE_TABLE}_writes",),
    ]
