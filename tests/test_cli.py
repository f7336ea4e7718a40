"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from pitwall import cli
from pitwall.catalog import JOBS
from pitwall.plans.dashboard.refresh import read_chart
from pitwall.schemas import ENRICHED_LAP_FIELDS, LAP_TABLE, TOPIC_TABLES
from pitwall.sinks.table import ParquetTable
from pitwall.sinks.warehouse import open_warehouse
from pitwall.sources.store import read_store_table
from pitwall.sources.tables import read_table, table_path
from pitwall.streaming.messages import SessionEnds
from tests.comparing import assert_matches_reference_sql
from tests.tables import new_database


@pytest.fixture
def pitwall(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_prints_every_job(pitwall, capsys):
    pitwall("list")
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert listed_jobs == list(JOBS)


def test_describe_prints_job_description(pitwall, capsys):
    pitwall("describe", "overtakes")
    assert "one row per pass" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_run_saves_result(spark, pitwall, awkward_data, tmp_path):
    pitwall("run", "position_latest", awkward_data, "--save", tmp_path / "result")
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "result")), awkward_data, "position_latest"
    )


def test_sql_queries_tables_and_job_views(pitwall, awkward_data, capsys):
    query = "SELECT bool_and(reports > 0) AS all_report FROM position_latest JOIN positions USING (ingest_seq)"
    pitwall("sql", awkward_data, query, "--view", "position_latest")
    assert "|true" in capsys.readouterr().out


def test_view_maintains_output_table(spark, pitwall, awkward_data, tmp_path):
    paths = awkward_data, str(tmp_path / "output"), str(tmp_path / "state")
    pitwall("view", "session_ends", *paths)
    assert_matches_reference_sql(
        SessionEnds(spark, *paths).result(), awkward_data, "session_end_stream"
    )


def test_replay_and_decode_preserve_record_counts(
    spark, pitwall, awkward_data, tmp_path
):
    pitwall("replay", awkward_data, tmp_path / "topics")
    pitwall(
        "view",
        "topic_decoder",
        tmp_path / "topics",
        tmp_path,
        tmp_path / "state",
        "--save",
        tmp_path / "decoded",
    )
    counts = dict(
        spark.read.parquet(str(tmp_path / "decoded")).groupBy("topic").count().collect()
    )
    assert counts == {
        topic: read_table(spark, awkward_data, name).count()
        for topic, name in TOPIC_TABLES.items()
    }


def test_superseded_lists_folders_older_than_last_two_versions(
    spark, pitwall, tmp_path, capsys
):
    table = ParquetTable(spark, str(tmp_path / "charts/one"), spark.range(1).schema)
    for token in ("oldest", "older", "newest"):
        table.replace(spark.range(1), token)
    pitwall("superseded", tmp_path)
    assert [
        line.rpartition("-")[2] for line in capsys.readouterr().out.splitlines()
    ] == ["oldest"]


def test_topics_load_into_jdbc_store_and_warehouse(
    spark, pitwall, awkward_data, tmp_path
):
    topics_path = table_path(awkward_data, "topic_records")
    store_url = new_database()
    warehouse_url = new_database()
    pitwall(
        "process",
        topics_path,
        tmp_path,
        tmp_path / "state",
        "--producer",
        "landed",
        "--store",
        store_url,
    )
    laps_df = read_store_table(spark, store_url, LAP_TABLE).select(*ENRICHED_LAP_FIELDS)
    assert_matches_reference_sql(laps_df, awkward_data, "lap_enrichment_job")
    pitwall("sync", store_url, warehouse_url, tmp_path / "state")
    pitwall("audit", store_url, warehouse_url, "--save", tmp_path / "findings")
    assert not any(
        table.read().isEmpty()
        for table in open_warehouse(spark, warehouse_url).values()
    )
    assert spark.read.parquet(str(tmp_path / "findings")).isEmpty()


def test_warehouse_sync_audit_repair_and_dashboard(
    spark, pitwall, awkward_data, tmp_path, capsys
):
    warehouse_path = str(tmp_path / "warehouse")
    pitwall("sync", awkward_data, warehouse_path, tmp_path / "state")
    lap_table = open_warehouse(spark, warehouse_path)[LAP_TABLE]
    lap_table.replace(lap_table.read().filter("driver_number != 44"))
    pitwall("audit", awkward_data, warehouse_path)
    assert "missing" in capsys.readouterr().out
    pitwall("repair", awkward_data, warehouse_path)
    pitwall("audit", awkward_data, warehouse_path)
    assert "missing" not in capsys.readouterr().out
    pitwall("dashboard", warehouse_path, tmp_path / "charts")
    assert (
        read_chart(spark, str(tmp_path / "charts"), "session_leaderboard")
        .filter("driver_number = 44")
        .count()
        == 1
    )
