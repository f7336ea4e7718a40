"""Repair a warehouse that interrupted syncs left inconsistent with the store.

Each repair is computed from the table's current state and applied in one atomic write,
so it is safe to rerun after a failure. The ``(spark, data)`` jobs run
the repairs against a copy of the warehouse export in the data folder.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from pitwall.operators.joins import semi_join, splittable, union_by_name
from pitwall.parallel import map_concurrently
from pitwall.plans.warehouse.audit import (
    DOUBLED,
    MISSING,
    STALE,
    Tables,
    compare_ids,
    get_warehouse_sessions,
)
from pitwall.plans.warehouse.served import copy_warehouse_export
from pitwall.schemas import LAP_TABLE
from pitwall.sinks.locations import Table
from pitwall.sinks.warehouse import Warehouse, read_warehouse, union_warehouse_tables
from pitwall.sources.store import read_store, read_store_table
from pitwall.workspace import materialise, new_folder

log = logging.getLogger(__name__)

_REPAIR_ACTIONS = {MISSING: "inserted", STALE: "updated", DOUBLED: "deduplicated"}


def backfill_missing_rows(warehouse: Warehouse, stored: Tables) -> DataFrame:
    """For sessions already in the warehouse, insert the store rows whose ids are missing from each table.

    Returns the inserted rows; ``below_cursor`` flags those that an incremental sync by id would never have copied.
    """
    warehouse_tables = read_warehouse(warehouse)
    sessions = get_warehouse_sessions(*warehouse_tables.values())

    def backfill_table(name: str) -> DataFrame:
        missing = semi_join(stored[name], sessions).join(
            warehouse_tables[name].select("id").distinct(), "id", "left_anti"
        )
        cursors = splittable(
            warehouse_tables[name]
            .groupBy("session_key")
            .agg(F.max("id").alias("cursor"))
        )
        inserted = materialise(missing.join(cursors, "session_key", "left"))
        warehouse[name].write(inserted)
        return inserted

    inserted = union_warehouse_tables(
        map_concurrently(sessions.sparkSession, backfill_table, warehouse)
    )
    return inserted.withColumn(
        "below_cursor", coalesce(col("id") < col("cursor"), lit(False))
    ).drop("cursor")


def warehouse_dedup_insert(spark: SparkSession, data: str) -> DataFrame:
    """Backfill the gaps that failed batches left in the warehouse, and list the inserted rows.

    Ids already in the warehouse are left unchanged, even if they are stale or duplicated.
    """
    inserted = backfill_missing_rows(
        copy_warehouse_export(spark, data, new_folder(spark, "fill-holes")),
        read_store(spark, data),
    )
    return inserted.select(
        "table_name", "id", "session_key", "event_time", "below_cursor"
    )


class MergeResult(NamedTuple):
    """Result of a merge: the ``status`` of every repaired id, and the number of orphaned or duplicate rows deleted."""

    findings: DataFrame
    removed_rows: int


def merge_revisions(table: Table, stored: DataFrame) -> MergeResult:
    """Make a warehouse table match the store for the sessions it contains, writing only the ids that differ."""
    warehouse_df = table.read()
    expected = materialise(semi_join(stored, get_warehouse_sessions(warehouse_df)))
    mismatches = materialise(
        compare_ids(warehouse_df, expected, expected=expected).filter(
            isnotnull("status")
        )
    )
    table.write(
        expected.join(mismatches, "id", "left_semi"),
        remove=warehouse_df.join(mismatches, "id", "left_semi"),
    )
    removed_per_id = col("served_copies") - col("status").isin(STALE, DOUBLED).cast(
        "int"
    )
    removed_rows = mismatches.agg(zeroifnull(F.sum(removed_per_id))).first()[0]
    log.info("removed %d orphaned or doubled rows from the warehouse", removed_rows)
    return MergeResult(mismatches.select("id", "status"), removed_rows)


def warehouse_merge_revisions(spark: SparkSession, data: str) -> DataFrame:
    """Merge updated laps, which an incremental sync by id misses, into the warehouse and return its lap table.

    Orphaned rows are deleted, and each remaining id appears once, with the ``action`` applied to it.
    """
    table = copy_warehouse_export(spark, data, new_folder(spark, "merge-revisions"))[
        LAP_TABLE
    ]
    mismatches = merge_revisions(
        table, read_store_table(spark, data, LAP_TABLE)
    ).findings
    actions = mismatches.replace(_REPAIR_ACTIONS, subset="status").withColumnRenamed(
        "status", "action"
    )
    return table.read().join(actions, "id", "left").fillna({"action": "unchanged"})


def backfill_sessions(table: Table, stored: DataFrame) -> DataFrame:
    """Load every store session that is missing or out of sync in a warehouse table. Returns one row per session."""
    warehouse_df = table.read()
    plan = materialise(_plan_sessions(stored, warehouse_df))
    sessions_to_load = plan.filter(col("action") != "kept")
    to_insert, to_delete = (
        df.join(sessions_to_load, "session_key", "left_semi")
        for df in (stored, warehouse_df)
    )
    table.write(to_insert, remove=to_delete)
    stats_after = (
        table.read()
        .groupBy("session_key")
        .agg(count("*").alias("rows_after"), F.max("id").alias("max_id_after"))
    )
    return plan.join(stats_after, "session_key")


def warehouse_session_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Backfill all sessions into the warehouse, replacing a session only if it differs from the store.

    Returns one row per table and session: ``created``, ``replaced`` or ``kept``. Sessions absent from the store are kept.
    """
    warehouse = copy_warehouse_export(
        spark, data, new_folder(spark, "session-backfill")
    )
    store_tables = read_store(spark, data)
    reports = map_concurrently(
        spark,
        lambda name: backfill_sessions(warehouse[name], store_tables[name]),
        warehouse,
    )
    return union_by_name(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )


def _plan_sessions(stored: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return each session's ``action`` and ``rows_before``. Values are compared only for sessions in the warehouse."""
    sessions = get_warehouse_sessions(warehouse_df)
    store_rows = semi_join(stored, sessions).withColumn("is_served", lit(False))
    combined = union_by_name(
        [store_rows, warehouse_df.withColumn("is_served", lit(True))]
    )
    row_counts = combined.groupBy(*warehouse_df.columns).agg(
        count_if("is_served").alias("served"),
        count_if(~col("is_served")).alias("stored"),
    )
    must_replace = (F.sum("stored") > 0) & bool_or(col("served") != col("stored"))
    compared = row_counts.groupBy("session_key").agg(
        when(must_replace, "replaced").otherwise("kept").alias("action"),
        F.sum("served").alias("rows_before"),
    )
    missing_sessions = (
        stored.select("session_key")
        .distinct()
        .join(sessions, "session_key", "left_anti")
    )
    created = missing_sessions.withColumns(
        {"action": lit("created"), "rows_before": lit(0)}
    )
    return union_by_name([compared, created]).filter(isnotnull("session_key"))
