"""Read-only reconciliation of the warehouse against the store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from pitwall.operators.joins import semi_join, salted_join, union_by_name
from pitwall.operators.running import WindowFrame, least, with_running_aggregates
from pitwall.operators.slices import find_slices
from pitwall.plans.warehouse.served import read_warehouse_export
from pitwall.sinks.warehouse import union_warehouse_tables
from pitwall.sources.store import read_store

Tables = Mapping[str, DataFrame]

MISSING = "missing"
ORPHAN = "orphan"
STALE = "stale"
DOUBLED = "doubled"


def compute_high_water_marks(
    store_tables: Tables, warehouse_tables: Tables
) -> DataFrame:
    """Return the warehouse high-water mark per table and session, with counts of pending and skipped rows."""
    keys = ["table_name", "session_key"]
    store_ids = union_warehouse_tables(store_tables).selectExpr(
        *keys, "id", "false AS is_served"
    )
    warehouse_ids = (
        union_warehouse_tables(warehouse_tables)
        .selectExpr(*keys, "id", "true AS is_served")
        .distinct()
    )
    ids = union_by_name([store_ids, warehouse_ids]).filter(isnotnull("session_key"))
    warehouse_id = when(col("is_served"), col("id"))
    is_stored = ~col("is_served")
    # A store id is pending if no warehouse id sorts after it, and was skipped if the next warehouse id is greater.
    windowed = with_running_aggregates(
        ids,
        keys,
        ["id", "is_served"],
        next_served=least(warehouse_id, WindowFrame.AFTER),
    )
    return windowed.groupBy(*keys).agg(
        F.max(when(is_stored, col("id"))).alias("stored_max_id"),
        F.max(warehouse_id).alias("cursor_id"),
        count_if(is_stored).alias("stored_rows"),
        count_if(is_stored & isnull("next_served")).alias("pending_rows"),
        count_if(is_stored & (col("next_served") > col("id"))).alias("skipped_rows"),
    )


def sync_high_water_marks(spark: SparkSession, data: str) -> DataFrame:
    """Recover the sync cursor of every table and session, with counts of pending and skipped rows.

    ``pending_rows`` are above the cursor and will be copied. ``skipped_rows`` are below it and need a backfill.
    """
    return compute_high_water_marks(
        read_store(spark, data), read_warehouse_export(spark, data)
    )


def get_warehouse_sessions(*warehouse_dfs: DataFrame) -> DataFrame:
    """Return the distinct session keys across the given warehouse tables."""
    return union_by_name(df.select("session_key") for df in warehouse_dfs).distinct()


def compare_ids(
    warehouse_df: DataFrame, store_df: DataFrame, expected: DataFrame
) -> DataFrame:
    """Return one row per id in ``warehouse_df`` or ``expected``, with a ``status`` that is null if the id is in sync.

    ``store_df`` must include all store rows whose ids are in the warehouse. ``expected`` contains the store rows
    that the warehouse should have.
    """
    row_struct = struct(*warehouse_df.columns)
    store_rows = store_df.to(warehouse_df.schema).select(
        "id", row_struct.alias("stored")
    )
    warehouse_counts = warehouse_df.groupBy("id", row_struct.alias("served")).count()
    compared = salted_join(
        warehouse_counts,
        store_rows,
        ["id"],
        "served",
        "left",
        find_slices(warehouse_df, ["id"]),
    ).selectExpr(
        "id",
        "stored.session_key AS stored_session",
        "served.session_key AS served_session",
        "count AS served_copies",
        "if(stored != served, count, 0) AS stale_copies",
    )
    id_summary = (
        union_by_name(
            [compared, expected.selectExpr("id", "session_key AS stored_session")]
        )
        .groupBy("id")
        .agg(
            coalesce(F.min("stored_session"), F.min("served_session")).alias(
                "session_key"
            ),
            bool_or(isnotnull("stored_session")).alias("is_stored"),
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("served_copies", "stale_copies")
            ),
        )
    )
    status = (
        when(col("served_copies") == 0, MISSING)
        .when(~col("is_stored"), ORPHAN)
        .when(col("stale_copies") > 0, STALE)
        .when(col("served_copies") > 1, DOUBLED)
    )
    return id_summary.select(
        "id", "session_key", status.alias("status"), "served_copies", "stale_copies"
    )


def reconcile(store_tables: Tables, warehouse_tables: Tables) -> DataFrame:
    """Return the ids that differ between store and warehouse. Sessions absent from the warehouse are not reported as missing."""
    sessions = get_warehouse_sessions(*warehouse_tables.values())

    def compare_table(name: str) -> DataFrame:
        store_rows = semi_join(store_tables[name], warehouse_tables[name].select("id"))
        compared = compare_ids(
            warehouse_tables[name],
            store_rows,
            expected=semi_join(store_tables[name], sessions),
        )
        return compared.select(lit(name).alias("table_name"), "*")

    return union_by_name(map(compare_table, warehouse_tables)).filter(
        isnotnull("status")
    )


def warehouse_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Compare store and warehouse row by row, and list the missing, orphaned, stale and duplicate ids.

    Returns one row per table and id that needs repair. An id that is both stale and duplicated is reported as stale.
    """
    return reconcile(read_store(spark, data), read_warehouse_export(spark, data))
