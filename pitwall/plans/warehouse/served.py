"""Read and copy the warehouse table exports in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.parallel import map_concurrently
from pitwall.schemas import SERVED_TABLES
from pitwall.sinks.warehouse import Warehouse, open_warehouse
from pitwall.sources.tables import read_table


def read_warehouse_export(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both exported warehouse tables, keyed by warehouse table name."""
    return {
        name: read_table(spark, data_dir, export_name)
        for name, export_name in SERVED_TABLES.items()
    }


def copy_warehouse_export(
    spark: SparkSession, data_dir: str, location: str
) -> Warehouse:
    """Create a writable warehouse at ``location`` with exactly the exported rows, including duplicates."""
    warehouse = open_warehouse(spark, location)
    exported_tables = read_warehouse_export(spark, data_dir)
    map_concurrently(
        spark, lambda name: warehouse[name].replace(exported_tables[name]), warehouse
    )
    return warehouse
