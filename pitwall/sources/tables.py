"""Batch and streaming readers for the landed Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitwall.files import Location
from pitwall.operators.joins import union_by_name
from pitwall.schemas import LANDED_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in a data folder. It may point to a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files at ``path`` using the schema of ``table_name``, starting from the earliest file.

    Each micro-batch reads every file landed since the previous one, so row and file order within a delivery
    does not matter. Jobs that depend on arrival order fail if a later delivery contains earlier rows.
    """
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob pattern, so pass a single file as a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return spark.readStream.schema(LANDED_SCHEMAS[table_name]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from the data folder."""
    return stream_files(spark, table_path(data_dir, table_name), table_name)


def stream_tables(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Union several tables into one stream, tagging each row with its ``source_table``."""
    return union_by_name(
        stream_table(spark, data_dir, name).withColumn("source_table", lit(name))
        for name in table_names
    )


def select_table_rows(batch: DataFrame, table_name: str) -> DataFrame:
    """Select one table's rows and columns from a micro-batch of :func:`stream_tables`."""
    return batch.filter(col("source_table") == table_name).select(
        *LANDED_SCHEMAS[table_name].names
    )
