"""Change history and completeness checks for lap records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from pitwall.functions.values import all_not_null, concat_matching_names
from pitwall.operators.latest import filter_changed_rows
from pitwall.operators.running import with_row_number
from pitwall.operators.slices import find_slices
from pitwall.schemas import LAP_FIELDS, LAP_KEY, LAP_VALUES
from pitwall.sources.tables import read_table
from pitwall.workspace import new_folder, save


def build_lap_history(laps: DataFrame) -> DataFrame:
    """Return the records that changed a lap, with a per-lap version number and the names of the changed fields."""
    order_by = ["ingest_seq"]
    valid_laps = laps.filter(all_not_null(*LAP_KEY))
    slices = find_slices(valid_laps, LAP_KEY, order_by)
    changes = filter_changed_rows(valid_laps, LAP_KEY, order_by, LAP_VALUES, slices)
    versions = with_row_number(changes, LAP_KEY, order_by, "version", slices)
    changed_fields = concat_matching_names(
        {field: ~col(field).eqNullSafe(col("previous")[field]) for field in LAP_VALUES}
    )
    return versions.select(
        "ingest_seq",
        *LAP_FIELDS,
        col("version").cast("int"),
        when(isnotnull("previous"), changed_fields).alias("changed_fields"),
    )


def lap_changes(spark: SparkSession, data: str) -> DataFrame:
    """Return the change history of each lap, dropping consecutive duplicates.

    A lap's first record is version 1. Reverting to an earlier value counts as another change.
    """
    return build_lap_history(read_table(spark, data, "laps"))


def split_by_completeness(laps: DataFrame, location: str) -> DataFrame:
    """Write complete lap records to ``destination=clean`` and the rest to ``destination=quarantine``, listing missing fields."""
    is_complete = all_not_null(*LAP_FIELDS)
    classified = laps.select(
        "ingest_seq",
        *LAP_FIELDS,
        is_complete.alias("is_complete"),
        concat_matching_names({field: isnull(field) for field in LAP_FIELDS}).alias(
            "missing_fields"
        ),
        when(is_complete, "clean").otherwise("quarantine").alias("destination"),
    )
    return save(classified, location, "destination").drop("destination")


def lap_completeness_split(spark: SparkSession, data: str) -> DataFrame:
    """Separate complete lap records from incomplete ones, and list each record's missing fields.

    Returns one row per record. Only nulls count as missing; zero, negative and NaN values do not.
    """
    return split_by_completeness(
        read_table(spark, data, "laps"), new_folder(spark, "lap-completeness")
    )
