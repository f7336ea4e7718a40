"""Enrich laps with the position at lap start and driver details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from pitwall.functions.values import all_not_null
from pitwall.operators.asof import asof_join, find_asof_slices
from pitwall.operators.joins import salted_join
from pitwall.operators.latest import get_latest_per_key
from pitwall.schemas import (
    CAR_KEY,
    DRIVER_DETAILS,
    ENRICHED_LAP_FIELDS,
    LANDED_ENVELOPE,
    LAP_FIELDS,
    LAP_KEY,
    Envelope,
)
from pitwall.sources.tables import read_table

ENRICHED_VIEW = "enriched_laps"


def with_position_at_lap_start(
    laps: DataFrame,
    positions: DataFrame,
    position_columns: Sequence[str] = ("position",),
    envelope: Envelope = LANDED_ENVELOPE,
) -> DataFrame:
    """Add a ``version`` struct with the ``position_columns`` of the car's position report as of lap start."""
    return asof_join(
        laps,
        positions,
        [*envelope.scope, *CAR_KEY],
        "date_start",
        "date",
        envelope.arrival,
        position_columns,
    )


def get_latest_drivers(
    drivers: DataFrame, envelope: Envelope = LANDED_ENVELOPE
) -> DataFrame:
    """Return the latest driver record for each car. All details come from that record, including nulls."""
    valid_drivers = drivers.filter(all_not_null(*CAR_KEY)).select(
        *envelope.columns, *CAR_KEY, *DRIVER_DETAILS
    )
    return get_latest_per_key(
        valid_drivers, [*envelope.scope, *CAR_KEY], envelope.arrival
    )


def enrich_laps(
    laps: DataFrame,
    positions: DataFrame,
    drivers: DataFrame,
    envelope: Envelope = LANDED_ENVELOPE,
) -> DataFrame:
    """Return each lap's latest record that has a position at lap start, joined to the car's latest driver details.

    A later record without a position therefore does not supersede an earlier one.
    """
    car_key = [*envelope.scope, *CAR_KEY]
    valid_laps = laps.filter(all_not_null(*LAP_KEY, "date_start")).select(
        *envelope.columns, *LAP_FIELDS
    )
    asof_args = valid_laps, positions, car_key, "date_start", "date", envelope.arrival
    slices = find_asof_slices(*asof_args)
    with_position = asof_join(*asof_args, ["position"], slices).select(
        *valid_laps.columns, "version.position"
    )
    latest_laps = get_latest_per_key(
        with_position.filter(isnotnull("position")),
        [*car_key, "lap_number"],
        envelope.arrival,
    )
    driver_details = get_latest_drivers(drivers, envelope).drop(*envelope.arrival)
    enriched = salted_join(
        latest_laps, driver_details, car_key, "lap_number", "left", slices
    )
    return enriched.select(*ENRICHED_LAP_FIELDS, *envelope.columns)


def enriched_laps(spark: SparkSession, data: str) -> DataFrame:
    """Compute the enriched lap table in batch, and register it as the temporary view ``enriched_laps``.

    Returns one row per lap that has a position at lap start, with details from the car's latest driver record.
    """
    laps, positions, drivers = (
        read_table(spark, data, name) for name in ("laps", "positions", "drivers")
    )
    enriched = enrich_laps(laps, positions, drivers).select(*ENRICHED_LAP_FIELDS)
    enriched.createOrReplaceTempView(ENRICHED_VIEW)
    return enriched


def laps_asof_position(spark: SparkSession, data: str) -> DataFrame:
    """Join every lap record to its position report as of lap start, with no lookback limit.

    A report dated exactly at lap start matches. If no report matches, the three position columns are null.
    """
    laps = read_table(spark, data, "laps")
    positions = read_table(spark, data, "positions")
    return with_position_at_lap_start(
        laps, positions, ["position", "date", "ingest_seq"]
    ).select(
        "ingest_seq",
        *LAP_FIELDS,
        "version.position",
        col("version.date").alias("position_date"),
        col("version.ingest_seq").alias("position_seq"),
    )


def laps_with_drivers(spark: SparkSession, data: str) -> DataFrame:
    """Left join lap records to all driver records for the same car.

    Duplicate keys on either side fan out. ``driver_came_later`` flags the rows a streaming join would have had to update.
    """
    laps = read_table(spark, data, "laps").withColumnRenamed("ingest_seq", "lap_seq")
    driver_renames = {"ingest_seq": "driver_seq", "arrived_at": "named_at"}
    drivers = read_table(spark, data, "drivers").withColumnsRenamed(driver_renames)
    is_late_driver = (col("named_at") > col("arrived_at")).alias("driver_came_later")
    joined = salted_join(laps, drivers, CAR_KEY, "lap_seq", "left")
    return joined.select(
        "lap_seq", "driver_seq", *LAP_FIELDS, *DRIVER_DETAILS, is_late_driver
    )


def compute_enrichment_coverage(
    laps: DataFrame, positions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Count each session's lap records by outcome: the first enrichment check they fail, or ``enriched``."""
    failure_conditions = {
        "bad_key": ~all_not_null(*LAP_KEY),
        "no_start": isnull("date_start"),
        "no_report": isnull("version"),
        "null_position": isnull("version.position"),
    }
    failure_reason = coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    counts_per_car = (
        with_position_at_lap_start(laps, positions)
        .groupBy(*CAR_KEY, failure_reason.alias("obstacle"))
        .count()
    )
    cars_with_driver = drivers.select(
        *CAR_KEY, lit("enriched").alias("with_driver")
    ).distinct()
    outcome = coalesce("obstacle", "with_driver", lit("no_driver"))
    outcome_counts = [
        F.sum(when(outcome == name, col("count")).otherwise(0)).alias(name)
        for name in (*failure_conditions, "no_driver", "enriched")
    ]
    return (
        counts_per_car.join(cars_with_driver, CAR_KEY, "left")
        .groupBy("session_key")
        .agg(F.sum("count").alias("records"), *outcome_counts)
    )


def lap_enrichment_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report per session why lap records are excluded from the lap table or loaded without a driver.

    Each record is counted once, so the six counts add up to ``records``. Null session keys form their own group.
    """
    return compute_enrichment_coverage(
        *(read_table(spark, data, name) for name in ("laps", "positions", "drivers"))
    )
