"""Position report history for streaming jobs, organised for efficient as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from pitwall.functions.times import time_bucket_index
from pitwall.operators.joins import splittable, union_by_name
from pitwall.operators.latest import get_latest_per_key
from pitwall.parallel import run_concurrently
from pitwall.schemas import BIGINT, CAR_KEY, POSITION_FIELDS, Envelope, build_schema
from pitwall.sinks.table import ParquetTable


class PositionLog:
    """Stores reports by car and hourly bucket, with a separate table for the latest report in each bucket.

    An as-of match is either in the same hour as the lookup timestamp or is the latest report of an earlier
    hour, so a batch never needs to scan a car's full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        envelope: Envelope,
        **extra_columns: DataType,
    ):
        self._spark = spark
        self._car = [*envelope.scope, *CAR_KEY]
        self._order = ["date", *envelope.arrival]
        schema = build_schema(
            *envelope.columns, *POSITION_FIELDS, hour=BIGINT, **extra_columns
        )
        self._reports = ParquetTable(
            spark, f"{location}/reports", schema, sorted_by=[*self._car, "hour"]
        )
        self._closing = ParquetTable(
            spark, f"{location}/closing_reports", schema, [*self._car, "hour"]
        )

    def add(self, reports: DataFrame, token: str) -> None:
        """Store reports, which must have a non-null car key and date."""
        bucketed_reports = reports.withColumn("hour", _hour_bucket("date")).select(
            *self._reports.schema.names
        )
        stored_latest = self._closing.lookup(
            bucketed_reports.select(*self._closing.key), before=token
        )
        run_concurrently(
            self._spark,
            lambda: self._reports.write(bucketed_reports, token),
            lambda: self._closing.write(
                get_latest_per_key(
                    union_by_name([bucketed_reports, stored_latest]),
                    self._closing.key,
                    self._order,
                ),
                token,
            ),
        )

    def closing_reports(self, cars: DataFrame, before: str) -> DataFrame:
        """Return the latest report per hour for each of the given cars."""
        return self._closing.lookup(cars.select(*self._car), before)

    def around_starts(self, laps: DataFrame, before: str) -> DataFrame:
        """Return the candidate reports for an as-of join on each lap's start time."""
        lookup_keys = laps.select(*self._car, _hour_bucket("date_start").alias("hour"))
        return union_by_name(
            [
                self._reports.lookup(lookup_keys, before),
                self.closing_reports(laps, before),
            ]
        )


def find_affected_laps(
    changes: DataFrame, laps_table: ParquetTable, car_key: list[str], before: str
) -> DataFrame:
    """Return stored laps that start at or after the ``date`` of a change to their car, such as a new report."""
    earliest_changes = splittable(
        changes.groupBy(*car_key).agg(F.min("date").alias("earliest"))
    )
    # The minimum date across all cars is pushed down to the Parquet scan to skip older laps.
    recent_laps = laps_table.lookup(
        changes.select(*car_key),
        before,
        where=col("date_start") >= changes.agg(F.min("date")).scalar(),
    )
    return (
        recent_laps.join(earliest_changes, car_key)
        .filter("date_start >= earliest")
        .select(*laps_table.schema.names)
    )


def _hour_bucket(time_column: str) -> Column:
    return time_bucket_index(time_column, 3600)
