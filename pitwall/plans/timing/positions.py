"""The latest-position table, its history and its changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, struct, when, zeroifnull

from pitwall.functions.values import all_not_null, is_distinct_from
from pitwall.operators.latest import get_latest_per_key
from pitwall.operators.running import (
    WindowFrame,
    greatest,
    least,
    nearest,
    total,
    with_running_aggregates,
)
from pitwall.schemas import CAR_KEY
from pitwall.sources.tables import read_table


def filter_valid_reports(positions: DataFrame) -> DataFrame:
    """Return the reports with a non-null car key and date. The position itself may be null."""
    return positions.filter(all_not_null(*CAR_KEY, "date")).select(
        *CAR_KEY, "ingest_seq", "date", "position"
    )


def get_latest_reports(positions: DataFrame) -> DataFrame:
    """Return each car's latest report by date, with its report count. Ties go to the highest ``ingest_seq``."""
    return get_latest_per_key(
        filter_valid_reports(positions),
        CAR_KEY,
        ["date", "ingest_seq"],
        reports=count("*"),
    )


def position_latest(spark: SparkSession, data: str) -> DataFrame:
    """Keep each car's latest position report by event time. A late-arriving older report never replaces it.

    Returns one row per car that has a report with a non-null date. The latest position can be null.
    """
    return get_latest_reports(read_table(spark, data, "positions"))


def build_validity_periods(positions: DataFrame) -> DataFrame:
    """Return every valid report with its half-open validity period and its recency rank per car (1 is the latest)."""
    windowed = with_running_aggregates(
        filter_valid_reports(positions),
        CAR_KEY,
        ["date", "ingest_seq"],
        previous=nearest(struct("position"), WindowFrame.BEFORE),
        valid_to=least(col("date"), WindowFrame.AFTER),
        newer=total(lit(1), WindowFrame.AFTER),
    )
    return windowed.select(
        "ingest_seq",
        *CAR_KEY,
        "position",
        col("date").alias("valid_from"),
        "valid_to",
        (zeroifnull("newer") + 1).alias("recency_rank"),
        is_distinct_from(["position"], "previous").alias("position_changed"),
    )


def position_history(spark: SparkSession, data: str) -> DataFrame:
    """Build the versioned position table. A car's validity periods have no overlaps or gaps.

    Returns one row per valid report. When a car's reports share a date, all but the last get a zero-length period.
    """
    return build_validity_periods(read_table(spark, data, "positions"))


def find_latest_report_changes(positions: DataFrame) -> DataFrame:
    """Return the reports that were their car's latest on arrival, each with the report it replaced."""
    previous_latest = greatest(
        struct("date", "ingest_seq", "position"), WindowFrame.BEFORE
    )
    windowed = with_running_aggregates(
        filter_valid_reports(positions), CAR_KEY, ["ingest_seq"], held=previous_latest
    )
    return windowed.filter(isnull("held") | (col("date") >= col("held.date"))).select(
        "ingest_seq",
        *CAR_KEY,
        "date",
        "position",
        when(isnull("held"), "insert").otherwise("update").alias("change_kind"),
        col("held.date").alias("replaced_date"),
        col("held.position").alias("replaced_position"),
    )


def position_changelog_entries(spark: SparkSession, data: str) -> DataFrame:
    """Derive the full changelog of the latest-position table, as a record-at-a-time consumer would see it.

    Returns one row per report, excluding out-of-order ones: an ``insert`` for each car, then ``update`` entries.
    """
    return find_latest_report_changes(read_table(spark, data, "positions"))
