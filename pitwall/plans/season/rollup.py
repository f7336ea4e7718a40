"""Season totals per driver, per team and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, grouping, when

from pitwall.functions.values import has_valid_lap_duration, normalize_name
from pitwall.sources.tables import read_table


def compute_season_totals(laps: DataFrame) -> DataFrame:
    """Roll up laps, laps led, sessions, top speed and track time at three levels. Null names become empty strings."""
    # Pre-aggregate per session, team and driver so the rollup does not expand every lap into three rows.
    session_totals = laps.groupBy("session_key", "team_name", "name_acronym").agg(
        count("*").alias("laps"),
        count_if(col("position") == 1).alias("laps_led"),
        F.max("st_speed").alias("top_speed"),
        F.sum(when(has_valid_lap_duration(), col("lap_duration"))).alias(
            "track_seconds"
        ),
    )
    normalized = session_totals.withColumns(
        {"team": normalize_name("team_name"), "driver": normalize_name("name_acronym")}
    )
    level = (
        when(grouping("team") == 1, "all")
        .when(grouping("driver") == 1, "team")
        .otherwise("driver")
    )
    totals = (
        normalized.fillna("", ["team", "driver"])
        .rollup("team", "driver")
        .agg(
            level.alias("level"),
            F.sum("laps").alias("laps"),
            F.sum("laps_led").alias("laps_led"),
            count_distinct("session_key").alias("sessions"),
            F.max("top_speed").alias("top_speed"),
            F.sum("track_seconds").alias("track_seconds"),
        )
    )
    return totals.select(
        "level",
        "team",
        "driver",
        "laps",
        "laps_led",
        "sessions",
        "top_speed",
        "track_seconds",
    )


def season_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Report season totals per driver, per team and overall.

    ``level`` identifies the aggregation level. Names are compared ignoring case and surrounding spaces.
    """
    return compute_season_totals(read_table(spark, data, "stored_laps"))
