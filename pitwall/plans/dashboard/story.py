"""Race progression: periods in the lead, close battles and stints between pit stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median, when, zeroifnull

from pitwall.functions.values import has_valid_lap_duration
from pitwall.operators.running import WindowFrame, total, with_running_aggregates
from pitwall.operators.runs import aggregate_consecutive_runs
from pitwall.operators.slices import find_slices
from pitwall.plans.dashboard.standings import trace
from pitwall.schemas import CAR_KEY, LAP_KEY
from pitwall.sources.tables import read_table

BATTLE_GAP_MS = 1000
MIN_BATTLE_LAPS = 3
PIT_STOP_SLOWDOWN_RATIO = 1.125


def spells_in_lead(laps: DataFrame) -> DataFrame:
    """Find runs of consecutive laps that a car started in first place. A missing lap ends a run."""
    return aggregate_consecutive_runs(
        laps.filter("position = 1").select(*LAP_KEY),
        CAR_KEY,
        "lap_number",
        **_lap_range_aggregates(),
    )


def lead_spells(spark: SparkSession, data: str) -> DataFrame:
    """List each session's leaders and the lap ranges that they led.

    Returns one row per car and run of laps led. A missing lap splits a run, so successive runs can have the same car.
    """
    return spells_in_lead(read_table(spark, data, "stored_laps"))


def battles(laps: DataFrame) -> DataFrame:
    """Find runs of at least ``MIN_BATTLE_LAPS`` laps that a car started within ``BATTLE_GAP_MS`` of the same car ahead."""
    close_laps = trace(laps).filter(col("interval_ms") <= BATTLE_GAP_MS)
    slices = find_slices(laps.select(*LAP_KEY), CAR_KEY, ["lap_number"])
    runs = aggregate_consecutive_runs(
        close_laps,
        [*CAR_KEY, "car_ahead"],
        "lap_number",
        slices,
        **_lap_range_aggregates(),
        closest_ms=F.min("interval_ms"),
    )
    return runs.filter(col("laps") >= MIN_BATTLE_LAPS)


def close_battles(spark: SparkSession, data: str) -> DataFrame:
    """Find battles, where a car stays within a second of the car ahead for at least three consecutive laps.

    Returns one row per battle, attributed to the chasing car, with its lap range and minimum gap.
    """
    return battles(read_table(spark, data, "stored_laps"))


def stints(laps: DataFrame) -> DataFrame:
    """Split each car's timed laps into stints after every pit stop, with each stint's pace and pit stop time loss.

    A pit stop is a lap that took over ``PIT_STOP_SLOWDOWN_RATIO`` times the median of all cars for that lap
    number. A caution slows every car, so it is not classified as a pit stop.
    """
    timed_laps = laps.filter(has_valid_lap_duration()).select(*LAP_KEY, "lap_duration")
    # A plain window is safe here because each partition has only one row per car.
    with_median = timed_laps.withColumn(
        "usual",
        median("lap_duration").over(Window.partitionBy("session_key", "lap_number")),
    )
    is_pit_stop = col("lap_duration") > PIT_STOP_SLOWDOWN_RATIO * col("usual")
    slices = find_slices(timed_laps, CAR_KEY, ["lap_number"])
    with_stop_count = with_running_aggregates(
        with_median,
        CAR_KEY,
        ["lap_number"],
        slices,
        stops=total(is_pit_stop.cast("int"), WindowFrame.BEFORE),
    )
    return with_stop_count.groupBy(
        *CAR_KEY, (zeroifnull("stops") + 1).alias("stint")
    ).agg(
        *(agg.alias(name) for name, agg in _lap_range_aggregates().items()),
        avg(when(~is_pit_stop, col("lap_duration"))).alias("mean_duration"),
        F.max(when(is_pit_stop, col("lap_duration") - col("usual"))).alias(
            "stop_loss_seconds"
        ),
    )


def stint_summary(spark: SparkSession, data: str) -> DataFrame:
    """Infer each car's stints from its lap times, since the source topics do not report pit stops.

    Returns one row per car and stint. The pit stop lap belongs to the stint it ends but is excluded from the mean.
    """
    return stints(read_table(spark, data, "stored_laps"))


def _lap_range_aggregates() -> dict[str, Column]:
    return {
        "first_lap": F.min("lap_number"),
        "last_lap": F.max("lap_number"),
        "laps": count("lap_number"),
    }
