"""Car and team pace metrics. Lap time metrics use only timed laps: those with a finite, positive duration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    first,
    grouping,
    lit,
    percentile_approx,
    rank,
    regr_slope,
    struct,
    trim,
    when,
)

from pitwall.functions.values import duration_ms, has_valid_lap_duration, normalize_name
from pitwall.operators.joins import salted_join
from pitwall.operators.median import exact_medians, with_median_and_spread
from pitwall.operators.nearby import with_bounded_window
from pitwall.operators.running import WindowFrame, least, with_running_aggregates
from pitwall.operators.slices import find_slices
from pitwall.schemas import CAR_KEY, LAP_KEY
from pitwall.sources.tables import read_table

ROLLING_LAPS = 5
OUTLIER_MAD_THRESHOLD = 5
REPRESENTATIVE_PERCENT = 107
MIN_FIT_LAPS = 3
FLAT_SLOPE_TOLERANCE = 1e-10
QUANTILE_ACCURACY = 1000


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Rank each car's fastest lap within its session, using the earliest lap if a car repeats its best time."""
    lap_struct = struct("lap_duration", "lap_number", "name_acronym", "team_name")
    best_laps = (
        laps.filter(has_valid_lap_duration())
        .groupBy(*CAR_KEY)
        .agg(F.min(lap_struct).alias("best"))
        .select(*CAR_KEY, "best.*")
    )
    pace_window = Window.partitionBy("session_key").orderBy("lap_duration")
    return best_laps.select(
        *LAP_KEY,
        *("lap_duration", "name_acronym", "team_name"),
        rank().over(pace_window).alias("pace_rank"),
        (col("lap_duration") - first("lap_duration").over(pace_window)).alias(
            "gap_seconds"
        ),
    )


def fastest_lap_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Rank the cars of each session by their fastest lap, with the gap to the session best.

    Returns one row per car with a timed lap. Equal times share a rank.
    """
    return fastest_laps(read_table(spark, data, "stored_laps"))


def speed_traps(laps: DataFrame) -> DataFrame:
    """Return each car's top and mean speed-trap reading, ranked within its session. Zero means no reading."""
    top_speed_lap = F.min(struct(-col("st_speed"), "lap_number"))["lap_number"]
    car_stats = (
        laps.filter(col("st_speed") > 0)
        .groupBy(*CAR_KEY)
        .agg(
            count("*").alias("readings"),
            F.max("st_speed").alias("top_speed"),
            avg("st_speed").alias("mean_speed"),
            top_speed_lap.alias("top_lap_number"),
        )
    )
    speed_window = Window.partitionBy("session_key").orderBy(desc("top_speed"))
    return car_stats.withColumns(
        {
            "speed_rank": rank().over(speed_window),
            "deficit": first("top_speed").over(speed_window) - col("top_speed"),
        }
    )


def speed_trap_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Rank the cars of each session by their top speed at the speed trap.

    Returns one row per car with a reading. Equal speeds share a rank, and ``deficit`` is the gap to the fastest car.
    """
    return speed_traps(read_table(spark, data, "stored_laps"))


def time_trend(laps: DataFrame) -> DataFrame:
    """Return each lap time with its lap-over-lap delta, rolling mean, and personal and session best flags.

    The delta and mean use range frames on lap number, so a missing lap is never replaced by an older one.
    """
    duration = col("lap_duration")
    timed_laps = laps.filter(has_valid_lap_duration()).select(
        "id", *LAP_KEY, "lap_duration"
    )
    previous_best = least(duration, WindowFrame.BEFORE)
    with_best_times = with_running_aggregates(
        timed_laps, ["session_key"], ["id"], session_record=previous_best
    )
    with_best_times = with_running_aggregates(
        with_best_times,
        CAR_KEY,
        ["lap_number"],
        find_slices(timed_laps, CAR_KEY, ["lap_number"]),
        own_record=previous_best,
    )

    def build_trend_columns(car_window: WindowSpec) -> dict[str, Column]:
        return {
            "delta_seconds": duration
            - F.max(duration).over(car_window.rangeBetween(-1, -1)),
            "rolling_mean": avg(duration).over(
                car_window.rangeBetween(1 - ROLLING_LAPS, 0)
            ),
        }

    return with_bounded_window(
        with_best_times, CAR_KEY, "lap_number", ROLLING_LAPS - 1, 0, build_trend_columns
    ).select(
        *LAP_KEY,
        *("lap_duration", "delta_seconds", "rolling_mean"),
        coalesce(duration < col("own_record"), lit(True)).alias("personal_best"),
        coalesce(duration < col("session_record"), lit(True)).alias("session_best"),
    )


def lap_time_trend(spark: SparkSession, data: str) -> DataFrame:
    """Chart lap times with their delta, a five-lap rolling mean and flags for personal and session bests.

    Returns one row per timed lap. A session best must beat every lap that was stored before it.
    """
    return time_trend(read_table(spark, data, "stored_laps"))


def team_pace(laps: DataFrame) -> DataFrame:
    """Return each team's median lap time relative to the session's fastest team, and its teammates' best-lap gap."""
    team_keys = ["session_key", "team"]
    timed_laps = laps.filter(
        has_valid_lap_duration() & (trim("team_name") != "")
    ).withColumn("team", normalize_name("team_name"))
    car_stats = timed_laps.groupBy(*team_keys, "driver_number").agg(
        count("*").alias("laps"), F.min("lap_duration").alias("best")
    )
    team_stats = car_stats.groupBy(*team_keys).agg(
        F.sum("laps").alias("timed_laps"),
        count("*").alias("cars"),
        F.min("best").alias("best_duration"),
        when(count("*") > 1, F.max("best") - F.min("best")).alias("teammate_gap"),
    )
    fastest_median = F.min("median_duration").over(Window.partitionBy("session_key"))
    return team_stats.join(
        exact_medians(timed_laps, team_keys, "lap_duration", "median_duration"),
        team_keys,
    ).select(
        *team_keys,
        *("timed_laps", "cars", "best_duration", "median_duration"),
        (col("median_duration") / fastest_median).alias("pace_ratio"),
        "teammate_gap",
    )


def team_pace_comparison(spark: SparkSession, data: str) -> DataFrame:
    """Compare team pace within each session, grouping by normalized team name.

    Returns one row per session and named team. ``pace_ratio`` is 1 for the team with the lowest median.
    """
    return team_pace(read_table(spark, data, "stored_laps"))


def outliers(laps: DataFrame) -> DataFrame:
    """Return laps more than ``OUTLIER_MAD_THRESHOLD`` median absolute deviations from their session's median."""
    timed_laps = laps.filter(has_valid_lap_duration()).select(
        "id", *LAP_KEY, duration_ms().alias("duration_ms")
    )
    with_stats = with_median_and_spread(
        timed_laps, ["session_key"], "duration_ms", "median_ms", "spread_ms"
    )
    outlier_laps = with_stats.filter(
        f"spread_ms > 0 AND abs(duration_ms - median_ms) > {OUTLIER_MAD_THRESHOLD} * spread_ms"
    )
    direction = when(col("duration_ms") > col("median_ms"), "slow").otherwise("fast")
    return outlier_laps.select(
        "id",
        *LAP_KEY,
        "duration_ms",
        "median_ms",
        "spread_ms",
        direction.alias("direction"),
    )


def lap_time_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Detect lap time outliers in each session, such as pit stops, cautions and timing faults.

    Returns one row per outlier, labelled ``slow`` or ``fast``. A session with zero median absolute deviation has none.
    """
    return outliers(read_table(spark, data, "stored_laps"))


def pace_trends(laps: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on lap number, using each car's laps within 107% of its best."""
    millis = duration_ms().cast("decimal(19, 0)").alias("millis")
    timed_laps = laps.filter(has_valid_lap_duration()).select(
        *LAP_KEY, "lap_duration", millis
    )
    car_baselines = timed_laps.groupBy(*CAR_KEY).agg(
        F.min("millis").alias("best_millis"), F.min("lap_number").alias("first_lap")
    )
    representative_laps = salted_join(
        timed_laps, car_baselines, CAR_KEY, "lap_number"
    ).filter(col("millis") * 100 <= col("best_millis") * REPRESENTATIVE_PERCENT)
    # Offset from the car's first lap to keep the fit numerically stable for very large lap numbers.
    lap_offset = col("lap_number").cast("double") - col("first_lap")
    fits = representative_laps.groupBy(*CAR_KEY).agg(
        count("*").alias("laps_used"),
        regr_slope("lap_duration", lap_offset).alias("slope"),
        avg("lap_duration").alias("mean"),
        (F.min(lap_offset) - avg(lap_offset)).alias("to_first"),
        (F.max(lap_offset) - avg(lap_offset)).alias("to_last"),
    )
    slope = col("slope")
    return fits.filter(col("laps_used") >= MIN_FIT_LAPS).select(
        *CAR_KEY,
        "laps_used",
        when(F.abs(slope) >= FLAT_SLOPE_TOLERANCE, slope)
        .otherwise(0.0)
        .alias("seconds_per_lap"),
        (col("mean") + slope * col("to_first")).alias("fitted_first"),
        (col("mean") + slope * col("to_last")).alias("fitted_last"),
    )


def pace_trend_fit(spark: SparkSession, data: str) -> DataFrame:
    """Fit each car's pace trend over a session; a positive slope means that it gets slower.

    Returns one row per car with at least ``MIN_FIT_LAPS`` representative laps, with fitted times for the first and last.
    """
    return pace_trends(read_table(spark, data, "stored_laps"))


def time_quantiles(laps: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of lap time per session and overall, using mergeable sketches."""
    lap_stats = (
        laps.filter(has_valid_lap_duration())
        .rollup("session_key")
        .agg(
            when(grouping("session_key") == 1, "all")
            .otherwise("session")
            .alias("scope"),
            count("*").alias("timed_laps"),
            F.min("lap_duration").alias("min_duration"),
            F.max("lap_duration").alias("max_duration"),
            percentile_approx("lap_duration", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantiles = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(["p10", "p50", "p90"])
    ]
    return lap_stats.select(
        "scope", "session_key", "timed_laps", "min_duration", "max_duration", *quantiles
    )


def lap_time_quantiles_approx(spark: SparkSession, data: str) -> DataFrame:
    """Estimate lap time quantiles per session and across all sessions, with a rank error of at most 0.1%.

    The grand total row has ``scope`` set to ``all`` and a null session. Counts, minimums and maximums are exact.
    """
    return time_quantiles(read_table(spark, data, "stored_laps"))
