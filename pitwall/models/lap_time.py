"""Lap time prediction at the start of each lap.

Lap time is modelled as the car's baseline pace times a factor for the race situation: whether
the field was slowed on the last two laps, and whether the car lost time relative to the field.
The model learns the median factor per situation, which minimises absolute error
and does not depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    least,
    median,
    try_divide,
    when,
)

from pitwall.functions.strict_json import finite_or_null
from pitwall.functions.values import has_valid_lap_duration
from pitwall.models.features import PACE_LAPS, bucketize, estimate_baseline_pace
from pitwall.models.holdout import ScoredPredictions, report, split_sessions
from pitwall.operators.median import exact_medians
from pitwall.operators.nearby import with_bounded_window
from pitwall.schemas import CAR_KEY, LAP_KEY
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise

FIELD_SLOWDOWNS = [1.04, 1.2]
OWN_SLOWDOWNS = [1.04, 1.13]
MAX_GAP_TO_FIELD = 0.03
MIN_EXAMPLES = 10

_SITUATION_COLUMNS = ["field_last_lap", "field_lap_before", "own_last_lap"]


def forecast_lap_times(laps: DataFrame) -> ScoredPredictions:
    """Train on the earlier sessions and predict each held-out timed lap that follows a timed lap."""
    examples = materialise(
        _build_examples(laps).join(split_sessions(laps), "session_key")
    )
    factors = _fit_median_factors(examples.filter(~col("is_held_out")))
    estimate = finite_or_null("pace * coalesce(factor, 1)")
    predictions = materialise(
        examples.filter("is_held_out")
        .join(factors, _SITUATION_COLUMNS, "left")
        .select(
            *LAP_KEY,
            *("actual_duration", "previous_duration"),
            when(estimate > 0, estimate)
            .otherwise(col("previous_duration"))
            .alias("predicted_duration"),
        )
    )
    errors = (
        F.abs(col(name) - col("actual_duration"))
        for name in ("predicted_duration", "previous_duration")
    )
    return ScoredPredictions(
        predictions, report("mean absolute error of lap times", predictions, *errors)
    )


def next_lap_time_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Predict the lap times of the held-out sessions; the baseline predicts the previous lap's time.

    Returns one row per timed lap that follows a timed lap. Both mean absolute errors are logged.
    """
    return forecast_lap_times(read_table(spark, data, "stored_laps")).predictions


def _build_examples(laps: DataFrame) -> DataFrame:
    """Build each lap's pace and situation features as of the previous lap, to avoid target leakage."""
    duration = col("lap_duration")
    timed_laps = laps.filter(has_valid_lap_duration()).select(*LAP_KEY, "lap_duration")

    def build_window_columns(car_window: WindowSpec) -> dict[str, Column]:
        return {
            "own_pace": estimate_baseline_pace(
                duration, car_window.rangeBetween(1 - PACE_LAPS, 0)
            ),
            "duration_before": F.max(duration).over(car_window.rangeBetween(-1, -1)),
            "actual_duration": F.max(duration).over(car_window.rangeBetween(1, 1)),
        }

    # Each window partition has only one row per car.
    field_window = Window.partitionBy("session_key", "lap_number")
    features = with_bounded_window(
        timed_laps, CAR_KEY, "lap_number", PACE_LAPS - 1, 1, build_window_columns
    ).withColumns(
        {
            "field_pace": median("own_pace").over(field_window),
            "field_duration": median(duration).over(field_window),
            "field_before": median("duration_before").over(field_window),
        }
    )
    slowest = col("field_pace") * (1 + MAX_GAP_TO_FIELD)
    fastest = col("field_pace") * (1 - MAX_GAP_TO_FIELD)
    return features.filter(isnotnull("actual_duration")).select(
        *CAR_KEY,
        (col("lap_number") + 1).alias("lap_number"),
        "actual_duration",
        duration.alias("previous_duration"),
        least(slowest, greatest(fastest, "own_pace")).alias("pace"),
        bucketize(try_divide("field_duration", "field_pace"), FIELD_SLOWDOWNS).alias(
            "field_last_lap"
        ),
        bucketize(try_divide("field_before", "field_pace"), FIELD_SLOWDOWNS).alias(
            "field_lap_before"
        ),
        bucketize(try_divide(duration, "field_duration"), OWN_SLOWDOWNS).alias(
            "own_last_lap"
        ),
    )


def _fit_median_factors(training: DataFrame) -> DataFrame:
    """Compute the median ``factor`` for each situation with at least ``MIN_EXAMPLES`` examples."""
    # Rounding keeps cardinality low, so each task pre-aggregates its examples into a small histogram.
    ratios = training.withColumn(
        "ratio", expr("rint(try_divide(actual_duration, pace) * 1e4) / 1e4")
    )
    frequent = (
        training.groupBy(*_SITUATION_COLUMNS)
        .count()
        .filter(col("count") >= MIN_EXAMPLES)
    )
    return exact_medians(ratios, _SITUATION_COLUMNS, "ratio", "factor").join(
        frequent, _SITUATION_COLUMNS, "left_semi"
    )
