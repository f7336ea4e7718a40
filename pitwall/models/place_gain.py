"""Prediction of whether a car gains a place during the lap it is starting.

The model is a logistic regression on bucketized features. Examples with identical buckets are
pre-aggregated, so training scans the laps once and then iterates over at most a few thousand
weighted rows, sorted to make the fit deterministic.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    isnotnull,
    lag,
    lit,
    median,
    unix_micros,
    when,
    zeroifnull,
)

from pitwall.functions.values import has_valid_lap_duration
from pitwall.models.features import PACE_LAPS, bucketize, estimate_baseline_pace
from pitwall.models.holdout import ScoredPredictions, report, split_sessions
from pitwall.operators.nearby import with_bounded_window
from pitwall.schemas import CAR_KEY, LAP_KEY
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise

# Bucket edges per feature. All except "place" are in seconds.
BUCKET_EDGES = {
    "place": [2, 3, 6, 11],
    "gap_ahead": [0, 0.5, 1, 2, 5, 15],
    "gap_after_lap": [-0.5, 0, 0.5, 1.5, 5],
    "own_loss": [-1, 1, 4, 12],
    "loss_ahead": [1, 4, 12],
}
PRIOR_WEIGHT = 2.0
MAX_ITERATIONS = 20


def forecast_place_gains(laps: DataFrame) -> ScoredPredictions:
    """Train on the earlier sessions and predict ``gain_probability`` for each held-out lap that has a next lap."""
    examples = materialise(
        _build_examples(laps).join(split_sessions(laps), "session_key")
    )
    bucket_counts = (
        examples.filter(~col("is_held_out")).groupBy("gained", *BUCKET_EDGES).count()
    )
    bucket_counts = materialise(
        bucket_counts.repartition(1).sortWithinPartitions("gained", *BUCKET_EDGES)
    )
    label = col("gained").cast("double")
    base_rate = bucket_counts.agg(
        zeroifnull(F.sum(label * col("count")) / F.sum("count"))
    ).first()[0]
    probability = (
        _fit_logistic_regression(bucket_counts) if 0 < base_rate < 1 else lit(base_rate)
    )

    held_out = examples.filter("is_held_out")
    predictions = held_out.select(
        *LAP_KEY, "position", "gained", probability.alias("gain_probability")
    )
    errors = (
        (label - prediction) ** 2 for prediction in (col("gain_probability"), base_rate)
    )
    return ScoredPredictions(
        predictions, report("mean squared error of place gains", predictions, *errors)
    )


def place_gain_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Predict place gains in the held-out sessions; the baseline is the gain rate in the training sessions.

    Returns one row per lap that has a next lap. Both mean squared errors are logged.
    """
    return forecast_place_gains(read_table(spark, data, "stored_laps")).predictions


def _build_examples(laps: DataFrame) -> DataFrame:
    """Build each lap's label and bucketized features. Features use only earlier laps and this lap's start and position."""
    duration = when(has_valid_lap_duration(), col("lap_duration"))

    def build_window_columns(car_window: WindowSpec) -> dict[str, Column]:
        return {
            "pace": estimate_baseline_pace(
                duration, car_window.rangeBetween(-PACE_LAPS, -1)
            ),
            "last_duration": F.max(duration).over(car_window.rangeBetween(-1, -1)),
            "gained": F.max("position").over(car_window.rangeBetween(1, 1))
            < col("position"),
        }

    # Each window partition has only one row per car.
    field_window = Window.partitionBy("session_key", "lap_number")

    def get_car_ahead_value(column: str) -> Column:
        return lag(column).over(field_window.orderBy("position", "driver_number"))

    gap = (
        unix_micros("date_start") - unix_micros(get_car_ahead_value("date_start"))
    ) / 1e6
    median_duration = median("last_duration").over(field_window)
    lap_timings = laps.select(*LAP_KEY, "position", "date_start", "lap_duration")
    features = with_bounded_window(
        lap_timings, CAR_KEY, "lap_number", PACE_LAPS, 1, build_window_columns
    ).withColumns(
        {
            "place": col("position"),
            "gap_ahead": gap,
            "gap_after_lap": gap + col("pace") - get_car_ahead_value("pace"),
            "own_loss": col("last_duration") - median_duration,
            "loss_ahead": get_car_ahead_value("last_duration") - median_duration,
        }
    )
    buckets = [
        bucketize(col(name), edges).alias(name) for name, edges in BUCKET_EDGES.items()
    ]
    return features.filter(isnotnull("gained")).select(
        *LAP_KEY, "position", "gained", *buckets
    )


def _fit_logistic_regression(bucket_counts: DataFrame) -> Column:
    """Fit the regression and return the predicted probability as an expression over the bucket columns."""
    indicators = [
        f"double({name} = {index})"
        for name, edges in BUCKET_EDGES.items()
        for index in range(len(edges) + 2)
    ]
    training = bucket_counts.select(
        array_to_vector(expr(f"array({', '.join(indicators)})")).alias("features"),
        col("gained").cast("double").alias("label"),
        "count",
    )
    penalty = PRIOR_WEIGHT / bucket_counts.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}D * {indicator}"
        for weight, indicator in zip(weights, indicators, strict=True)
    )
    return 1 / (1 + exp(-(expr(" + ".join(terms)) + model.intercept)))
