"""Train/holdout splitting by session and reporting of holdout error."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from pitwall.operators.running import with_row_number
from pitwall.operators.slices import find_slices
from pitwall.workspace import materialise

log = logging.getLogger(__name__)

SESSIONS_PER_HELD_OUT = 5


class HoldoutScore(NamedTuple):
    """Mean model and baseline errors on the held-out rows; both are None if there are no rows."""

    rows: int
    model_error: float | None
    baseline_error: float | None


class ScoredPredictions(NamedTuple):
    """A model's predictions and their holdout score."""

    predictions: DataFrame
    score: HoldoutScore


def split_sessions(df: DataFrame) -> DataFrame:
    """Return ``is_held_out`` per session: true for the last fifth (rounded up), ordered by minimum stored id."""
    sessions = materialise(df.groupBy("session_key").agg(F.min("id").alias("first_id")))
    n_sessions = sessions.count()
    n_training = n_sessions * (SESSIONS_PER_HELD_OUT - 1) // SESSIONS_PER_HELD_OUT
    numbered = with_row_number(
        sessions,
        [],
        ["first_id"],
        "number",
        find_slices(sessions, [], ["first_id"], n_sessions),
    )
    return numbered.select(
        "session_key", (col("number") > n_training).alias("is_held_out")
    )


def report(
    metric_name: str, held_out: DataFrame, model_error: Column, baseline_error: Column
) -> HoldoutScore:
    """Compute and log the mean model and baseline errors over the held-out rows."""
    score = HoldoutScore(
        *held_out.agg(count("*"), avg(model_error), avg(baseline_error)).first()
    )
    log.info("%s on %d held-out rows: model %s, baseline %s", metric_name, *score)
    return score
