"""Gaps-and-islands aggregation over a sequence column, such as the consecutive laps that a car led."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pitwall.operators.running import with_row_number
from pitwall.operators.slices import Slices


def aggregate_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    slices: Slices | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate each run of consecutive ``sequence_col`` values into one row. Values must be unique per key."""
    ranked = with_row_number(df, keys, [sequence_col], "_rank", slices)
    # The sequence number minus the rank is constant within a run.
    runs = ranked.groupBy(*keys, expr(f"{sequence_col} - _rank AS _run"))
    return runs.agg(*(agg.alias(name) for name, agg in aggregates.items())).drop("_run")
