"""Small rules about lap times, names and missing values that many jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lower, trim, when


def has_valid_lap_duration() -> Column:
    """Whether a lap has a usable time: a finite ``lap_duration`` above zero. NaN sorts above infinity."""
    return expr("lap_duration > 0 AND lap_duration < double('inf')")


def duration_ms() -> Column:
    """A timed lap's duration in whole milliseconds, halves going up. Absurdly long ones saturate."""
    return expr("floor(lap_duration * 1000 + 0.5D)")


def normalize_name(name: str) -> Column:
    """A name without its case and outer spaces, so that spelling variants meet."""
    return lower(trim(name))


def all_not_null(*columns: str) -> Column:
    """Whether none of the columns is null. Unlike ``dropna`` this keeps NaN and reaches the Parquet scan."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """The names whose condition holds, in order and joined by commas."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def is_distinct_from(columns: Sequence[str], other: str) -> Column:
    """Whether a row's columns differ from the struct ``other``, or that is null. Null and NaN equal themselves."""
    return expr(f"struct({', '.join(columns)}) IS DISTINCT FROM {other}")
