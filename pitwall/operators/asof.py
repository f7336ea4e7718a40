"""As-of join: match each event to the version in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from pitwall.functions.values import all_not_null
from pitwall.operators.running import RunningAggregate, nearest, with_running_aggregates
from pitwall.operators.slices import Slices, find_slices

_TIME_COLUMN = "_time"
_IS_EVENT_COLUMN = "_is_event"


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    ties: Sequence[str],
    carry: Sequence[str],
    slices: Slices | None = None,
    **extra_aggregates: RunningAggregate,
) -> DataFrame:
    """Add a ``version`` struct to each event with the ``carry`` columns of the latest version at or before it.

    The struct is null if the key has no such version; null keys and timestamps never match. Both sides must have
    the ``ties`` tie-breaker columns; among versions with equal timestamps, the highest values win. ``extra_aggregates``
    can reference ``version`` over the same timeline, for example to find the next version matching a condition.

    Events and versions are unioned into one timeline per key, which takes one shuffle and avoids join fan-out.
    """
    timeline = _build_timeline(
        events, versions, keys, event_time, version_time, ties, carry
    )
    order_by = [_TIME_COLUMN, _IS_EVENT_COLUMN, *ties]
    matched = with_running_aggregates(
        timeline,
        keys,
        order_by,
        slices,
        version=nearest(col("version")),
        **extra_aggregates,
    )
    return matched.filter(col(_IS_EVENT_COLUMN)).drop(_TIME_COLUMN, _IS_EVENT_COLUMN)


def find_asof_slices(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    ties: Sequence[str],
) -> Slices:
    """Compute the ``slices`` that :func:`asof_join` uses by default, for callers that also need the skewed keys."""
    timeline = _build_timeline(
        events, versions, keys, event_time, version_time, ties, carry=[version_time]
    )
    return find_slices(timeline, keys, [_TIME_COLUMN, _IS_EVENT_COLUMN, *ties])


def _build_timeline(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    ties: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    version_rows = versions.filter(all_not_null(*keys, version_time)).select(
        *keys,
        *ties,
        col(version_time).alias(_TIME_COLUMN),
        lit(False).alias(_IS_EVENT_COLUMN),
        struct(*carry).alias("version"),
    )
    return events.withColumns(
        {_TIME_COLUMN: col(event_time), _IS_EVENT_COLUMN: lit(True)}
    ).unionByName(version_rows, allowMissingColumns=True)
