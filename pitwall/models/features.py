"""Features shared by the lap time and place gain forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    floor,
    get,
    lit,
    sort_array,
)

PACE_LAPS = 8


def estimate_baseline_pace(duration: Column, recent_laps: WindowSpec) -> Column:
    """Return the lower quartile of recent lap times, which is robust to pit stops, cautions and timing faults."""
    durations = sort_array(collect_list(duration).over(recent_laps))
    return get(durations, floor(count(duration).over(recent_laps) / 4).cast("int"))


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending ``edges`` <= ``value``. Nulls go in an extra final bucket."""
    return coalesce(
        sum((value >= edge).cast("int") for edge in edges), lit(len(edges) + 1)
    )
