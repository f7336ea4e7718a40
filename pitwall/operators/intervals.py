"""Interval join: match each time interval to the events that fall within it.

Joining on the key alone would compare every interval with every event. Instead, both sides
are binned into multi-resolution time grids and joined by cell. Each interval uses the finest
grid on which it covers only a few cells, and each event is replicated to every grid, so even
an extremely long interval produces only a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from pitwall.functions.times import millis_between

# Cell width per grid, ranging from a few laps to all of recorded time.
_GRID_SECONDS = [256**level for level in range(1, 6)]
_CELLS_PER_SPAN = 16


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: str,
    duration_ms: str,
    event_time: str,
) -> DataFrame:
    """Join each interval to the events with the same key from its ``start`` (inclusive) to its end (exclusive).

    ``duration_ms`` must be non-negative. Adds ``offset_ms``, the whole milliseconds from the start to the event.
    """
    # Pad by two seconds to cover the fractional seconds truncated from the start and the duration.
    padded_seconds = (
        f"least({duration_ms} div 1000 + 2, {_CELLS_PER_SPAN * _GRID_SECONDS[-1]})"
    )
    grid_cases = " ".join(
        f"WHEN {padded_seconds} <= {_CELLS_PER_SPAN * width} THEN {width}"
        for width in _GRID_SECONDS
    )
    cells = f"sequence(unix_seconds({start}) div _grid, (unix_seconds({start}) + {padded_seconds}) div _grid)"
    binned_intervals = intervals.selectExpr(
        "*", f"CASE {grid_cases} END AS _grid"
    ).selectExpr("*", f"explode({cells}) AS _cell")
    replicated_events = events.withColumn("_grid", explode(lit(_GRID_SECONDS)))
    binned_events = replicated_events.selectExpr(
        "*", f"unix_seconds({event_time}) div _grid AS _cell"
    )

    candidates = binned_intervals.join(binned_events, [*keys, "_grid", "_cell"]).drop(
        "_grid", "_cell"
    )
    with_offset = candidates.withColumn("offset_ms", millis_between(start, event_time))
    return with_offset.filter(f"{event_time} >= {start} AND offset_ms < {duration_ms}")
