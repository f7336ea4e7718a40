"""Deduplication to the latest row per key, and change detection between consecutive rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from pitwall.functions.values import is_distinct_from
from pitwall.operators.running import WindowFrame, nearest, with_running_aggregates
from pitwall.operators.slices import Slices


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls sort first), plus any named per-key aggregates.

    Each task partially aggregates its rows before the shuffle, so skewed keys add no extra cost.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    grouped = df.groupBy(*keys).agg(
        latest, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(
        *(column if column in keys else f"_last.{column}" for column in df.columns),
        *aggregates,
    )


def filter_changed_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_columns: Sequence[str],
    slices: Slices | None = None,
) -> DataFrame:
    """Keep the first row per key and each row that differs from the previous one in any of ``tracked_columns``.

    Adds a ``previous`` struct with the previous row's values for those columns; it is null for a key's first row.
    """
    with_previous = with_running_aggregates(
        df,
        keys,
        order_by,
        slices,
        previous=nearest(struct(*tracked_columns), WindowFrame.BEFORE),
    )
    return with_previous.filter(is_distinct_from(tracked_columns, "previous"))
