"""Running aggregates that distribute skewed keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which fails
when one car, session or feed holds a large share of the table. Here skewed keys are
range-partitioned into slices by their sort order. A partial aggregate is computed per
slice, these few partials are accumulated, and each slice is then windowed
independently, seeded with the carryover from the other slices. The input rows
are shuffled once, as they are for a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from pitwall.operators.slices import SLICE_COLUMN, Slices, find_slices

_CARRY_COLUMN = "_carried"


class WindowFrame(Enum):
    """The rows within a key that a running aggregate covers, relative to the current row."""

    BEFORE = "before"
    THROUGH = "through"
    AFTER = "after"

    def window(
        self,
        keys: Sequence[str],
        order_cols: Sequence[str],
        leading: Sequence[Column] = (),
    ) -> WindowSpec:
        """Build the window spec. AFTER reverses the sort, as Spark's unbounded-following frames take quadratic time."""
        direction = desc if self is WindowFrame.AFTER else asc
        frame_end = Window.currentRow if self is WindowFrame.THROUGH else -1
        ordered_window = Window.partitionBy(*keys).orderBy(
            *leading, *map(direction, order_cols)
        )
        return ordered_window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``.

    ``fold`` aggregates a value column over an ordered window. ``summarise`` computes the same result
    for an unsorted group, given the value column and a sort key.
    """

    value: Column
    span: WindowFrame
    fold: Callable[[str], Column]
    summarise: Callable[[str, Column], Column]


def total(value: Column, span: WindowFrame = WindowFrame.THROUGH) -> RunningAggregate:
    """Build a running sum, which is null if the frame has no values."""
    return RunningAggregate(value, span, F.sum, lambda value_col, _: F.sum(value_col))


def greatest(
    value: Column, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Build a running maximum, which is null if the frame has no values."""
    return RunningAggregate(value, span, F.max, lambda value_col, _: F.max(value_col))


def least(value: Column, span: WindowFrame = WindowFrame.THROUGH) -> RunningAggregate:
    """Build a running minimum, which is null if the frame has no values."""
    return RunningAggregate(value, span, F.min, lambda value_col, _: F.min(value_col))


def nearest(value: Column, span: WindowFrame = WindowFrame.THROUGH) -> RunningAggregate:
    """Select the frame's non-null value closest to the current row. With a struct this acts as ``lag`` or ``lead``."""
    select_nearest = min_by if span is WindowFrame.AFTER else max_by
    return RunningAggregate(
        value,
        span,
        lambda value_col: last(value_col, ignorenulls=True),
        lambda value_col, sort_key: select_nearest(
            value_col, when(isnotnull(value_col), sort_key)
        ),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slices: Slices | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per named aggregate, partitioned by ``keys`` and ordered by ``order_cols``.

    Null keys form their own group. Computing the slices takes an extra scan of ``df``, so if it
    is expensive to evaluate, pass the ``slices`` of a cheaper upstream DataFrame.
    """
    slices = slices or find_slices(df, keys, order_cols)
    with_values = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if not slices.cuts:
        return _apply_window_aggregates(with_values, keys, order_cols, aggregates)

    sliced = slices.numbered(with_values)
    carryover = _compute_slice_carryover(
        sliced.filter(slices.is_cut), keys, order_cols, aggregates
    )
    seeded = sliced.unionByName(
        carryover.withColumn(_CARRY_COLUMN, lit(True)), allowMissingColumns=True
    )
    windowed = _apply_window_aggregates(
        seeded,
        [*keys, SLICE_COLUMN],
        order_cols,
        aggregates,
        leading=[desc(_CARRY_COLUMN)],
    )
    return windowed.filter(isnull(_CARRY_COLUMN)).drop(SLICE_COLUMN, _CARRY_COLUMN)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    slices: Slices | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each key, starting at 1."""
    return with_running_aggregates(
        df, keys, order_cols, slices, **{output_col: total(lit(1))}
    )


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    leading: Sequence[Column] = (),
) -> DataFrame:
    windows = {
        span: span.window(keys, order_cols, leading)
        for span in {agg.span for agg in aggregates.values()}
    }
    return df.withColumns(
        {
            name: agg.fold(name).over(windows[agg.span])
            for name, agg in aggregates.items()
        }
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Return one seed row per slice, aggregating its key's preceding slices (following slices for AFTER)."""
    sort_key = struct(*order_cols)
    partial_aggregates = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *(agg.summarise(name, sort_key).alias(name) for name, agg in aggregates.items())
    )
    exclusive_aggregates = {
        name: (
            replace(agg, span=WindowFrame.BEFORE)
            if agg.span is WindowFrame.THROUGH
            else agg
        )
        for name, agg in aggregates.items()
    }
    return _apply_window_aggregates(
        partial_aggregates, keys, [SLICE_COLUMN], exclusive_aggregates
    )
