"""Skew-tolerant bounded windows over a sequence column, such as a car's last five laps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, floor, sequence

WINDOW_BLOCK_SIZE = 1024


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    lookback: int,
    lookahead: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns whose range frames are bounded by ``lookback`` and ``lookahead``.

    ``build_columns`` receives a window ordered by ``sequence_col`` and must keep its range frames within
    those bounds. Each key is partitioned into blocks of sequence numbers, and rows near a boundary are
    replicated to the adjacent block, so that a large key is distributed across many tasks.
    """
    sequence_number = col(sequence_col).cast("bigint")

    def get_block_id(offset: int) -> Column:
        return floor((sequence_number + offset) / WINDOW_BLOCK_SIZE)

    replicated = df.withColumn(
        "_block", explode(sequence(get_block_id(-lookahead), get_block_id(lookback)))
    )
    windowed = replicated.withColumns(
        build_columns(Window.partitionBy(*keys, "_block").orderBy(sequence_number))
    )
    return windowed.filter(col("_block") == get_block_id(0)).drop("_block")
