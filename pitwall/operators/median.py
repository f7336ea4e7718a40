"""Skew-tolerant exact medians.

Spark's ``median`` buffers a group's values in one task's memory, so it is only used for
groups known to be small. Skewed groups are reduced to a histogram and ranked per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, median, zeroifnull

from pitwall.operators.running import WindowFrame, total, with_running_aggregates
from pitwall.operators.slices import Slices, find_slices
from pitwall.workspace import materialise


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of non-null ``value_col`` per key, averaging the two middle values for an even count."""
    non_null_df = df.filter(isnotnull(value_col))
    slices = find_slices(non_null_df, keys, [value_col])
    unskewed_medians = (
        non_null_df.filter(~slices.is_cut)
        .groupBy(*keys)
        .agg(median(value_col).alias(output_col))
    )
    if not slices.cuts:
        return unskewed_medians
    histogram = non_null_df.filter(slices.is_cut).groupBy(*keys, value_col).count()
    return unskewed_medians.unionByName(
        _middle_of(histogram, keys, value_col, output_col, slices)
    )


def with_median_and_spread(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str, mad_col: str
) -> DataFrame:
    """Add the median and median absolute deviation (MAD) per key. Expects non-null keys and values."""
    abs_deviation = F.abs(col(value_col) - col(median_col))
    slices = find_slices(df, keys, [value_col])
    key_window = Window.partitionBy(*keys)
    with_median = df.filter(~slices.is_cut).withColumn(
        median_col, median(value_col).over(key_window)
    )
    unskewed_result = with_median.withColumn(
        mad_col, median(abs_deviation).over(key_window)
    )
    if not slices.cuts:
        return unskewed_result

    # Both broadcasts have one row per skewed key, so their size is bounded by the number of slice boundaries.
    skewed_df = df.filter(slices.is_cut)
    value_counts = materialise(skewed_df.groupBy(*keys, value_col).count())
    medians = broadcast(_middle_of(value_counts, keys, value_col, median_col, slices))
    by_deviation = value_counts.join(medians, list(keys)).groupBy(
        *keys, median_col, abs_deviation.alias("_distance")
    )
    deviation_counts = materialise(by_deviation.agg(F.sum("count").alias("count")))
    skewed_stats = broadcast(
        _middle_of(deviation_counts, [*keys, median_col], "_distance", mad_col)
    )
    return unskewed_result.unionByName(skewed_df.join(skewed_stats, list(keys)))


def _middle_of(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    slices: Slices | None = None,
) -> DataFrame:
    """Compute the median per key from a histogram of distinct values and their ``count``."""
    count = col("count")
    cumulative_counts = {
        "below": total(count, WindowFrame.BEFORE),
        "above": total(count, WindowFrame.AFTER),
    }
    ranked = with_running_aggregates(
        histogram, keys, [value_col], slices, **cumulative_counts
    )
    middle_values = ranked.filter(
        F.abs(zeroifnull("below") - zeroifnull("above")) <= count
    )
    return middle_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
