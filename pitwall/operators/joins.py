"""Join helpers with predicate pushdown and skew handling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from pitwall.operators.slices import Slices, find_slices, fits_one_task
from pitwall.sizes import largest_input_bytes

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_PUSHED_RANGES = 64
MAX_PUSHED_VALUES = 4096
MAX_SALTS = 4096


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all its columns. Nulls never match."""
    lookup_df = keys_df if fits_one_task(keys_df) else splittable(keys_df.distinct())
    return (
        prefilter_by_key_ranges(df, keys_df)
        .join(lookup_df, keys_df.columns, "left_semi")
        .select(*df.columns)
    )


def prefilter_by_key_ranges(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``keys_df``, filtering large tables by the integer key column ranges.

    The ranges are pushed down to the scan, so Parquet statistics or a database index can skip most of the table
    when looking up a small batch.
    """
    return df if fits_one_task(df) else df.filter(_build_key_range_predicate(keys_df))


def broadcast_if_small(
    df: DataFrame, otherwise: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Add a broadcast hint if the source table or checkpoint is small. ``df`` must be no larger than its source."""
    return (
        broadcast(df)
        if largest_input_bytes(df) <= MAX_BROADCAST_BYTES
        else otherwise(df)
    )


def splittable(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that skew join optimisation can apply to it.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle,
    which an aggregate on the join keys does not.
    """
    return aggregated.hint("rebalance")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    slices: Slices | None = None,
) -> DataFrame:
    """Inner or left join to ``lookup_df``, which has few rows per key, salting skewed keys by a hash of ``salt_by``.

    Unlike AQE skew handling, this works regardless of the surrounding query plan. If ``df`` is
    expensive to compute, pass the ``slices`` of a cheaper upstream DataFrame.
    """
    slices = slices or find_slices(df, keys)
    if not slices.cuts:
        return df.join(lookup_df, list(keys), how)
    n_salts = when(slices.is_cut, min(slices.most_per_key, MAX_SALTS)).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), n_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _build_key_range_predicate(keys_df: DataFrame) -> str:
    """Build a SQL range predicate on the integer columns. Lower cardinality in the first one gives tighter bounds."""
    columns = [
        name for name, data_type in keys_df.dtypes if data_type in ("int", "bigint")
    ]
    bounds = [
        expr(f"array(min(`{name}`), max(`{name}`)) AS `{name}`") for name in columns
    ]
    ranges_df = (
        keys_df.dropna()
        .withColumn("_value", col(columns[0]))
        .rollup("_value")
        .agg(*bounds)
    )
    range_rows = ranges_df.orderBy("_value").take(MAX_PUSHED_VALUES + 2)
    if not range_rows:
        return "false"

    def build_predicate(row: Row) -> str:
        return " AND ".join(
            f"`{name}` BETWEEN {row[name][0]} AND {row[name][1]}" for name in columns
        )

    overall, *per_value = range_rows
    if len(per_value) <= MAX_PUSHED_RANGES:
        return " OR ".join(map(build_predicate, per_value))
    if len(per_value) <= MAX_PUSHED_VALUES:
        return f"{build_predicate(overall)} AND `{columns[0]}` IN ({', '.join(str(row['_value']) for row in per_value)})"
    return build_predicate(overall)
