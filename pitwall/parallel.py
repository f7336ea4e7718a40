"""Helpers that increase parallelism for small inputs and batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitwall.sizes import largest_input_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

_MIN_BYTES_PER_TASK = 64 * 2**10
_ROW_GROUP_BYTES = 32 * 2**20


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that may have fewer Parquet row groups than cores. Large inputs are not shuffled.

    JSON compresses so well that one row group can take minutes to parse. The partition count does not
    reflect actual parallelism, because a split without its own row group is empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = largest_input_bytes(df)
    num_tasks = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and input_bytes < num_cores * _ROW_GROUP_BYTES
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark action per item concurrently. Waits for all to finish before raising any error."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently."""
    map_concurrently(spark, lambda action: action(), actions)
