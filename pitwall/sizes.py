"""Estimate input sizes without running a Spark job. Estimates affect plan selection only, never results."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pitwall.files import Location

# Approximate size of one row of timing data in Parquet.
STORED_BYTES_PER_ROW = 16


def largest_input_bytes(df: DataFrame) -> int:
    """Return the stored size of the largest table, cache or checkpoint that ``df`` reads; very large if unknown.

    The optimiser's estimate for ``df`` itself is unreliable: it is far too high after a join, and can be
    far too low after a generator.
    """
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return max(
        _estimate_stored_bytes(df.sparkSession, leaves.apply(index))
        for index in range(leaves.size())
    )


def _estimate_stored_bytes(spark: SparkSession, leaf: JavaObject) -> int:
    if leaf.nodeName() == "LogicalRDD" and leaf.rdd().getCheckpointFile().isDefined():
        return Location(spark, leaf.rdd().getCheckpointFile().get()).size()
    statistics = leaf.stats()
    if leaf.nodeName() == "InMemoryRelation" and statistics.rowCount().isDefined():
        return int(str(statistics.rowCount().get())) * STORED_BYTES_PER_ROW
    return int(str(statistics.sizeInBytes()))
