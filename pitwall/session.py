"""SparkSession setup with the recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Spark, file system and database errors that services retry on.
RETRYABLE_ERRORS = (PySparkException, Py4JJavaError, OSError)

# These settings do not affect results; jobs also run in a caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy INT96, this type has Parquet statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort when writing output partitioned by topic.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Every batch creates checkpoints, which would otherwise accumulate in a long-running service.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch across all services generates more classes than the default 100, forcing recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("pitwall").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def connector_options(spark: SparkSession, connector: str) -> dict[str, str]:
    """Return the options configured as ``spark.pitwall.CONNECTOR.OPTION``, such as credentials and rate limits."""
    prefix = f"spark.pitwall.{connector}."
    return {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }
