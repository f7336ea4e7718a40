"""Metrics for late and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    percentile_approx,
    trunc,
    zeroifnull,
)

from pitwall.functions.times import (
    OUT_OF_ORDER_TOLERANCE_MICROS,
    micros_between,
    millis_between,
    to_utc_date,
)
from pitwall.operators.joins import union_by_name
from pitwall.operators.running import greatest, with_running_aggregates
from pitwall.schemas import TOPIC_TABLES, TOPIC_TIME_COLUMNS
from pitwall.sources.tables import read_table

QUANTILE_ACCURACY = 5000


def read_arrivals(spark: SparkSession, data: str) -> DataFrame:
    """Read the arrival time and ``event_time`` of every record in the three tables that have an event time."""
    time_columns = {
        TOPIC_TABLES[topic]: time_column
        for topic, time_column in TOPIC_TIME_COLUMNS.items()
    }
    return union_by_name(
        read_table(spark, data, name).selectExpr(
            f"'{name}' AS source_table",
            "session_key",
            "ingest_seq",
            "arrived_at",
            f"{time_column} AS event_time",
        )
        for name, time_column in time_columns.items()
    )


def count_out_of_order_records(arrivals: DataFrame) -> DataFrame:
    """Count, per table and session, the records that arrived after one with a later event time."""
    keys = ["source_table", "session_key"]
    session_records = arrivals.filter(isnotnull("session_key"))
    with_max_time = with_running_aggregates(
        session_records, keys, ["ingest_seq"], newest=greatest(col("event_time"))
    )
    lag_micros = micros_between("event_time", "newest")
    return with_max_time.groupBy(*keys).agg(
        count("*").alias("records"),
        count_if(isnull("event_time")).alias("undated"),
        count_if(lag_micros > 0).alias("out_of_order"),
        count_if(lag_micros > OUT_OF_ORDER_TOLERANCE_MICROS).alias("late"),
        zeroifnull(F.max(millis_between("event_time", "newest"))).alias("max_lag_ms"),
    )


def late_record_audit(spark: SparkSession, data: str) -> DataFrame:
    """Measure how many records a five-second watermark would drop, per table and session.

    A record's lag is the difference between its event time and the maximum event time seen so far in its session.
    """
    return count_out_of_order_records(read_arrivals(spark, data))


def compute_delay_quantiles(arrivals: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 delay from event time to arrival, per table and UTC month."""
    delays = arrivals.filter(isnotnull("event_time")).select(
        "source_table",
        trunc(to_utc_date("arrived_at"), "month").alias("month_start"),
        millis_between("event_time", "arrived_at").alias("delay"),
    )
    monthly_stats = delays.groupBy("source_table", "month_start").agg(
        count("*").alias("records"),
        F.max("delay").alias("max_delay_ms"),
        percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: col("quantiles")[index]
        for index, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
    }
    return monthly_stats.withColumns(quantiles).drop("quantiles")


def arrival_delay_quantiles_approx(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the delay from event time to arrival, to help choose a tolerance for late data.

    Returns one row per table and month. Quantiles have a rank error of at most 0.02%; counts and maxima are exact.
    """
    return compute_delay_quantiles(read_arrivals(spark, data))
