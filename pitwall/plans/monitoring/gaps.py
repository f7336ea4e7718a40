"""Completeness and consistency checks: failed polls, laps missing from the store, and mismatches between sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct, when

from pitwall.functions.times import millis_between
from pitwall.functions.values import all_not_null
from pitwall.operators.joins import splittable
from pitwall.operators.running import (
    WindowFrame,
    greatest,
    nearest,
    with_running_aggregates,
)
from pitwall.operators.runs import aggregate_consecutive_runs
from pitwall.plans.ingest.changelog import look_up_in_changelog
from pitwall.plans.timing.enrichment import with_position_at_lap_start
from pitwall.schemas import CAR_KEY, LAP_KEY
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise


def find_outages(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls per feed and endpoint. Ongoing outages have a null ``recovered_at``."""
    keys = ["feed_id", "endpoint"]
    polls = snapshots.selectExpr(
        *keys, "snapshot_id", "fetched_at", "http_status <=> 200 AS succeeded"
    )
    next_success = nearest(
        when(col("succeeded"), struct("snapshot_id", "fetched_at")), WindowFrame.AFTER
    )
    failed_polls = with_running_aggregates(
        polls, keys, ["snapshot_id"], recovery=next_success
    ).filter("NOT succeeded")
    failure_runs = failed_polls.groupBy(*keys, "recovery").agg(
        F.min("snapshot_id").alias("first_snapshot_id"),
        count("*").alias("failed_polls"),
        min_by("fetched_at", "snapshot_id").alias("started_at"),
    )
    outages = failure_runs.withColumn("recovered_at", col("recovery.fetched_at")).drop(
        "recovery"
    )
    return outages.withColumn("outage_ms", millis_between("started_at", "recovered_at"))


def feed_outages(spark: SparkSession, data: str) -> DataFrame:
    """List the periods in which all of a feed's polls of an endpoint failed or timed out. Response bodies are not read.

    Returns one row per run of failed polls. ``outage_ms`` ends at the next successful poll, or is null if there is none.
    """
    return find_outages(read_table(spark, data, "api_snapshots"))


def find_lap_gaps(stored_laps: DataFrame, source_laps: DataFrame) -> DataFrame:
    """Find lap ranges missing from the store: gaps between a car's stored laps, and ``source_laps`` outside their bounds."""
    previous_lap = greatest(col("lap_number"), WindowFrame.BEFORE)
    with_previous = with_running_aggregates(
        stored_laps.select(*LAP_KEY), CAR_KEY, ["lap_number"], before=previous_lap
    )
    gaps = with_previous.withColumn(
        "missing_laps", expr("bigint(lap_number) - before - 1")
    ).filter("missing_laps > 0")
    inner_gaps = gaps.selectExpr(
        *CAR_KEY,
        "before + 1 AS first_missing",
        "lap_number - 1 AS last_missing",
        "missing_laps",
    )

    bounds = stored_laps.groupBy(*CAR_KEY).agg(
        F.min("lap_number").alias("first"), F.max("lap_number").alias("last")
    )
    laps = source_laps.filter(all_not_null(*LAP_KEY)).join(
        splittable(bounds), CAR_KEY, "left"
    )
    out_of_range = (
        laps.filter("(lap_number BETWEEN first AND last) IS NOT TRUE")
        .select(*LAP_KEY)
        .distinct()
    )
    gap_aggs = {
        "first_missing": F.min("lap_number"),
        "last_missing": F.max("lap_number"),
        "missing_laps": count("*"),
    }
    return inner_gaps.unionByName(
        aggregate_consecutive_runs(
            materialise(out_of_range), CAR_KEY, "lap_number", **gap_aggs
        )
    )


def stored_lap_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find laps that were driven but are missing from the store and need a backfill.

    A lap counts as driven if it appears in the lap topic, or if its car has an earlier and a later stored lap. Returns
    one row per car and range of missing lap numbers, including cars and sessions entirely absent from the store.
    """
    return find_lap_gaps(
        read_table(spark, data, "stored_laps"), read_table(spark, data, "laps")
    )


def compare_position_sources(
    laps: DataFrame, positions: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Compare topic and changelog positions at each non-null lap start time, and count the outcomes per session."""
    lap_starts = laps.filter(all_not_null(*CAR_KEY, "date_start")).select(
        "ingest_seq", *CAR_KEY, "date_start"
    )
    from_topic = with_position_at_lap_start(lap_starts, positions).selectExpr(
        "ingest_seq", "version.position AS reported"
    )
    joined = look_up_in_changelog(lap_starts, changelog).join(from_topic, "ingest_seq")
    outcomes = {
        "agreeing": "reported = position",
        "differing": "reported <> position",
        "only_topic": "reported IS NOT NULL AND position IS NULL",
        "only_changelog": "reported IS NULL AND position IS NOT NULL",
        "neither": "reported IS NULL AND position IS NULL",
    }
    counts = [
        count_if(expr(condition)).alias(name) for name, condition in outcomes.items()
    ]
    return joined.groupBy("session_key").agg(count("*").alias("records"), *counts)


def position_source_agreement(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile the two timing sources at every lap start, to check whether they are interchangeable.

    Returns one row per session, with its lap records counted by which sources have a position and whether they
    agree.
    """
    return compare_position_sources(
        *(
            read_table(spark, data, name)
            for name in ("laps", "positions", "position_changelog")
        )
    )
