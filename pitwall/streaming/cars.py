"""Live per-car views: the leaderboard, position timeline and report activity windows. ``source`` is a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from pitwall.functions.times import micros_between, millis_between, time_bucket_index
from pitwall.functions.values import all_not_null, has_valid_lap_duration
from pitwall.operators.joins import splittable, union_by_name
from pitwall.operators.latest import get_latest_per_key
from pitwall.operators.running import (
    WindowFrame,
    greatest,
    least,
    nearest,
    with_running_aggregates,
)
from pitwall.operators.slices import find_slices
from pitwall.parallel import run_concurrently
from pitwall.plans.timing.positions import filter_valid_reports
from pitwall.schemas import (
    BIGINT,
    CAR_KEY,
    DOUBLE,
    INT,
    LAP_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from pitwall.sources.tables import select_table_rows, stream_table, stream_tables
from pitwall.streaming.job import StreamJob
from pitwall.workspace import cached, materialise

MAX_GAP_SECONDS = 60

# Structs sort by recency, so max() selects the latest. The other summary metrics can also be merged incrementally.
_REPORT_SCHEMA = build_schema("date", "ingest_seq", "position")
_DRIVER_SCHEMA = build_schema("ingest_seq", "name_acronym", "team_name")
_LAP_SUMMARY_TYPES = {
    "timed_laps": BIGINT,
    "last_lap": build_schema("lap_number", "lap_duration"),
    "best_lap_duration": DOUBLE,
}
_LEADERBOARD_SCHEMA = build_schema(
    *(*CAR_KEY, "position"),
    position_date=TIMESTAMP,
    timed_laps=BIGINT,
    last_lap_number=INT,
    last_lap_duration=DOUBLE,
    best_lap_duration=DOUBLE,
    name_acronym=STRING,
    team_name=STRING,
)
_TIMELINE_SCHEMA = build_schema(
    *CAR_KEY,
    minute_start=TIMESTAMP,
    report=_REPORT_SCHEMA,
    best_position=INT,
    worst_position=INT,
    reports=BIGINT,
)
_ACTIVITY_WINDOW_SCHEMA = build_schema(
    *CAR_KEY,
    first_date=TIMESTAMP,
    last_date=TIMESTAMP,
    reports=BIGINT,
    silence_before_ms=BIGINT,
    next_date=TIMESTAMP,
)


class LiveLeaderboard(StreamJob):
    """Maintains the latest position, last lap, best lap and driver of each car with a position report.

    Each batch is merged into one summary per car. A car's earlier laps are reloaded only when a timed lap is
    corrected, since that can invalidate its best or last lap.
    """

    name = "live_leaderboard"
    arrival = "ingest_seq"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        self.board = self.output_table("board", _LEADERBOARD_SCHEMA, CAR_KEY)
        self._cars = self.state_table(
            "cars",
            build_schema(
                *CAR_KEY,
                report=_REPORT_SCHEMA,
                driver=_DRIVER_SCHEMA,
                **_LAP_SUMMARY_TYPES,
            ),
            CAR_KEY,
        )
        self._laps = self.state_table(
            "laps", build_schema(*LAP_KEY, "ingest_seq", "lap_duration"), LAP_KEY
        )

    def stream(self) -> DataFrame:
        return stream_tables(
            self.spark, self.source, "positions", "laps", "drivers"
        ).filter(all_not_null(*CAR_KEY))

    def process(self, batch: DataFrame, token: str) -> None:
        lap_updates = self._newer_laps(select_table_rows(batch, "laps"), token)
        corrected_cars = lap_updates.filter(
            "earlier_duration IS NOT NULL AND NOT lap_duration <=> earlier_duration"
        ).select(*CAR_KEY)
        existing_summaries = self._cars.lookup(batch.select(*CAR_KEY), before=token)
        reloaded_laps = self._laps.lookup(corrected_cars, before=token).join(
            lap_updates, LAP_KEY, "left_anti"
        )
        new_laps = lap_updates.filter(isnull("earlier_duration")).join(
            corrected_cars, CAR_KEY, "left_anti"
        )
        partial_summaries = [
            filter_valid_reports(select_table_rows(batch, "positions")).select(
                *CAR_KEY, struct(*_REPORT_SCHEMA.names).alias("report")
            ),
            select_table_rows(batch, "drivers").select(
                *CAR_KEY, struct(*_DRIVER_SCHEMA.names).alias("driver")
            ),
            existing_summaries.drop(*_LAP_SUMMARY_TYPES),
            existing_summaries.select(*CAR_KEY, *_LAP_SUMMARY_TYPES).join(
                corrected_cars, CAR_KEY, "left_anti"
            ),
            _to_lap_summaries(
                union_by_name(
                    [
                        new_laps,
                        reloaded_laps,
                        lap_updates.join(corrected_cars, CAR_KEY, "left_semi"),
                    ]
                )
            ),
        ]
        with cached(
            _merge_summaries(union_by_name(partial_summaries))
        ) as car_summaries:
            run_concurrently(
                self.spark,
                lambda: self.board.write(_to_leaderboard_rows(car_summaries), token),
                lambda: self._cars.write(car_summaries, token),
                lambda: self._laps.write(lap_updates, token),
            )

    def result(self) -> DataFrame:
        return self.board.read()

    def _newer_laps(self, records: DataFrame, token: str) -> DataFrame:
        """Return laps whose latest record is in the batch, with their duration (null if invalid) and ``earlier_duration``."""
        valid_duration = when(has_valid_lap_duration(), col("lap_duration")).alias(
            "lap_duration"
        )
        incoming_laps = records.filter(all_not_null(*LAP_KEY)).select(
            *LAP_KEY, "ingest_seq", valid_duration
        )
        existing_laps = self._laps.lookup(incoming_laps.select(*LAP_KEY), before=token)
        candidates = union_by_name(
            [incoming_laps.withColumn("is_fresh", lit(True)), existing_laps]
        )
        earlier_duration = F.max(when(isnull("is_fresh"), col("lap_duration")))
        return materialise(
            get_latest_per_key(
                candidates, LAP_KEY, ["ingest_seq"], earlier_duration=earlier_duration
            ).filter("is_fresh")
        )


def live_leaderboard_stream(spark: SparkSession, data: str) -> DataFrame:
    """Stream positions, laps and drivers, and return the live leaderboard.

    A car appears once it has a timestamped position report, even if it has no lap or driver yet.
    """
    return LiveLeaderboard.run_once(spark, data)


class PositionTimeline(StreamJob):
    """Maintains each car's last, best and worst position per minute, regardless of its reporting frequency.

    Each batch is merged into the affected one-minute buckets. There is no watermark, so late reports are never
    dropped, and a report with an incorrect timestamp affects only its own bucket.
    """

    name = "position_timeline"
    arrival = "ingest_seq"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        self.minutes = self.output_table(
            "position_timeline", _TIMELINE_SCHEMA, [*CAR_KEY, "minute_start"]
        )

    def stream(self) -> DataFrame:
        return filter_valid_reports(stream_table(self.spark, self.source, "positions"))

    def process(self, batch: DataFrame, token: str) -> None:
        reports = batch.select(
            *CAR_KEY,
            timestamp_seconds(time_bucket_index("date", 60) * 60),
            struct(*_REPORT_SCHEMA.names),
            *("position", "position", lit(1)),
        ).toDF(*_TIMELINE_SCHEMA.names)
        existing_buckets = self.minutes.lookup(
            reports.select(*self.minutes.key), before=token
        )
        merged = (
            union_by_name([reports, existing_buckets])
            .groupBy(*self.minutes.key)
            .agg(
                F.max("report"),
                F.min("best_position"),
                F.max("worst_position"),
                F.sum("reports"),
            )
        )
        self.minutes.write(merged.toDF(*_TIMELINE_SCHEMA.names), token)

    def result(self) -> DataFrame:
        value_columns = "report.position", "best_position", "worst_position", "reports"
        return self.minutes.read().select(*self.minutes.key, *value_columns)


def position_timeline_stream(spark: SparkSession, data: str) -> DataFrame:
    """Downsample position reports to one row per car per minute for the live position chart.

    Reports are bucketed by event time. ``position`` comes from the minute's last report and may be null.
    """
    return PositionTimeline.run_once(spark, data)


class ReportStretches(StreamJob):
    """Maintains each car's windows of continuous position reporting and the gap before each window.

    The output table also serves as state. Each batch is merged with its cars' existing windows, starting from the one
    before each car's earliest report (found via ``next_date``). A late report can thus extend a window or merge two.
    """

    name = "report_stretches"
    arrival = "ingest_seq"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        self.stretches = self.output_table(
            "stretches", _ACTIVITY_WINDOW_SCHEMA, [*CAR_KEY, "first_date"]
        )

    def stream(self) -> DataFrame:
        return filter_valid_reports(
            stream_table(self.spark, self.source, "positions")
        ).select("ingest_seq", *CAR_KEY, "date")

    def process(self, batch: DataFrame, token: str) -> None:
        def may_be_affected(earliest_date: Column) -> Column:
            return isnull("next_date") | (col("next_date") >= earliest_date)

        earliest_dates = splittable(
            batch.groupBy(*CAR_KEY).agg(F.min("date").alias("earliest"))
        )
        candidate_windows = self.stretches.lookup(
            batch.select(*CAR_KEY),
            token,
            where=may_be_affected(batch.agg(F.min("date")).scalar()),
        )
        existing_windows = materialise(
            candidate_windows.join(earliest_dates, CAR_KEY).filter(
                may_be_affected(col("earliest"))
            )
        )
        # Reuse the stored gap only for a window starting before the car's earliest new report, as its predecessor is not loaded.
        preserved_gap = when(
            col("first_date") < col("earliest"), col("silence_before_ms")
        )
        reports = batch.selectExpr(
            *CAR_KEY, "date AS first_date", "date AS last_date", "1L AS reports"
        )
        with cached(
            _merge_activity_windows(
                union_by_name(
                    [
                        reports,
                        existing_windows.withColumn("kept_silence", preserved_gap),
                    ]
                )
            )
        ) as merged:
            join_conditions = [
                col(f"merged.{column}").eqNullSafe(col(f"known.{column}"))
                for column in _ACTIVITY_WINDOW_SCHEMA.names
            ]
            changed_windows = merged.alias("merged").join(
                existing_windows.alias("known"), join_conditions, "left_anti"
            )
            self.stretches.write(
                changed_windows,
                token,
                remove=existing_windows.join(merged, self.stretches.key, "left_anti"),
            )

    def result(self) -> DataFrame:
        return self.stretches.read().drop("next_date")


def position_silence_stream(spark: SparkSession, data: str) -> DataFrame:
    """Split each car's reports at gaps longer than one minute to detect transponder dropouts.

    Returns one row per activity window with the preceding gap, which is null for a car's first window.
    """
    return ReportStretches.run_once(spark, data)


def _to_lap_summaries(laps: DataFrame) -> DataFrame:
    timed_laps = laps.filter(isnotnull("lap_duration"))
    last_lap = struct("lap_number", "lap_duration")
    return timed_laps.select(*CAR_KEY, lit(1), last_lap, "lap_duration").toDF(
        *CAR_KEY, *_LAP_SUMMARY_TYPES
    )


def _merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    return partial_summaries.groupBy(*CAR_KEY).agg(
        *(F.max(column).alias(column) for column in ("report", "driver", "last_lap")),
        zeroifnull(F.sum("timed_laps")).alias("timed_laps"),
        F.min("best_lap_duration").alias("best_lap_duration"),
    )


def _to_leaderboard_rows(car_summaries: DataFrame) -> DataFrame:
    value_columns = (
        "report.position",
        "report.date",
        "timed_laps",
        "last_lap.*",
        "best_lap_duration",
    )
    leaderboard = car_summaries.filter(isnotnull("report")).select(
        *CAR_KEY, *value_columns, "driver.name_acronym", "driver.team_name"
    )
    return leaderboard.toDF(*_LEADERBOARD_SCHEMA.names)


def _merge_activity_windows(intervals: DataFrame) -> DataFrame:
    """Merge each car's intervals that overlap or are at most ``MAX_GAP_SECONDS`` apart."""
    order_by = ["first_date"]
    slices = find_slices(intervals, CAR_KEY, order_by)
    interval_aggs = [
        F.max("last_date").alias("last_date"),
        F.sum("reports").alias("reports"),
    ]
    # Intervals starting in the same minute always merge, so pre-aggregate them to reduce rows for cars that report often.
    minute = time_bucket_index("first_date", MAX_GAP_SECONDS).alias("minute")
    start_aggs = (
        F.min(column).alias(column) for column in ("first_date", "kept_silence")
    )
    buckets = intervals.groupBy(*CAR_KEY, minute).agg(*start_aggs, *interval_aggs)

    neighbour_aggs = {
        "reached": greatest(col("last_date"), WindowFrame.BEFORE),
        "following": least(col("first_date"), WindowFrame.AFTER),
    }
    with_neighbours = with_running_aggregates(
        buckets, CAR_KEY, order_by, slices, **neighbour_aggs
    )
    is_window_start = isnull("reached") | (
        micros_between("reached", "first_date") > MAX_GAP_SECONDS * 1_000_000
    )
    gap_ms = coalesce(millis_between("reached", "first_date"), "kept_silence")
    window_start = struct("first_date", gap_ms.alias("silence_before_ms"))
    labelled = with_running_aggregates(
        with_neighbours,
        CAR_KEY,
        order_by,
        slices,
        opening=nearest(when(is_window_start, window_start)),
    )
    next_date = max_by("following", "first_date").alias("next_date")
    return (
        labelled.groupBy(*CAR_KEY, "opening")
        .agg(*interval_aggs, next_date)
        .select("*", "opening.*")
        .drop("opening")
    )
