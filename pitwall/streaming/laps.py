"""Streaming jobs for decoded laps: change data capture and two enrichment joins. ``source`` is a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from pitwall.functions.times import OUT_OF_ORDER_TOLERANCE_MICROS, micros_between
from pitwall.functions.values import all_not_null, is_distinct_from
from pitwall.operators.joins import salted_join, union_by_name
from pitwall.operators.latest import filter_changed_rows, get_latest_per_key
from pitwall.operators.running import greatest, with_running_aggregates
from pitwall.operators.slices import find_slices
from pitwall.parallel import run_concurrently
from pitwall.plans.timing.enrichment import (
    get_latest_drivers,
    with_position_at_lap_start,
)
from pitwall.plans.timing.positions import filter_valid_reports
from pitwall.schemas import (
    BIGINT,
    CAR_KEY,
    DRIVER_DETAILS,
    DRIVER_FIELDS,
    LANDED_ENVELOPE,
    LAP_FIELDS,
    LAP_KEY,
    LAP_VALUES,
    POSITION_FIELDS,
    TIMESTAMP,
    build_schema,
)
from pitwall.sources.tables import select_table_rows, stream_table, stream_tables
from pitwall.streaming.arrivals import ArrivalTracker, validate_arrival_order
from pitwall.streaming.job import StreamJob
from pitwall.streaming.position_log import PositionLog, find_affected_laps
from pitwall.workspace import cached, materialise

log = logging.getLogger(__name__)

_ARRIVAL_ORDER = ["ingest_seq"]
_LAP_RECORD_COLUMNS = ["ingest_seq", *LAP_FIELDS]


class LapChanges(StreamJob):
    """Emits complete lap records that differ from the lap's previous record, whether or not that one was complete."""

    name = "lap_changes"
    arrival = "ingest_seq"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        self.forwarded = self.output_table(
            "lap_changes", build_schema(*_LAP_RECORD_COLUMNS)
        )
        self._last_seen = self.state_table(
            "last_seen", build_schema(*_LAP_RECORD_COLUMNS), LAP_KEY
        )

    def stream(self) -> DataFrame:
        return (
            stream_table(self.spark, self.source, "laps")
            .filter(all_not_null(*LAP_KEY))
            .select(*_LAP_RECORD_COLUMNS)
        )

    def process(self, batch: DataFrame, token: str) -> None:
        stored_laps = self._last_seen.lookup(batch.select(*LAP_KEY), before=token)
        validate_arrival_order(batch, stored_laps, LAP_KEY, self.arrival)
        history = union_by_name([batch.withColumn("is_fresh", lit(True)), stored_laps])
        changed_laps = filter_changed_rows(
            history,
            LAP_KEY,
            _ARRIVAL_ORDER,
            LAP_VALUES,
            find_slices(batch, LAP_KEY, _ARRIVAL_ORDER),
        )
        run_concurrently(
            self.spark,
            lambda: self.forwarded.write(
                changed_laps.filter(col("is_fresh") & all_not_null(*LAP_VALUES)), token
            ),
            lambda: self._last_seen.write(
                get_latest_per_key(history, LAP_KEY, _ARRIVAL_ORDER), token
            ),
        )

    def result(self) -> DataFrame:
        return self.forwarded.read()


def lap_changes_stream(spark: SparkSession, data: str) -> DataFrame:
    """Stream laps and return the complete records that are new or changed.

    This filters out the incomplete and duplicate records produced by polling.
    """
    return LapChanges.run_once(spark, data)


class LapPositions(StreamJob):
    """As-of joins the lap and position streams to add the position at lap start to each lap record.

    A report more than five seconds older than one already received for its car is late and is routed to
    ``late_reports``. Lateness is evaluated per car and record, because a watermark advances only between
    batches and would make results depend on batch boundaries. Each lap is written immediately and
    updated if an on-time report changes its position.
    """

    name = "lap_positions"
    arrival = "ingest_seq"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        output_schema = build_schema(
            *_LAP_RECORD_COLUMNS, "position", position_date=TIMESTAMP
        )
        self.laps = self.output_table(
            "lap_positions", output_schema, [*CAR_KEY, "ingest_seq"]
        )
        self.late_reports = self.output_table(
            "late_reports", build_schema("ingest_seq", *POSITION_FIELDS)
        )
        self._positions = PositionLog(spark, self.state, LANDED_ENVELOPE)
        self._consumed = ArrivalTracker(spark, self.state, CAR_KEY, self.arrival)

    def stream(self) -> DataFrame:
        return stream_tables(self.spark, self.source, "laps", "positions")

    def process(self, batch: DataFrame, token: str) -> None:
        valid_reports = filter_valid_reports(select_table_rows(batch, "positions"))
        self._consumed.require_order(valid_reports, token)
        with cached(self._judge_lateness(valid_reports, token)) as reports:
            on_time_reports = reports.filter("NOT is_late")
            run_concurrently(
                self.spark,
                lambda: self._place(
                    select_table_rows(batch, "laps").select(*_LAP_RECORD_COLUMNS),
                    on_time_reports,
                    token,
                ),
                lambda: self._positions.add(on_time_reports, token),
                lambda: self._consumed.advance(reports, token),
                lambda: self.late_reports.write(reports.filter("is_late"), token),
            )
            log.info(
                "%d late position reports were set aside",
                reports.filter("is_late").count(),
            )

    def result(self) -> DataFrame:
        return self.laps.read()

    def _judge_lateness(self, reports: DataFrame, token: str) -> DataFrame:
        # Each car's max date from earlier batches has a null ingest_seq, so it sorts before the batch's rows.
        previous_max_dates = (
            self._positions.closing_reports(reports, before=token)
            .groupBy(*CAR_KEY)
            .agg(F.max("date").alias("date"))
        )
        slices = find_slices(reports, CAR_KEY, _ARRIVAL_ORDER)
        with_running_max = with_running_aggregates(
            union_by_name([reports, previous_max_dates]),
            CAR_KEY,
            _ARRIVAL_ORDER,
            slices,
            newest=greatest(col("date")),
        )
        is_late = micros_between("date", "newest") > OUT_OF_ORDER_TOLERANCE_MICROS
        return with_running_max.filter(isnotnull("ingest_seq")).select(
            *reports.columns, is_late.alias("is_late")
        )

    def _place(self, laps: DataFrame, reports: DataFrame, token: str) -> None:
        position_columns = ["position", "position_date"]
        affected_laps = find_affected_laps(reports, self.laps, CAR_KEY, before=token)
        laps_to_enrich = materialise(
            union_by_name(
                [
                    laps,
                    affected_laps.select(
                        *_LAP_RECORD_COLUMNS, struct(*position_columns).alias("written")
                    ),
                ]
            )
        )
        candidate_reports = union_by_name(
            [reports, self._positions.around_starts(laps_to_enrich, before=token)]
        )
        enriched_laps = with_position_at_lap_start(
            laps_to_enrich, candidate_reports, ["position", "date"]
        ).withColumns(
            {"position": col("version.position"), "position_date": col("version.date")}
        )
        self.laps.write(
            enriched_laps.filter(is_distinct_from(position_columns, "written")), token
        )


def laps_asof_position_stream(spark: SparkSession, data: str) -> DataFrame:
    """Stream laps and positions and return each lap record with the latest on-time report as of its start.

    The result does not depend on which stream is ahead. The position is null if no report matches.
    """
    return LapPositions.run_once(spark, data)


class LapDrivers(StreamJob):
    """Upserts each lap's latest record immediately and updates a car's laps when its driver record changes."""

    name = "lap_drivers"
    arrival = "ingest_seq"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        output_schema = build_schema(
            *LAP_FIELDS, *DRIVER_DETAILS, lap_seq=BIGINT, driver_seq=BIGINT
        )
        self.laps = self.output_table("lap_drivers", output_schema, LAP_KEY)
        self._drivers = self.state_table(
            "drivers", build_schema("ingest_seq", *DRIVER_FIELDS), sorted_by=CAR_KEY
        )

    def stream(self) -> DataFrame:
        return stream_tables(self.spark, self.source, "laps", "drivers")

    def process(self, batch: DataFrame, token: str) -> None:
        laps = (
            select_table_rows(batch, "laps")
            .filter(all_not_null(*LAP_KEY))
            .withColumnRenamed("ingest_seq", "lap_seq")
        )
        drivers = get_latest_drivers(select_table_rows(batch, "drivers"))
        stored_lap_dfs = [
            self.laps.lookup(keys, before=token)
            for keys in (laps.select(*LAP_KEY), drivers.select(*CAR_KEY))
        ]
        laps_to_enrich = union_by_name([laps, *stored_lap_dfs]).select(
            *LAP_FIELDS, "lap_seq"
        )
        known_drivers = union_by_name(
            [drivers, self._drivers.lookup(batch.select(*CAR_KEY), before=token)]
        )
        driver_details = get_latest_drivers(known_drivers).withColumnRenamed(
            "ingest_seq", "driver_seq"
        )
        enriched_laps = salted_join(
            get_latest_per_key(laps_to_enrich, LAP_KEY, ["lap_seq"]),
            driver_details,
            CAR_KEY,
            "lap_seq",
            "left",
            find_slices(laps_to_enrich, CAR_KEY),
        )
        run_concurrently(
            self.spark,
            lambda: self.laps.write(enriched_laps, token),
            lambda: self._drivers.write(drivers, token),
        )

    def result(self) -> DataFrame:
        return self.laps.read().select(
            *LAP_FIELDS, "lap_seq", *DRIVER_DETAILS, "driver_seq"
        )


def laps_driver_revision_stream(spark: SparkSession, data: str) -> DataFrame:
    """Stream laps and drivers and return one row per lap with its car's latest driver details, if any.

    ``lap_seq`` and ``driver_seq`` identify the row's two source records.
    """
    return LapDrivers.run_once(spark, data)
