"""Streaming jobs for decoded race-control messages. ``source`` is a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    unix_seconds,
    when,
)

from pitwall.functions.values import all_not_null, duration_ms, has_valid_lap_duration
from pitwall.operators.intervals import interval_join
from pitwall.operators.joins import salted_join, union_by_name
from pitwall.parallel import run_concurrently
from pitwall.schemas import (
    BIGINT,
    BOOLEAN,
    END_MESSAGE,
    LAP_KEY,
    MESSAGE_FIELDS,
    TIMESTAMP,
    build_schema,
)
from pitwall.sources.tables import select_table_rows, stream_table, stream_tables
from pitwall.streaming.job import StreamJob
from pitwall.workspace import materialise


class MessageDedup(StreamJob):
    """Deduplicates messages, tracking the first ingest sequence number and delivery count of each."""

    name = "message_dedup"
    stateful_mode = "update"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        output_schema = build_schema(
            *MESSAGE_FIELDS, first_seq=BIGINT, deliveries=BIGINT
        )
        self.messages = self.output_table(
            "distinct_messages", output_schema, MESSAGE_FIELDS
        )

    def stream(self) -> DataFrame:
        grouped_messages = stream_table(
            self.spark, self.source, "race_control"
        ).groupBy(*MESSAGE_FIELDS)
        return grouped_messages.agg(
            F.min("ingest_seq").alias("first_seq"), count("*").alias("deliveries")
        )

    def process(self, batch: DataFrame, token: str) -> None:
        self.messages.write(batch, token)

    def result(self) -> DataFrame:
        return self.messages.read().select("first_seq", *MESSAGE_FIELDS, "deliveries")


def control_replay_dedup_stream(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate messages replayed after a producer or consumer restart, however late they arrive.

    Duplicates match exactly on all five fields. Returns one row per distinct message with its ``deliveries`` count.
    """
    return MessageDedup.run_once(spark, data)


class SessionEnds(StreamJob):
    """Keeps a table that says for every session whether and when the chequered flag ended it.

    A late end message can move the end forward, so the message count of each instant is remembered.
    """

    name = "session_ends"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        timestamp_fields = dict.fromkeys(
            ["ended_at", "first_date", "last_date"], TIMESTAMP
        )
        output_schema = build_schema(
            "session_key",
            ended=BOOLEAN,
            **timestamp_fields,
            messages=BIGINT,
            messages_after_end=BIGINT,
        )
        self.sessions = self.output_table(
            "session_status", output_schema, ["session_key"]
        )
        session_time_key = ["session_key", "date"]
        self._instants = self.state_table(
            "instants",
            build_schema(*session_time_key, count=BIGINT),
            sorted_by=session_time_key,
        )

    def stream(self) -> DataFrame:
        messages = stream_table(self.spark, self.source, "race_control").filter(
            isnotnull("session_key")
        )
        return messages.select(
            "session_key", "date", col("message").eqNullSafe(END_MESSAGE).alias("ended")
        )

    def process(self, batch: DataFrame, token: str) -> None:
        stored_sessions = self.sessions.lookup(
            batch.select("session_key"), before=token
        )
        sessions = materialise(
            union_by_name([batch, stored_sessions])
            .groupBy("session_key")
            .agg(
                bool_or("ended").alias("ended"),
                F.min(coalesce("ended_at", when(col("ended"), col("date")))).alias(
                    "ended_at"
                ),
                F.min(coalesce("first_date", "date")).alias("first_date"),
                F.max(coalesce("last_date", "date")).alias("last_date"),
                F.sum(coalesce("messages", lit(1))).alias("messages"),
            )
        )
        session_ends = sessions.filter(isnotnull("ended_at")).select(
            "session_key", "ended_at"
        )
        batch_counts = batch.groupBy("session_key", "date").count()
        message_counts = union_by_name(
            [
                batch_counts,
                self._instants.lookup(session_ends.select("session_key"), before=token),
            ]
        )
        counts_after_end = salted_join(
            message_counts, session_ends, ["session_key"], "date"
        ).filter("date > ended_at")
        totals_after_end = counts_after_end.groupBy("session_key").agg(
            F.sum("count").alias("messages_after_end")
        )
        status = sessions.join(totals_after_end, "session_key", "left").fillna(
            {"messages_after_end": 0}
        )
        run_concurrently(
            self.spark,
            lambda: self.sessions.write(status, token),
            lambda: self._instants.write(batch_counts, token),
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def session_end_stream(spark: SparkSession, data: str) -> DataFrame:
    """Stream messages and return the status of each session.

    Only an exact match on ``END_MESSAGE`` ends a session. The end time is the earliest date among those matches.
    """
    return SessionEnds.run_once(spark, data)


class LapMessages(StreamJob):
    """Interval-joins each message to the laps of its session that were in progress when it was issued.

    New laps are joined to all messages so far, and stored laps to new messages, so each pair is written once
    however late either side arrives. State lookups are pruned using the batch's time bounds.
    """

    name = "lap_messages"

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        super().__init__(spark, source, output, state)
        output_schema = build_schema(
            *LAP_KEY,
            "category",
            "flag",
            lap_seq=BIGINT,
            message_seq=BIGINT,
            offset_ms=BIGINT,
        )
        self.pairs = self.output_table("lap_messages", output_schema)
        lap_schema = build_schema(
            *LAP_KEY, "date_start", lap_seq=BIGINT, lap_ms=BIGINT, last_second=BIGINT
        )
        self._laps = self.state_table(
            "laps", lap_schema, sorted_by=["session_key", "last_second"]
        )
        message_schema = build_schema(
            "session_key", "date", "category", "flag", message_seq=BIGINT
        )
        self._messages = self.state_table(
            "messages", message_schema, sorted_by=["session_key", "date"]
        )

    def stream(self) -> DataFrame:
        return stream_tables(self.spark, self.source, "laps", "race_control").filter(
            isnotnull("session_key")
        )

    def process(self, batch: DataFrame, token: str) -> None:
        laps = _build_lap_intervals(select_table_rows(batch, "laps"))
        dated_messages = select_table_rows(batch, "race_control").filter(
            isnotnull("date")
        )
        messages = dated_messages.withColumnRenamed("ingest_seq", "message_seq").select(
            *self._messages.schema.names
        )
        run_concurrently(
            self.spark,
            lambda: self.pairs.write(self._new_pairs(laps, messages, token), token),
            lambda: self._laps.write(laps, token),
            lambda: self._messages.write(messages, token),
        )

    def result(self) -> DataFrame:
        return self.pairs.read().select(
            "lap_seq", "message_seq", *LAP_KEY, "category", "flag", "offset_ms"
        )

    def _new_pairs(self, laps: DataFrame, messages: DataFrame, token: str) -> DataFrame:
        message_time_filter = col("date") >= laps.agg(F.min("date_start")).scalar()
        lap_time_filter = (
            col("last_second") >= messages.agg(F.min(unix_seconds("date"))).scalar()
        )
        stored_messages = self._messages.lookup(
            laps.select("session_key"), before=token, where=message_time_filter
        )
        stored_laps = self._laps.lookup(
            messages.select("session_key"), before=token, where=lap_time_filter
        )
        return union_by_name(
            interval_join(
                intervals, events, ["session_key"], "date_start", "lap_ms", "date"
            )
            for intervals, events in (
                (laps, union_by_name([messages, stored_messages])),
                (stored_laps, messages),
            )
        )


def laps_control_messages_stream(spark: SparkSession, data: str) -> DataFrame:
    """Stream laps and messages and return each lap-message pair where the message falls within the lap.

    Lap intervals are start-inclusive and end-exclusive. ``offset_ms`` is the time from lap start to the message.
    """
    return LapMessages.run_once(spark, data)


def _build_lap_intervals(laps: DataFrame) -> DataFrame:
    """Return laps with a start time and valid duration, adding ``last_second`` as an upper bound on the end time."""
    valid_laps = laps.filter(
        all_not_null("date_start") & has_valid_lap_duration()
    ).withColumn("lap_ms", duration_ms())
    last_second_expr = "unix_seconds(date_start) + lap_ms div 1000 + 1 AS last_second"
    return valid_laps.selectExpr(
        *LAP_KEY, "date_start", "ingest_seq AS lap_seq", "lap_ms", last_second_expr
    )
