"""Streaming jobs that process JSON topics into the position changelog, lap table and message table."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from pitwall.functions.strict_json import to_json_object
from pitwall.functions.times import MIN_TIMESTAMP_SQL, format_timestamp_millis
from pitwall.operators.joins import union_by_name
from pitwall.operators.latest import get_latest_per_key
from pitwall.parallel import spread, run_concurrently
from pitwall.plans.timing.enrichment import get_latest_drivers, enrich_laps
from pitwall.schemas import (
    CAR_KEY,
    DRIVER_FIELDS,
    ENRICHED_LAP_FIELDS,
    EXTRACTOR_ENVELOPE,
    LANDED_ENVELOPE,
    LANDED_SCHEMAS,
    LAP_FIELDS,
    LAP_TABLE,
    MESSAGE_FIELDS,
    MESSAGE_TABLE,
    POSITION_FIELDS,
    TOPIC_FIELDS,
    Envelope,
    build_schema,
)
from pitwall.sinks.constraints import CONSTRAINTS, Constraint, rejection_reason
from pitwall.sinks.store import IdAllocator, LapStore, MessageStore
from pitwall.sinks.table import ParquetTable, empty_dataframe
from pitwall.sinks.topics import encode_json_fields
from pitwall.sources.changelog import decode_changelog
from pitwall.sources.kafka import is_broker, write_kafka
from pitwall.sources.tables import table_path
from pitwall.sources.topics import (
    UNREADABLE,
    decode_topics,
    select_topic_rows,
    stream_topics,
)
from pitwall.streaming.arrivals import ArrivalTracker
from pitwall.streaming.job import StreamJob, run_until_caught_up
from pitwall.streaming.position_log import PositionLog, find_affected_laps
from pitwall.workspace import cached, materialise, new_folder

log = logging.getLogger(__name__)

# In addition to the store's constraints, records must have non-null join keys.
_TOPIC_CONSTRAINTS = {
    "laps": [*CONSTRAINTS["laps"], Constraint("event_time")],
    "position": [Constraint(column) for column in (*CAR_KEY, "event_time")],
    "drivers": [*map(Constraint, CAR_KEY), *CONSTRAINTS["drivers"]],
    "race_control": CONSTRAINTS["race_control"],
}


class TopicJob(StreamJob):
    """Base class for jobs that decode topics and quarantine invalid records with a rejection reason.

    ``source`` is a directory or a Kafka broker, and ``envelope`` identifies the producer of its topics. The store
    is in ``output`` unless ``store`` specifies another directory or a database.
    """

    topics: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        state: str,
        envelope: Envelope = LANDED_ENVELOPE,
        store: str = "",
    ):
        super().__init__(spark, source, output, state)
        self.envelope = envelope
        self.store = store or output
        self.car = [*envelope.scope, *CAR_KEY]
        quarantine_schema = build_schema(
            *envelope.columns, "topic", "payload", "reason"
        )
        self.set_aside = self.output_table(f"set_aside/{self.name}", quarantine_schema)
        # Kafka sources enforce their own batch size limit.
        self.arrival = None if is_broker(source) else envelope.arrival[0]
        self.consumed = (
            ArrivalTracker(spark, self.state, envelope.scope, "snapshot_id")
            if envelope == EXTRACTOR_ENVELOPE
            else None
        )

    def followed_tables(self) -> list[str]:
        return [] if is_broker(self.source) else [self.source]

    def stream(self) -> DataFrame:
        return stream_topics(self.spark, self.source, self.envelope, self.topics)

    def process(self, batch_df: DataFrame, token: str) -> None:
        reason = coalesce(
            when(~col("is_readable"), UNREADABLE),
            *(
                when(col("topic") == topic, rejection_reason(_TOPIC_CONSTRAINTS[topic]))
                for topic in self.topics
            ),
        )
        decoded_df = (
            decode_topics(spread(batch_df), self.topics)
            .withColumn("reason", reason)
            .drop("time_text")
        )
        with cached(
            decoded_df.withColumn("payload", when(isnotnull("reason"), col("payload")))
        ) as checked_df:
            valid_df = checked_df.filter(isnull("reason"))
            topic_counts = dict(
                checked_df.groupBy(when(isnull("reason"), col("topic")))
                .count()
                .collect()
            )
            rejected_count = topic_counts.pop(None, 0)
            topic_dfs = {
                topic: select_topic_rows(valid_df, topic, *self.envelope.columns)
                for topic in topic_counts
            }
            run_concurrently(
                self.spark,
                lambda: rejected_count
                and self.set_aside.write(checked_df.filter(isnotnull("reason")), token),
                lambda: topic_dfs and self.apply(topic_dfs, token),
            )
            if self.consumed:
                self.consumed.advance(checked_df, token)
        log.info(
            "%s processed %s, and set %d records aside in %s",
            self.name,
            topic_counts,
            rejected_count,
            self.set_aside.location,
        )

    @abstractmethod
    def apply(self, topic_dfs: Mapping[str, DataFrame], token: str) -> None:
        """Process a batch's valid records, keyed by topic. Empty topics are omitted; at least one topic is present."""

    def skipped_counts(self) -> DataFrame:
        """Count the records quarantined so far, by topic and rejection reason."""
        return self.set_aside.read().groupBy("topic", "reason").count()


class PositionChangelog(TopicJob):
    """Appends an entry to ``output/position_changelog`` whenever a car has a new latest position.

    The latest record is the one with the greatest date, with ties broken by last arrival. Each entry has a JSON
    key, a JSON value and its own ``ingest_seq``. If the source is a Kafka broker, entries are also
    published to its ``position_changelog`` topic.
    """

    name = "position_changelog"
    topics = ("position",)

    @cached_property
    def changelog(self) -> ParquetTable:
        """The changelog output table."""
        return self.output_table(
            self.name,
            build_schema(*self.envelope.scope, *LANDED_SCHEMAS[self.name].names),
        )

    @cached_property
    def _latest(self) -> ParquetTable:
        return self.state_table(
            "latest", build_schema(*self.envelope.columns, *POSITION_FIELDS), self.car
        )

    @cached_property
    def _entry_numbers(self) -> IdAllocator:
        return IdAllocator(self.changelog, "ingest_seq")

    def apply(self, topic_dfs: Mapping[str, DataFrame], token: str) -> None:
        incoming_df = topic_dfs["position"].withColumn("is_fresh", lit(True))
        existing_df = self._latest.lookup(incoming_df.select(*self.car), before=token)
        latest_df = get_latest_per_key(
            union_by_name([incoming_df, existing_df]),
            self.car,
            ["date", *self.envelope.arrival],
        )
        updates_df = materialise(latest_df.filter("is_fresh"))
        entries = updates_df.withColumn(
            "time_text", format_timestamp_millis("date")
        ).withColumns(
            {
                "record_key": to_json_object(
                    **encode_json_fields(
                        [*self.envelope.scope, "driver_number", "session_key"]
                    )
                ),
                "payload": to_json_object(**encode_json_fields(POSITION_FIELDS)),
                "arrived_at": current_timestamp(),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self._publish(entries, token),
            lambda: self._latest.write(updates_df, token),
        )

    def result(self) -> DataFrame:
        """Return the latest changelog entry for each key, decoded."""
        latest_df = get_latest_per_key(
            self.changelog.read(), ["record_key"], ["ingest_seq"]
        )
        return decode_changelog(latest_df).select(
            *self.envelope.scope, *POSITION_FIELDS
        )

    def _publish(self, entries: DataFrame, token: str) -> None:
        self.changelog.write(self._entry_numbers.assign(entries, self.car), token)
        if is_broker(self.source):
            write_kafka(entries.withColumn("topic", lit(self.name)), self.source)


class LapEnrichment(TopicJob):
    """Incrementally updates the store's lap table to match a full enrichment of all records received so far.

    A lap is written as soon as it has a position, without waiting for a watermark. Each batch recomputes
    only the laps it can affect: those with a new record, those that start at or after a new position
    record, and those of a car with a new driver record. A lap that no longer has a position is deleted.
    """

    name = "lap_enrichment"
    topics = ("laps", "position", "drivers")

    @cached_property
    def laps(self) -> LapStore:
        """The lap table."""
        return LapStore(self.spark, self.store, self.envelope)

    @cached_property
    def _lap_records(self) -> ParquetTable:
        return self.state_table(
            "lap_records",
            build_schema(*self.envelope.columns, *LAP_FIELDS),
            sorted_by=self.car,
        )

    @cached_property
    def _positions(self) -> PositionLog:
        return PositionLog(self.spark, self.state, self.envelope)

    @cached_property
    def _drivers(self) -> ParquetTable:
        return self.state_table(
            "drivers",
            build_schema(*self.envelope.columns, *DRIVER_FIELDS),
            sorted_by=self.car,
        )

    def apply(self, topic_dfs: Mapping[str, DataFrame], token: str) -> None:
        laps, positions, drivers = (
            (
                topic_dfs[topic]
                if topic in topic_dfs
                else empty_dataframe(
                    self.spark,
                    build_schema(*self.envelope.columns, *TOPIC_FIELDS[topic]),
                )
            )
            for topic in self.topics
        )
        state_writers = {
            "laps": lambda: self._lap_records.write(laps, token),
            "position": lambda: self._positions.add(positions, token),
            "drivers": lambda: self._drivers.write(
                get_latest_drivers(drivers, self.envelope), token
            ),
        }
        run_concurrently(
            self.spark,
            lambda: self._revise(laps, positions, drivers, token),
            *map(state_writers.get, topic_dfs),
        )

    def deliver(
        self, enriched_laps: DataFrame, lap_versions: DataFrame, token: str
    ) -> None:
        """Upsert ``enriched_laps``, which were recomputed from all lap records in ``lap_versions``."""
        self.laps.upsert(enriched_laps, token, covering=lap_versions)

    def result(self) -> DataFrame:
        """Return the lap table without IDs."""
        return self.laps.table.read().select(*self.envelope.scope, *ENRICHED_LAP_FIELDS)

    def _revise(
        self, laps: DataFrame, positions: DataFrame, drivers: DataFrame, token: str
    ) -> None:
        # Driver records have no timestamp, so they apply to all of the car's laps.
        driver_updates = drivers.withColumn("date", expr(MIN_TIMESTAMP_SQL))
        changes = union_by_name(
            df.select(*self.car, "date") for df in (positions, driver_updates)
        )
        affected_laps = find_affected_laps(
            changes, self._lap_records, self.car, before=token
        )
        affected_keys = union_by_name(
            df.select(*self.laps.table.key) for df in (laps, affected_laps)
        )
        lap_versions = materialise(
            union_by_name([laps, self._lap_records.lookup(affected_keys, before=token)])
        )
        if lap_versions.isEmpty():
            return
        known_positions = union_by_name(
            [positions, self._positions.around_starts(lap_versions, before=token)]
        )
        known_drivers = union_by_name(
            [
                drivers,
                self._drivers.lookup(lap_versions.select(*self.car), before=token),
            ]
        )
        self.deliver(
            enrich_laps(lap_versions, known_positions, known_drivers, self.envelope),
            lap_versions,
            token,
        )


class MessageAppend(TopicJob):
    """Appends each valid race-control record to the store's message table exactly once."""

    name = "message_append"
    topics = ("race_control",)

    @cached_property
    def messages(self) -> MessageStore:
        """The message table."""
        return MessageStore(self.spark, self.store, self.envelope)

    def apply(self, topic_dfs: Mapping[str, DataFrame], token: str) -> None:
        self.messages.append(topic_dfs["race_control"], token)

    def result(self) -> DataFrame:
        """Return the message table."""
        return self.messages.table.read().select(
            *self.envelope.columns, "id", *MESSAGE_FIELDS
        )


class Processor:
    """Runs the position, lap and message jobs. Each resumes from its own checkpoint under ``state``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        state: str,
        envelope: Envelope = LANDED_ENVELOPE,
        store: str = "",
    ):
        self.positions = PositionChangelog(
            spark, source, output, state, envelope, store
        )
        self.laps = LapEnrichment(spark, source, output, state, envelope, store)
        self.messages = MessageAppend(spark, source, output, state, envelope, store)
        self.jobs = [self.positions, self.laps, self.messages]

    def run(self) -> None:
        """Start all three jobs and wait until they have caught up. Raises if any job fails."""
        run_until_caught_up(*self.jobs)

    def summary(self) -> DataFrame:
        """Return the row count, latest timestamp and position checksum for each output and session."""
        outputs = {
            "position_latest": self.positions,
            LAP_TABLE: self.laps,
            MESSAGE_TABLE: self.messages,
        }
        combined_df = union_by_name(
            job.result().withColumn("output_name", lit(name))
            for name, job in outputs.items()
        )
        return combined_df.groupBy("output_name", "session_key").agg(
            count("*").alias("row_count"),
            F.max(coalesce("date", "date_start")).alias("latest_time"),
            F.sum("position").alias("position_sum"),
        )


def position_changelog_job(spark: SparkSession, data: str) -> DataFrame:
    """Publish each car's latest position as a keyed changelog, and return the latest entry per car.

    Consumers can track the running order without reading every record. An older record never overwrites a newer one.
    """
    return PositionChangelog.run_once(spark, table_path(data, "topic_records"))


def lap_enrichment_job(spark: SparkSession, data: str) -> DataFrame:
    """Decode three topics, enrich each lap with its starting position and driver, and return the upserted lap table.

    The table has one row per lap. Laps without a position are dropped; laps without a driver are kept.
    """
    return LapEnrichment.run_once(spark, table_path(data, "topic_records"))


def race_control_store_job(spark: SparkSession, data: str) -> DataFrame:
    """Decode the race-control topic, store each record once, and return the message table.

    Records are not deduplicated by text. Those with no session, or an overlong category or flag, are quarantined.
    """
    return MessageAppend.run_once(spark, table_path(data, "topic_records"))


def stream_processor_job(spark: SparkSession, data: str) -> DataFrame:
    """Run the full processor over the landed topics, and summarise its three outputs per session.

    The row counts, latest timestamps and position sums are a quick check that two runs produced the same outputs.
    """
    run_dir = new_folder(spark, "processor")
    processor = Processor(
        spark,
        table_path(data, "topic_records"),
        f"{run_dir}/output",
        f"{run_dir}/state",
    )
    processor.run()
    return processor.summary()
