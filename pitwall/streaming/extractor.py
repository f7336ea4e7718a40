"""Streaming job that converts polled API snapshots into topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from pitwall.functions.strict_json import get_typed_field, with_parsed_object
from pitwall.functions.times import (
    is_valid_timestamp,
    format_timestamp_millis,
    format_topic_timestamp,
)
from pitwall.functions.values import all_not_null
from pitwall.operators.joins import broadcast_if_small, union_by_name
from pitwall.operators.latest import filter_changed_rows, get_latest_per_key
from pitwall.operators.slices import Slices
from pitwall.parallel import spread, run_concurrently
from pitwall.schemas import BIGINT, EXTRACTOR_ENVELOPE, STRING, build_schema
from pitwall.sinks.topics import (
    to_session_control_records,
    open_topic_log,
    topic_payload,
)
from pitwall.sources import snapshots as polled
from pitwall.sources.kafka import envelope_to_key, write_kafka
from pitwall.sources.snapshots import ELEMENT_ORDER, FEED_KEY
from pitwall.sources.tables import stream_files, table_path
from pitwall.sources.topics import DATA_TOPICS, get_topic_fields, with_event_time
from pitwall.streaming.arrivals import ArrivalTracker
from pitwall.streaming.job import StreamJob
from pitwall.workspace import cached, materialise

CONTROL_RECORD_INDEX = -1

# Sentinel epoch for records before a feed's first session start, since a null epoch cannot be looked up.
_FIRST_EPOCH = -(2**63)

_ENDPOINT_KEY = [*FEED_KEY, "endpoint"]
_EPOCH_LAP_KEY = [*FEED_KEY, "epoch", "driver_number", "lap_number"]
_LAP_VALUES = ["session_key", "time_text", "lap_duration", "st_speed"]


class Extractor(StreamJob):
    """Incrementally publishes snapshot elements to the topic log ``output/topics``, independently per feed.

    An element is new if it lies beyond the maximum length of the endpoint's list so far in the feed's current
    session. Laps are skipped if incomplete or unchanged from the last record for that driver and lap number.
    A session change emits a record on the control topic and resets the list lengths and lap deduplication state.
    Failed polls and invalid timestamps are written to ``output/problems``. If ``broker`` is set, records are
    also sent there. Timestamp offsets are dropped unless ``convert_offsets`` is set, which converts to UTC.
    """

    name = "extractor"
    arrival = "snapshot_id"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        state: str,
        broker: str = "",
        convert_offsets: bool = False,
    ):
        super().__init__(spark, source, output, state)
        self._broker = broker
        self._convert_offsets = convert_offsets
        self.topics = open_topic_log(spark, f"{output}/topics")
        self.problems = self.output_table(
            "problems",
            build_schema(
                *EXTRACTOR_ENVELOPE.columns, "endpoint", "reason", "time_text"
            ),
        )
        self.consumed = ArrivalTracker(spark, self.state, FEED_KEY, self.arrival)
        poll_schema = build_schema(
            *_ENDPOINT_KEY,
            "snapshot_id",
            "session_key",
            outcome=STRING,
            record_count=BIGINT,
            epoch=BIGINT,
        )
        self._longest_polls = self.state_table(
            "longest_polls", poll_schema, _ENDPOINT_KEY
        )
        lap_schema = build_schema(
            *EXTRACTOR_ENVELOPE.columns,
            "driver_number",
            "lap_number",
            *_LAP_VALUES,
            epoch=BIGINT,
        )
        self._seen_laps = self.state_table("seen_laps", lap_schema, _EPOCH_LAP_KEY)

    def stream(self) -> DataFrame:
        return stream_files(self.spark, self.source, "api_snapshots").filter(
            col("endpoint").isin(*DATA_TOPICS)
        )

    def process(self, batch: DataFrame, token: str) -> None:
        new_polls = materialise(polled.summarise_polls(batch)).withColumn(
            "is_fresh", lit(True)
        )
        self.consumed.require_order(new_polls, token)
        # Replay each endpoint's longest poll before the batch to restore the feed's session and list lengths.
        stored_polls = self._longest_polls.lookup(
            new_polls.select(*FEED_KEY), before=token
        )
        history = union_by_name(
            [new_polls, stored_polls.withColumnRenamed("epoch", "known_epoch")]
        )
        slices = polled.compute_feed_slices(new_polls)
        polls = materialise(polled.with_cursors(history, slices))
        successful_polls = polls.filter(col("outcome") == polled.OK)
        longest_polls = get_latest_per_key(
            successful_polls, _ENDPOINT_KEY, ["epoch", "record_count", "snapshot_id"]
        )

        with cached(
            self._with_published_time(extract_new_elements(batch, polls))
        ) as elements:
            laps = elements.filter(col("endpoint") == "laps").filter(
                all_not_null("driver_number", "lap_number")
            )
            non_lap_elements = elements.filter(col("endpoint") != "laps")
            to_publish = union_by_name(
                [non_lap_elements, self._laps_to_publish(laps, slices, token)]
            )
            latest_laps = get_latest_per_key(
                laps.select(*self._seen_laps.schema.names),
                _EPOCH_LAP_KEY,
                ELEMENT_ORDER,
            )
            run_concurrently(
                self.spark,
                lambda: self._publish(_build_topic_records(to_publish, polls), token),
                lambda: self.problems.write(
                    _build_error_records(new_polls, elements), token
                ),
                lambda: self._seen_laps.write(latest_laps, token),
                lambda: self._longest_polls.write(longest_polls, token),
            )
        self.consumed.advance(new_polls, token)
        self.report("published", lambda: self.topics.written(token), by="topic")

    def result(self) -> DataFrame:
        """Return the published records with selected fields parsed from the payload."""
        payload_fields = ["session_key", "driver_number", "lap_number", "lap_duration"]
        return with_parsed_object(
            self.topics.read(),
            "record",
            "payload",
            [*payload_fields, "date", "date_start"],
        ).select(
            *ELEMENT_ORDER,
            *("feed_id", "topic"),
            *(
                get_typed_field("record", field).alias(field)
                for field in payload_fields
            ),
            coalesce(
                get_typed_field("record", "date"),
                get_typed_field("record", "date_start"),
            ).alias("time_text"),
            "payload",
        )

    def _publish(self, records: DataFrame, token: str) -> None:
        self.topics.write(records, token)
        if self._broker:
            write_kafka(
                envelope_to_key(self.topics.written(token), EXTRACTOR_ENVELOPE),
                self._broker,
            )

    def _with_published_time(self, elements: DataFrame) -> DataFrame:
        if not self._convert_offsets:
            return elements.withColumn("time_text", format_topic_timestamp("time_text"))
        utc_time_text = coalesce(format_timestamp_millis("event_time"), "time_text")
        return (
            with_event_time(elements)
            .withColumn("time_text", utc_time_text)
            .drop("event_time")
        )

    def _laps_to_publish(
        self, laps: DataFrame, slices: Slices, token: str
    ) -> DataFrame:
        stored_laps = self._seen_laps.lookup(laps.select(*_EPOCH_LAP_KEY), before=token)
        history = union_by_name([laps.withColumn("is_fresh", lit(True)), stored_laps])
        changed_laps = filter_changed_rows(
            history, _EPOCH_LAP_KEY, ELEMENT_ORDER, _LAP_VALUES, slices
        )
        return changed_laps.filter(col("is_fresh") & all_not_null(*_LAP_VALUES)).select(
            *laps.columns
        )


def extract_snapshots_to_topics(spark: SparkSession, data: str) -> DataFrame:
    """Run the extractor over all landed snapshots and return the published records.

    Each record is identified by its snapshot and element index. Session control records use index -1.
    """
    return Extractor.run_once(spark, table_path(data, "api_snapshots"))


def extract_new_elements(snapshots: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the elements at or after each poll's cursor. Only bodies whose list grew are fully parsed.

    Cursors are broadcast for up to a few hundred thousand polls to avoid shuffling the response bodies.
    """
    epoch = coalesce("epoch", lit(_FIRST_EPOCH)).alias("epoch")
    cursors = polls.filter("record_count > cursor").select(
        "snapshot_id", epoch, "cursor"
    )
    snapshots_to_parse = spread(
        snapshots.join(broadcast_if_small(cursors), "snapshot_id")
    )
    fields = get_topic_fields(DATA_TOPICS)
    return polled.explode_elements(
        polled.parse_bodies(snapshots_to_parse, fields), fields, start="cursor"
    )


def _build_topic_records(elements: DataFrame, polls: DataFrame) -> DataFrame:
    data_records = elements.withColumnRenamed("endpoint", "topic").withColumn(
        "payload", topic_payload()
    )
    session_starts = polls.filter("is_fresh AND starts_session").withColumn(
        "element_index", lit(CONTROL_RECORD_INDEX)
    )
    columns = [
        *EXTRACTOR_ENVELOPE.columns,
        "topic",
        "payload",
        col("fetched_at").alias("arrived_at"),
    ]
    return union_by_name(
        records.select(*columns)
        for records in (data_records, to_session_control_records(session_starts))
    )


def _build_error_records(polls: DataFrame, elements: DataFrame) -> DataFrame:
    failed_polls = polls.filter(
        col("outcome").isin(polled.HTTP_ERROR, polled.MALFORMED)
    )
    invalid_time_rows = elements.filter(
        isnotnull("time_text") & ~is_valid_timestamp("time_text")
    )
    return union_by_name(
        [
            failed_polls.withColumnRenamed("outcome", "reason"),
            invalid_time_rows.withColumn("reason", lit("invalid_time")),
        ]
    )
