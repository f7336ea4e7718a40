"""Processor for an externally managed store whose tables have fixed schemas and may already contain rows.

Metadata that does not fit those schemas is kept in job state: which messages were appended, and each lap's
original values before the stream first modified it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pitwall.functions.times import to_utc_timestamp_ntz
from pitwall.operators.joins import union_by_name
from pitwall.parallel import map_concurrently
from pitwall.schemas import (
    BOOLEAN,
    ENRICHED_LAP_FIELDS,
    LANDED_ENVELOPE,
    LAP_KEY,
    LAP_TABLE,
    MESSAGE_TABLE,
    STORE_TIME_COLUMNS,
    STORED_TABLES,
    TIMESTAMP_NTZ,
    Envelope,
    build_schema,
)
from pitwall.sinks.store import IdAllocator, LapStore, open_store_table
from pitwall.sinks.table import ParquetTable
from pitwall.sinks.warehouse import UNION_VALUE_COLUMNS, union_warehouse_tables
from pitwall.sources.tables import read_table, table_path
from pitwall.streaming.job import run_until_caught_up
from pitwall.streaming.processor import LapEnrichment, TopicJob
from pitwall.workspace import materialise, new_folder


class ExistingLapEnrichment(LapEnrichment):
    """Upserts enriched laps into the store, restoring the original values if an update is retracted."""

    name = "existing_lap_enrichment"

    @cached_property
    def laps(self) -> LapStore:
        return LapStore(self.spark, self.store, zoneless=True)

    @cached_property
    def _originals(self) -> ParquetTable:
        schema = build_schema(
            *ENRICHED_LAP_FIELDS, date_start=TIMESTAMP_NTZ, was_stored=BOOLEAN
        )
        return self.state_table("originals", schema, LAP_KEY)

    def deliver(self, enriched: DataFrame, versions: DataFrame, token: str) -> None:
        keys = versions.select(*LAP_KEY)
        # Save the originals before updating the store, so a replayed batch never mistakes its own writes for them.
        new_keys = keys.distinct().join(
            self._originals.lookup(keys, before=token), LAP_KEY, "left_anti"
        )
        stored = self.laps.table.lookup(keys).withColumn("was_stored", lit(True))
        self._originals.write(new_keys.join(stored, LAP_KEY, "left"), token)

        enriched = materialise(
            enriched.withColumn("date_start", to_utc_timestamp_ntz("date_start"))
        )
        restored = self._originals.lookup(keys, where="was_stored").join(
            enriched, LAP_KEY, "left_anti"
        )
        super().deliver(union_by_name([enriched, restored]), versions, token)


class ExistingMessageAppend(TopicJob):
    """Appends each valid race-control record exactly once, even if an identical message is already stored."""

    name = "existing_message_append"
    topics = ("race_control",)

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        state: str,
        envelope: Envelope,
        store: str,
    ):
        super().__init__(spark, source, output, state, envelope, store)
        self.table = open_store_table(
            self.spark, self.store, MESSAGE_TABLE, zoneless=True
        )
        self._ids = IdAllocator(self.table)
        self._arrival = list(self.envelope.arrival)
        self._appended = self.state_table(
            "appended", build_schema(*self._arrival), sorted_by=self._arrival
        )

    def apply(self, records: Mapping[str, DataFrame], token: str) -> None:
        messages = records["race_control"].withColumn(
            "date", to_utc_timestamp_ntz("date")
        )
        already_appended = self._appended.lookup(
            messages.select(*self._arrival), before=token
        )
        new_messages = materialise(
            messages.dropDuplicates(self._arrival).join(
                already_appended, self._arrival, "left_anti"
            )
        )
        self._appended.write(new_messages, token)
        self.table.write(self._ids.assign(new_messages, self._arrival), token)

    def result(self) -> DataFrame:
        return self.table.read()


class ExistingStoreProcessor:
    """Sets up the lap and message jobs for a file-based or database ``store``, creating missing tables with constraints.

    New timestamps are stored in UTC without a time zone. Invalid records are quarantined in ``state/set_aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str,
        state: str,
        envelope: Envelope = LANDED_ENVELOPE,
    ):
        if envelope.scope:
            raise ValueError(
                "a store without a feed column cannot keep the extractor's feeds apart"
            )
        self.laps = ExistingLapEnrichment(spark, source, state, state, envelope, store)
        self.messages = ExistingMessageAppend(
            spark, source, state, state, envelope, store
        )
        self.jobs = [self.laps, self.messages]
        self.tables = {
            LAP_TABLE: self.laps.laps.table,
            MESSAGE_TABLE: self.messages.table,
        }
        for table in self.tables.values():
            table.create()


def existing_store_processor_job(spark: SparkSession, data: str) -> DataFrame:
    """Stream the landed topics into a copy of the exported store without adding columns, and return all its rows.

    ``previous_id`` is null for new rows. ``event_time`` is the lap's start time or the message's timestamp in UTC.
    """
    folder = new_folder(spark, "existing-store")
    processor = ExistingStoreProcessor(
        spark, table_path(data, "topic_records"), f"{folder}/store", f"{folder}/state"
    )

    def copy_table(name: str) -> int:
        exported = read_table(spark, data, STORED_TABLES[name])
        time_column = STORE_TIME_COLUMNS[name]
        processor.tables[name].write(
            exported.withColumn(time_column, to_utc_timestamp_ntz(time_column))
        )
        return IdAllocator(processor.tables[name]).last

    max_existing_ids = map_concurrently(spark, copy_table, processor.tables)
    run_until_caught_up(*processor.jobs)
    store_tables = {
        name: table.read().withColumn(
            "previous_id", when(col("id") <= max_existing_ids[name], col("id"))
        )
        for name, table in processor.tables.items()
    }
    return union_warehouse_tables(store_tables).select(
        "table_name", "id", "previous_id", *UNION_VALUE_COLUMNS
    )
