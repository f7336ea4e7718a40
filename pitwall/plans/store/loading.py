"""Batch loads into a store that already contains laps and messages.

The loaders take the target store and are safe to rerun after a failure. The ``(spark, data)``
jobs run them against a copy of the store export in the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
)

from pitwall.functions.values import is_distinct_from
from pitwall.operators.joins import salted_join, union_by_name
from pitwall.parallel import run_concurrently
from pitwall.plans.timing.enrichment import get_latest_drivers, enrich_laps
from pitwall.schemas import (
    CAR_KEY,
    DRIVER_DETAILS,
    ENRICHED_LAP_FIELDS,
    LANDED_ENVELOPE,
    LAP_KEY,
    MESSAGE_FIELDS,
    build_schema,
)
from pitwall.sinks.constraints import CONSTRAINTS, rejection_reason
from pitwall.sinks.store import LapStore, MessageStore
from pitwall.sinks.table import ParquetTable, new_write_token
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise, new_folder


def find_constraint_violations(topic: str, records: DataFrame) -> DataFrame:
    """Return one row per record and violated store constraint for the given topic."""
    violations = [
        when(
            constraint.is_breached(),
            struct(
                lit(constraint.column).alias("column_name"),
                lit(constraint.rule).alias("rule"),
                length(constraint.column).alias("text_length"),
            ),
        )
        for constraint in CONSTRAINTS[topic]
    ]
    rejected = records.filter(rejection_reason(CONSTRAINTS[topic]).isNotNull())
    exploded_violations = inline(array_compact(array(*violations)))
    return rejected.select(
        lit(topic).alias("source_table"), "ingest_seq", exploded_violations
    )


def store_constraint_violations(spark: SparkSession, data: str) -> DataFrame:
    """Validate the decoded records against the store's constraints before loading, and list every violation.

    Returns one row per record and invalid column: a null key, or a string that exceeds the column's character limit.
    """
    return union_by_name(
        find_constraint_violations(topic, read_table(spark, data, topic))
        for topic in CONSTRAINTS
    )


def open_quarantine_table(spark: SparkSession, location: str) -> ParquetTable:
    """Open the quarantine table, which stores each rejected record once, as JSON with its rejection reason."""
    return ParquetTable(
        spark,
        location,
        build_schema("topic", "ingest_seq", "payload", "reason"),
        ["topic", "ingest_seq"],
    )


def load_laps(
    store: LapStore,
    quarantine: ParquetTable,
    laps: DataFrame,
    positions: DataFrame,
    drivers: DataFrame,
) -> str:
    """Enrich laps and upsert them into the lap table. Returns the write token."""
    token = new_write_token()
    run_concurrently(
        quarantine.spark,
        lambda: quarantine.write(
            union_by_name(
                [
                    _filter_rejected_records("laps", laps),
                    _filter_rejected_records("drivers", drivers),
                ]
            )
        ),
        lambda: store.upsert(
            enrich_laps(laps, positions, _filter_valid_records("drivers", drivers)),
            token,
        ),
    )
    return token


def lap_store_upsert(spark: SparkSession, data: str) -> DataFrame:
    """Upsert newly enriched laps into a copy of the lap table, and return the table with each row's ``action``.

    A lap is ``inserted``, ``updated`` or ``unchanged``. Existing laps keep their ids, and new laps get higher ids.
    """
    folder = new_folder(spark, "lap-upsert")
    store = _copy_lap_table(spark, data, folder)
    is_existing = col("id") <= store.ids.last
    topics = [
        read_table(spark, data, name) for name in ("laps", "positions", "drivers")
    ]
    token = load_laps(store, open_quarantine_table(spark, f"{folder}/refused"), *topics)
    action = when(is_existing, "updated").otherwise("inserted").alias("action")
    written = store.table.written(token).select("id", action)
    return (
        store.table.read()
        .join(written, "id", "left")
        .select(
            "id",
            when(is_existing, col("id")).alias("previous_id"),
            *ENRICHED_LAP_FIELDS,
            "action",
        )
        .fillna({"action": "unchanged"})
    )


def load_messages(
    store: MessageStore, quarantine: ParquetTable, messages: DataFrame
) -> None:
    """Append a batch of decoded messages, skipping records already loaded by an earlier batch."""
    run_concurrently(
        quarantine.spark,
        lambda: quarantine.write(_filter_rejected_records("race_control", messages)),
        lambda: store.append(_filter_valid_records("race_control", messages)),
    )


def control_store_append(spark: SparkSession, data: str) -> DataFrame:
    """Append the decoded messages to a copy of the message table, and return the table with each row's origin.

    ``origin_id`` is the id of a ``stored`` row, or the ``ingest_seq`` of an ``appended`` one.
    """
    folder = new_folder(spark, "message-append")
    store = MessageStore(spark, folder, LANDED_ENVELOPE)
    store.table.write(
        read_table(spark, data, "stored_control").withColumn("ingest_seq", lit(None))
    )
    load_messages(
        store,
        open_quarantine_table(spark, f"{folder}/refused"),
        read_table(spark, data, "race_control"),
    )
    return store.table.read().select(
        when(isnull("ingest_seq"), "stored").otherwise("appended").alias("origin"),
        coalesce("ingest_seq", "id").alias("origin_id"),
        "id",
        *MESSAGE_FIELDS,
    )


def update_driver_details(store: LapStore, drivers: DataFrame) -> DataFrame:
    """Apply each car's latest valid driver details to its stored laps. Returns the changed laps with their ``previous`` details."""
    stored = (
        store.table.read()
        .withColumn("previous", struct(*DRIVER_DETAILS))
        .drop(*DRIVER_DETAILS)
    )
    driver_details = get_latest_drivers(
        _filter_valid_records("drivers", drivers)
    ).select(*CAR_KEY, *DRIVER_DETAILS)
    corrected = materialise(
        salted_join(stored, driver_details, CAR_KEY, "id").filter(
            is_distinct_from(DRIVER_DETAILS, "previous")
        )
    )
    store.table.write(corrected)
    return corrected


def driver_correction_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Apply late-arriving or corrected driver details to a copy of the lap table, and list the laps that changed.

    All three driver columns are overwritten together, including with nulls. No laps are inserted or deleted.
    """
    store = _copy_lap_table(spark, data, new_folder(spark, "driver-correction"))
    corrected = update_driver_details(store, read_table(spark, data, "drivers"))
    return corrected.select(
        "id",
        *LAP_KEY,
        *DRIVER_DETAILS,
        col("previous.team_name").alias("previous_team_name"),
    )


def _copy_lap_table(spark: SparkSession, data: str, location: str) -> LapStore:
    store = LapStore(spark, location)
    store.table.write(read_table(spark, data, "stored_laps"))
    return store


def _filter_valid_records(topic: str, records: DataFrame) -> DataFrame:
    return records.filter(rejection_reason(CONSTRAINTS[topic]).isNull())


def _filter_rejected_records(topic: str, records: DataFrame) -> DataFrame:
    with_reason = records.select(
        lit(topic).alias("topic"),
        "ingest_seq",
        to_json(struct("*")).alias("payload"),
        rejection_reason(CONSTRAINTS[topic]).alias("reason"),
    )
    return with_reason.filter(isnotnull("reason"))
