"""Batch jobs over an archive of polled API snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from pitwall.functions import times
from pitwall.functions.values import all_not_null
from pitwall.operators.joins import broadcast_if_small
from pitwall.operators.latest import filter_changed_rows, get_latest_per_key
from pitwall.operators.running import with_row_number
from pitwall.parallel import spread
from pitwall.plans.timing.enrichment import enrich_laps
from pitwall.schemas import (
    CAR_KEY,
    ENRICHED_LAP_FIELDS,
    LAP_FIELDS,
    LAP_KEY,
    LAP_VALUES,
    TOPIC_TIME_COLUMNS,
    Envelope,
)
from pitwall.sinks.topics import NEW_SESSION, to_session_control_records, publish
from pitwall.sources import snapshots as polled
from pitwall.sources.snapshots import ELEMENT_ORDER, FEED_KEY, OK, POLL_ORDER
from pitwall.sources.tables import read_table
from pitwall.sources.topics import (
    DATA_TOPICS,
    get_topic_fields,
    typed_fields,
    with_event_time,
)
from pitwall.workspace import materialise, new_folder, save

# Partition of the flattened archive that holds snapshots which produced no records.
QUARANTINE_DESTINATION = "set_aside"

_FEED_LAP_KEY = [*FEED_KEY, *LAP_KEY]
_RECORD_COLUMNS = [
    *(
        "snapshot_id",
        "element_index",
        "feed_id",
        "endpoint",
        "session_key",
        "driver_number",
        "time_text",
    ),
    *("lap_duration", "lap_number", "st_speed", "position"),
    *("name_acronym", "team_name", "team_colour", "category", "flag", "message"),
]


def flatten_archive(snapshots: DataFrame, location: str) -> DataFrame:
    """Flatten and write all snapshots in a single pass, and return the written records.

    Each endpoint is written to the partition ``destination=ENDPOINT``. Invalid snapshots are quarantined in
    ``destination=set_aside`` with a ``reason``.
    """
    fields = get_topic_fields(DATA_TOPICS)
    reason = when(~col("endpoint").isin(*DATA_TOPICS), "unknown_endpoint").otherwise(
        nullif("outcome", lit(OK))
    )
    parsed = polled.parse_bodies(spread(snapshots), fields).withColumn("reason", reason)
    validated = parsed.withColumn("elements", when(isnull("reason"), col("elements")))
    records = polled.explode_elements(validated, fields, keep_unusable=True)
    destination = when(isnull("reason"), col("endpoint")).otherwise(
        QUARANTINE_DESTINATION
    )
    return save(
        records.select(*_RECORD_COLUMNS, "reason", destination.alias("destination")),
        location,
        "destination",
    )


def snapshot_records(spark: SparkSession, data: str) -> DataFrame:
    """Flatten the snapshots into one row per record, with only its endpoint's declared fields.

    Timestamps are kept as raw strings, and records are not deduplicated across snapshots.
    """
    records = flatten_archive(
        read_table(spark, data, "api_snapshots"), new_folder(spark, "snapshot-records")
    )
    return records.filter(col("destination") != QUARANTINE_DESTINATION).select(
        *_RECORD_COLUMNS
    )


def compute_poll_stats(snapshots: DataFrame) -> DataFrame:
    """Return each poll's outcome, record count and cursor. ``shrank`` flags a count below an earlier one in the session."""
    polls = materialise(polled.summarise_polls(snapshots))
    cursor_after = greatest("cursor", "record_count")
    return polled.with_cursors(polls, polled.compute_feed_slices(polls)).select(
        *("snapshot_id", "feed_id", "endpoint", "outcome", "record_count"),
        (cursor_after - col("cursor")).alias("new_count"),
        cursor_after.alias("cursor_after"),
        ((col("outcome") == OK) & (col("record_count") < col("cursor"))).alias(
            "shrank"
        ),
    )


def snapshot_poll_counts(spark: SparkSession, data: str) -> DataFrame:
    """Report each poll's outcome and its total and new record counts.

    New records lie past the end of the longest earlier response in the feed's session. The extractor reads only these.
    """
    return compute_poll_stats(read_table(spark, data, "api_snapshots"))


def publish_session_changes(snapshots: DataFrame, location: str) -> DataFrame:
    """Write a control record for each change of a feed's session, and return the records."""
    polls = materialise(
        polled.summarise_polls(
            snapshots.filter(col("endpoint") == polled.SESSION_ENDPOINT)
        )
    )
    slices = polled.compute_feed_slices(polls)
    session_starts = polled.with_session_starts(polls, slices).filter("starts_session")
    events = with_row_number(
        session_starts, [*FEED_KEY, "session_key"], POLL_ORDER, "turn", slices
    ).select(
        *("snapshot_id", "feed_id", "fetched_at"),
        lit(NEW_SESSION).alias("action"),
        *("session_key", "previous_session_key"),
        expr("session_key IS NOT NULL AND turn > 1").alias("seen_before"),
    )
    return publish(to_session_control_records(events), location)


def new_session_events(spark: SparkSession, data: str) -> DataFrame:
    """List each change of a feed's session, and whether the feed has seen that session before.

    The session key comes from the first race-control element of a successful poll. Any different key counts as a
    change, even a lower one.
    """
    events = publish_session_changes(
        read_table(spark, data, "api_snapshots"), new_folder(spark, "session-events")
    )
    return events.drop("topic", "payload")


def profile_timestamp_strings(snapshots: DataFrame) -> DataFrame:
    """Return each endpoint's distinct timestamp strings with their published and parsed UTC values.

    Publishing drops the UTC offset without applying it, so a non-zero ``offset_minutes`` is the resulting error.
    """
    elements = polled.extract_snapshot_elements(
        spread(snapshots), list(TOPIC_TIME_COLUMNS), ["date", "date_start"]
    )
    counts = elements.groupBy("endpoint", col("time_text").alias("raw_text")).agg(
        count("*").alias("occurrences")
    )
    return counts.filter(isnotnull("raw_text")).withColumns(
        {
            "is_valid": times.is_valid_timestamp("raw_text"),
            "published_text": times.format_topic_timestamp("raw_text"),
            "utc_time": times.parse_utc_timestamp("raw_text"),
            "offset_minutes": times.parse_offset_minutes("raw_text"),
        }
    )


def snapshot_time_normalisation(spark: SparkSession, data: str) -> DataFrame:
    """Report how each distinct timestamp string is published, and the UTC time it represents.

    Returns one row per endpoint and string. Invalid strings are published unchanged and have a null ``utc_time``.
    """
    return profile_timestamp_strings(read_table(spark, data, "api_snapshots"))


def find_changed_lap_records(snapshots: DataFrame) -> DataFrame:
    """Return complete lap records that differ from the lap's previous version, which may be incomplete."""
    lap_snapshots = snapshots.filter(col("endpoint") == "laps")
    elements = with_event_time(
        polled.extract_snapshot_elements(spread(lap_snapshots), ["laps"])
    )
    laps = elements.select(*ELEMENT_ORDER, *FEED_KEY, *typed_fields("laps")).filter(
        all_not_null(*LAP_KEY)
    )
    lap_versions = get_latest_per_key(
        laps, [*POLL_ORDER, *_FEED_LAP_KEY], ["element_index"]
    )
    slices = polled.compute_feed_slices(lap_snapshots)
    if slices.cuts:
        # Slicing a feed reads the lap versions twice, so materialise them to avoid parsing the bodies again.
        lap_versions = materialise(lap_versions)
    changes = filter_changed_rows(
        lap_versions, _FEED_LAP_KEY, POLL_ORDER, LAP_VALUES, slices
    )
    return changes.filter(all_not_null(*LAP_VALUES)).select(
        "snapshot_id", "feed_id", *LAP_FIELDS
    )


def snapshot_lap_changes(spark: SparkSession, data: str) -> DataFrame:
    """Capture lap changes by comparing full snapshots, which also finds laps completed or corrected in place.

    Returns one row per lap and snapshot that changed it. For duplicates within a snapshot, the last record is used.
    """
    return find_changed_lap_records(read_table(spark, data, "api_snapshots"))


def find_missed_lap_updates(snapshots: DataFrame) -> DataFrame:
    """Return laps whose latest complete record differs from the latest complete one read past the cursor."""
    cursor_snapshots = snapshots.filter(
        col("endpoint").isin("laps", polled.SESSION_ENDPOINT)
    )
    polls = materialise(polled.summarise_polls(cursor_snapshots))
    cursors = polled.with_cursors(polls, polled.compute_feed_slices(polls)).select(
        "snapshot_id", "cursor"
    )
    # Join the cursors before exploding, so duplicate records are combined map-side instead of being shuffled.
    lap_snapshots = spread(snapshots.filter(col("endpoint") == "laps")).join(
        broadcast_if_small(cursors), "snapshot_id"
    )
    value_columns = ["lap_duration", "st_speed", "time_text"]
    complete_laps = polled.extract_snapshot_elements(lap_snapshots, ["laps"]).filter(
        all_not_null(*LAP_KEY, *value_columns)
    )

    version = struct(*ELEMENT_ORDER, struct(*value_columns).alias("values"))
    was_read = col("element_index") >= col("cursor")
    laps = complete_laps.groupBy(*_FEED_LAP_KEY).agg(
        F.max(version)["values"].alias("listed"),
        F.max(when(was_read, version))["values"].alias("published"),
    )
    return laps.filter(~col("listed").eqNullSafe(col("published"))).select(
        *_FEED_LAP_KEY,
        when(isnull("published"), "never_published").otherwise("stale").alias("status"),
        col("listed.lap_duration").alias("listed_duration"),
        col("published.lap_duration").alias("published_duration"),
    )


def laps_missed_by_tail(spark: SparkSession, data: str) -> DataFrame:
    """Find laps that the extractor never publishes or leaves stale because it reads only appended records.

    Returns one row per feed and lap, with the latest source duration and the published duration.
    """
    return find_missed_lap_updates(read_table(spark, data, "api_snapshots"))


def backfill_laps(snapshots: DataFrame, location: str) -> DataFrame:
    """Flatten the archive into ``location/records``, write enriched laps to ``location/driver_laps`` and return them."""
    records = flatten_archive(snapshots, f"{location}/records")

    def get_records(endpoint: str) -> DataFrame:
        endpoint_records = records.filter(col("destination") == endpoint)
        return with_event_time(endpoint_records).select(
            *ELEMENT_ORDER, *typed_fields(endpoint)
        )

    # Each snapshot repeats the previous one, so most rows are deduplicated before the shuffle.
    laps = materialise(
        get_latest_per_key(
            get_records("laps").filter(all_not_null(*LAP_FIELDS)),
            LAP_KEY,
            ELEMENT_ORDER,
        )
    )
    positions = materialise(
        get_latest_per_key(get_records("position"), [*CAR_KEY, "date"], ELEMENT_ORDER)
    )
    enriched = enrich_laps(
        laps, positions, get_records("drivers"), Envelope((), tuple(ELEMENT_ORDER))
    )
    return save(enriched.select(*ENRICHED_LAP_FIELDS), f"{location}/driver_laps")


def snapshot_archive_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Rebuild the enriched laps of all sessions from the archive, using each lap's latest complete record.

    Unlike the live path, this applies UTC offsets and includes corrections. Returns one row per lap that has a position.
    """
    return backfill_laps(
        read_table(spark, data, "api_snapshots"), new_folder(spark, "archive-backfill")
    )
