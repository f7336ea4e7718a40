"""Compaction and as-of lookups for the keyed position changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from pitwall.operators.asof import asof_join
from pitwall.operators.latest import get_latest_per_key
from pitwall.parallel import spread
from pitwall.schemas import CAR_KEY, LANDED_SCHEMAS
from pitwall.sources.changelog import decode_changelog
from pitwall.sources.tables import read_table
from pitwall.workspace import cached, materialise, new_folder, save

MATCH_COLUMNS = ["match_state", "effective_at", "position"]


def compact_changelog(changelog: DataFrame, location: str) -> DataFrame:
    """Write and return the latest entry per key with its decoded values, excluding deleted keys.

    The output, ``location/compacted``, is itself a changelog. Invalid entries are quarantined in ``location/set_aside``.
    """
    with cached(decode_changelog(spread(changelog))) as decoded:
        invalid = decoded.filter(isnotnull("reason")).select(
            *LANDED_SCHEMAS["position_changelog"].names, "reason"
        )
        save(invalid, f"{location}/set_aside")
        valid = decoded.filter(isnull("reason")).drop("reason")
        latest = get_latest_per_key(
            valid,
            CAR_KEY,
            ["ingest_seq"],
            entries=count("*"),
            deletions=count_if("is_deletion"),
        )
        return save(
            latest.filter(~col("is_deletion")).drop("is_deletion"),
            f"{location}/compacted",
        )


def changelog_current_state(spark: SparkSession, data: str) -> DataFrame:
    """Return each car's latest changelog entry by arrival order, regardless of its date.

    Returns one row per non-deleted car, with its entry and deletion counts.
    """
    compacted = compact_changelog(
        read_table(spark, data, "position_changelog"),
        new_folder(spark, "compacted-changelog"),
    )
    return compacted.select(
        *CAR_KEY, "ingest_seq", "date", "position", "entries", "deletions"
    )


def get_changelog_versions(valid_entries: DataFrame) -> DataFrame:
    """Return decoded entries with their effective ``date``. Deletions have no date, so their arrival time is used."""
    effective_date = (
        when(col("is_deletion"), col("arrived_at")).otherwise(col("date")).alias("date")
    )
    return valid_entries.select(
        *CAR_KEY, "ingest_seq", effective_date, "is_deletion", "position"
    ).filter(isnotnull("date"))


def look_up_versions(laps: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``MATCH_COLUMNS`` from the version in effect at each lap's start."""
    matched = asof_join(
        laps,
        versions,
        CAR_KEY,
        "date_start",
        "date",
        ["ingest_seq"],
        ["date", "is_deletion", "position"],
    )
    state = (
        when(isnull("version"), "none")
        .when(col("version.is_deletion"), "deleted")
        .otherwise("found")
    )
    return matched.select(
        *laps.columns, state, "version.date", "version.position"
    ).toDF(*laps.columns, *MATCH_COLUMNS)


def look_up_in_changelog(laps: DataFrame, changelog: DataFrame) -> DataFrame:
    """Enrich each lap with its car's changelog state as of the lap's start."""
    valid_entries = decode_changelog(spread(changelog)).filter(isnull("reason"))
    return look_up_versions(laps, materialise(get_changelog_versions(valid_entries)))


def laps_asof_changelog(spark: SparkSession, data: str) -> DataFrame:
    """Look up each lap's starting position in the changelog, distinguishing deleted cars from unknown ones.

    Returns one row per lap record. Its ``match_state`` is ``found``, ``deleted`` or ``none``.
    """
    laps = read_table(spark, data, "laps").select(
        "ingest_seq", *CAR_KEY, "lap_number", "date_start"
    )
    return look_up_in_changelog(laps, read_table(spark, data, "position_changelog"))
