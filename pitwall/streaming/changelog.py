"""Consume a keyed position changelog as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from pitwall.functions.values import is_distinct_from
from pitwall.operators.joins import union_by_name
from pitwall.operators.latest import get_latest_per_key
from pitwall.parallel import spread, run_concurrently
from pitwall.plans.ingest.changelog import (
    MATCH_COLUMNS,
    get_changelog_versions,
    look_up_versions,
)
from pitwall.schemas import (
    BIGINT,
    BOOLEAN,
    CAR_KEY,
    LANDED_ENVELOPE,
    POSITION_FIELDS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from pitwall.sources.changelog import CHANGELOG, decode_changelog, stream_changelog
from pitwall.sources.kafka import is_broker
from pitwall.sources.tables import select_table_rows, stream_tables, table_path
from pitwall.streaming.job import StreamJob
from pitwall.streaming.position_log import PositionLog, find_affected_laps
from pitwall.workspace import cached, materialise

_LAP_COLUMNS = ["ingest_seq", *CAR_KEY, "lap_number", "date_start"]
_COUNTER_TYPES = {"entries": BIGINT, "deletions": BIGINT}


class ChangelogFollower(StreamJob):
    """Maintains each car's current position and enriches every lap record with the position as of its start.

    Laps are read from the data folder ``source``, as are changelog entries unless ``changelog`` points to other files,
    the processor's published log, or a broker. A deleted car is removed from the current table, but its counters and
    versions are retained. Laps are written immediately and updated if a later entry changes their as-of match.
    """

    name = "changelog_follower"
    arrival = "ingest_seq"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        state: str,
        changelog: str = "",
    ):
        super().__init__(spark, source, output, state)
        self._changelog = changelog or table_path(source, CHANGELOG)
        current_schema = build_schema("ingest_seq", *POSITION_FIELDS, **_COUNTER_TYPES)
        self.current = self.output_table("current_positions", current_schema, CAR_KEY)
        enriched_lap_schema = build_schema(
            *_LAP_COLUMNS, "position", match_state=STRING, effective_at=TIMESTAMP
        )
        self.laps = self.output_table(
            "changelog_laps", enriched_lap_schema, [*CAR_KEY, "ingest_seq"]
        )
        quarantine_schema = build_schema(
            "ingest_seq", "record_key", "payload", "reason"
        )
        self.set_aside = self.output_table(f"set_aside/{self.name}", quarantine_schema)
        last_entry_schema = build_schema(
            "ingest_seq", *POSITION_FIELDS, is_deletion=BOOLEAN, **_COUNTER_TYPES
        )
        self._last_entries = self.state_table(
            "last_entries", last_entry_schema, CAR_KEY
        )
        self._versions = PositionLog(
            spark, self.state, LANDED_ENVELOPE, is_deletion=BOOLEAN
        )

    def followed_tables(self) -> list[str]:
        return [] if is_broker(self._changelog) else [self._changelog]

    def stream(self) -> DataFrame:
        entries = stream_changelog(self.spark, self._changelog).withColumn(
            "source_table", lit(CHANGELOG)
        )
        return union_by_name([entries, stream_tables(self.spark, self.source, "laps")])

    def process(self, batch: DataFrame, token: str) -> None:
        with cached(
            decode_changelog(spread(select_table_rows(batch, CHANGELOG)))
        ) as decoded:
            valid_entries = decoded.filter(isnull("reason"))
            versions = get_changelog_versions(valid_entries)
            run_concurrently(
                self.spark,
                lambda: self.set_aside.write(
                    decoded.filter(isnotnull("reason")), token
                ),
                lambda: self._update_current(valid_entries, token),
                lambda: self._place(
                    select_table_rows(batch, "laps").select(*_LAP_COLUMNS),
                    versions,
                    token,
                ),
                lambda: self._versions.add(versions, token),
            )

    def result(self) -> DataFrame:
        """Return the union of the current positions and enriched laps, tagged with ``output_name``."""
        tables = {"current": self.current, "lap": self.laps}
        combined = union_by_name(
            table.read().withColumn("output_name", lit(name))
            for name, table in tables.items()
        )
        event_time = coalesce("date", "date_start").alias("event_time")
        common_columns = "output_name", "ingest_seq", *CAR_KEY, event_time, "position"
        return combined.select(
            *common_columns,
            *_COUNTER_TYPES,
            "lap_number",
            "match_state",
            "effective_at",
        )

    def _update_current(self, entries: DataFrame, token: str) -> None:
        with_counters = entries.withColumns(
            {"entries": lit(1), "deletions": col("is_deletion").cast("int")}
        )
        existing = self._last_entries.lookup(entries.select(*CAR_KEY), before=token)
        totals = {f"all_{name}": F.sum(name) for name in _COUNTER_TYPES}
        latest = get_latest_per_key(
            union_by_name([with_counters.select(*existing.columns), existing]),
            CAR_KEY,
            ["ingest_seq"],
            **totals,
        )
        latest = materialise(
            latest.withColumns({name: col(f"all_{name}") for name in _COUNTER_TYPES})
        )
        self.current.write(
            latest.filter("NOT is_deletion"), token, remove=latest.filter("is_deletion")
        )
        self._last_entries.write(latest, token)

    def _place(self, laps: DataFrame, versions: DataFrame, token: str) -> None:
        affected_laps = find_affected_laps(versions, self.laps, CAR_KEY, before=token)
        pending_laps = materialise(
            union_by_name(
                [
                    laps,
                    affected_laps.select(
                        *_LAP_COLUMNS, struct(*MATCH_COLUMNS).alias("written")
                    ),
                ]
            )
        )
        enriched_laps = look_up_versions(
            pending_laps,
            union_by_name(
                [versions, self._versions.around_starts(pending_laps, before=token)]
            ),
        )
        self.laps.write(
            enriched_laps.filter(is_distinct_from(MATCH_COLUMNS, "written")), token
        )


def changelog_follow_job(spark: SparkSession, data: str) -> DataFrame:
    """Stream the position changelog and laps, and return the current positions and enriched laps.

    ``current`` rows match the output of ``changelog_current_state``, and ``lap`` rows match ``laps_asof_changelog``.
    """
    return ChangelogFollower.run_once(spark, data)
