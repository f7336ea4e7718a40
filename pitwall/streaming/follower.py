"""Continuous store-to-warehouse sync that retains only the current session."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from pitwall.operators.joins import prefilter_by_key_ranges, union_by_name
from pitwall.operators.latest import get_latest_per_key
from pitwall.parallel import map_concurrently
from pitwall.plans.warehouse.sync import BACKOFF_SECONDS, POLL_SECONDS
from pitwall.schemas import (
    EMPTY_ENVELOPE,
    BIGINT,
    BOOLEAN,
    LAP_TABLE,
    MESSAGE_TABLE,
    TIMESTAMP,
    Envelope,
    build_schema,
)
from pitwall.sinks.locations import is_database
from pitwall.sinks.table import TOMBSTONE_COLUMN, WRITE_NUMBER_COLUMN
from pitwall.sinks.warehouse import (
    UNION_VALUE_COLUMNS,
    open_warehouse,
    read_warehouse,
    union_warehouse_tables,
)
from pitwall.sources.store import (
    read_store,
    read_store_table,
    recency_order,
    stream_store_table,
)
from pitwall.streaming.job import StreamJob, serve
from pitwall.workspace import materialise

_FEED_SESSION_KEY = ["feed_id", "session_key"]
_LAST_ID_COLUMNS = {LAP_TABLE: "last_lap_id", MESSAGE_TABLE: "last_message_id"}
_PROGRESS_SCHEMA = build_schema(
    *_FEED_SESSION_KEY,
    previous_session_key=BIGINT,
    newest_message=build_schema(
        undated=BOOLEAN, date=TIMESTAMP, id=BIGINT, session_key=BIGINT
    ),
    **dict.fromkeys(_LAST_ID_COLUMNS.values(), BIGINT),
)


class SessionFollower(StreamJob):
    """Syncs each feed's current session from the store at ``source`` to the warehouse at ``output``.

    Each poll recomputes the current session from the rows received so far, using the latest message or,
    if there are no messages, the latest lap. If the session is unchanged, only its new and updated rows are
    written. Otherwise, the feed's rows are replaced with those of the new session. A store without
    feeds is treated as a single feed.
    """

    name = "session_follower"
    poll_seconds = POLL_SECONDS
    backoff_seconds = BACKOFF_SECONDS

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        state: str,
        envelope: Envelope = EMPTY_ENVELOPE,
    ):
        super().__init__(spark, source, output, state)
        self._envelope = envelope
        self.warehouse = open_warehouse(spark, output, envelope)
        self.progress = self.state_table("progress", _PROGRESS_SCHEMA)

    def followed_tables(self) -> list[str]:
        return (
            []
            if is_database(self.source)
            else [f"{self.source}/{name}" for name in self.warehouse]
        )

    def stream(self) -> DataFrame:
        change_streams = {
            name: stream_store_table(self.spark, self.source, name, self._envelope)
            for name in self.warehouse
        }
        return union_by_name(
            _ensure_feed_id(df).withColumn("table_name", lit(name))
            for name, df in change_streams.items()
        )

    def process(self, batch: DataFrame, token: str) -> None:
        # Save the selected sessions first so that a retried poll completes the same switch in both tables.
        self.progress.replace(self._decide_sessions(batch, token), token)
        feeds = self.progress.read()
        is_same_session = col("session_key").eqNullSafe(col("previous_session_key"))
        same_session_feeds = feeds.filter(is_same_session)
        switched_feeds = feeds.filter(~is_same_session)
        is_full_refresh = same_session_feeds.isEmpty()

        def sync_table(name: str) -> DataFrame:
            table = self.warehouse[name]
            new_session_rows = self._received(name, switched_feeds, _FEED_SESSION_KEY)
            if is_full_refresh:
                table.replace(new_session_rows, token)
                return new_session_rows
            changes = batch.filter(col("table_name") == name).join(
                same_session_feeds, _FEED_SESSION_KEY, "left_semi"
            )
            changes = get_latest_per_key(changes, table.key, [WRITE_NUMBER_COLUMN])
            previous_sessions = switched_feeds.select(
                "feed_id", col("previous_session_key").alias("session_key")
            )
            stale_rows = _ensure_feed_id(
                table.lookup(previous_sessions.select("session_key"))
            ).join(previous_sessions, _FEED_SESSION_KEY, "left_semi")
            deletes = union_by_name([stale_rows, changes.filter(TOMBSTONE_COLUMN)])
            upserts = union_by_name(
                [new_session_rows, changes.filter(~col(TOMBSTONE_COLUMN))]
            )
            table.write(upserts, token, deletes)
            return upserts

        copied_by_table = map_concurrently(self.spark, sync_table, self.warehouse)
        self.report(
            "copied", lambda: union_warehouse_tables(copied_by_table), by="table_name"
        )

    def waiting(self) -> DataFrame:
        """Return the sync backlog: store rows not yet received, plus current-session rows that differ in the warehouse."""
        warehouse_rows = _ensure_feed_id(self.result())
        store_rows = _ensure_feed_id(
            union_warehouse_tables(read_store(self.spark, self.source, self._envelope))
        ).select(*warehouse_rows.columns)
        feeds = self.progress.read().select(
            "feed_id", col("session_key").alias("shown"), *_LAST_ID_COLUMNS.values()
        )
        last_id = coalesce(
            *(
                when(col("table_name") == name, col(column))
                for name, column in _LAST_ID_COLUMNS.items()
            )
        )
        should_sync = (
            last_id.isNull()
            | (col("id") > last_id)
            | (col("session_key") == col("shown"))
        )
        candidate_rows = (
            store_rows.join(feeds, "feed_id", "left")
            .filter(should_sync)
            .select(*warehouse_rows.columns)
        )
        unmatched_rows = (
            candidate_rows.union(warehouse_rows)
            .groupBy(*warehouse_rows.columns)
            .count()
            .filter("count = 1")
        )
        return get_latest_per_key(
            unmatched_rows, ["table_name", "id"], ["id", *self._envelope.arrival]
        ).drop("count")

    def result(self) -> DataFrame:
        """Return the union of both warehouse tables."""
        warehouse_rows = union_warehouse_tables(read_warehouse(self.warehouse))
        return warehouse_rows.select(
            "table_name", "id", *UNION_VALUE_COLUMNS, *self._envelope.columns
        )

    def _decide_sessions(self, batch: DataFrame, token: str) -> DataFrame:
        """Return one row per feed with its high-water marks, previous session and current session."""
        table_name = col("table_name")
        message = struct(isnull("date").alias("undated"), "date", "id", "session_key")
        batch_progress = batch.filter(~col(TOMBSTONE_COLUMN)).select(
            "feed_id",
            when(table_name == MESSAGE_TABLE, message).alias("newest_message"),
            *(
                when(table_name == name, col("id")).alias(column)
                for name, column in _LAST_ID_COLUMNS.items()
            ),
        )
        feeds = materialise(
            union_by_name([batch_progress, self.progress.read(before=token)])
            .groupBy("feed_id")
            .agg(
                F.max("session_key").alias("previous_session_key"),
                *(
                    F.max(column).alias(column)
                    for column in ("newest_message", *_LAST_ID_COLUMNS.values())
                ),
            )
        )
        laps = self._received(
            LAP_TABLE, feeds.filter(isnull("newest_message")), ["feed_id"]
        )
        latest_laps = get_latest_per_key(
            laps,
            ["feed_id"],
            recency_order("date_start", *self._envelope.arrival, "id"),
        ).select(*_FEED_SESSION_KEY)
        current_session_key = coalesce("newest_message.session_key", "session_key")
        return feeds.join(latest_laps, "feed_id", "left").withColumn(
            "session_key", current_session_key
        )

    def _received(self, name: str, feeds: DataFrame, join_keys: list[str]) -> DataFrame:
        """Return the rows received for the given feeds or sessions, re-reading the store to avoid storing a copy."""
        store_rows = _ensure_feed_id(
            read_store_table(self.spark, self.source, name, self._envelope)
        )
        matched_rows = prefilter_by_key_ranges(
            store_rows, feeds.select(*join_keys)
        ).join(feeds.select(*join_keys, _LAST_ID_COLUMNS[name]), join_keys)
        return matched_rows.filter(col("id") <= col(_LAST_ID_COLUMNS[name]))


def run_continuous_sync(
    spark: SparkSession,
    store: str,
    warehouse: str,
    state: str,
    poll_seconds: float = POLL_SECONDS,
    backoff_seconds: float = BACKOFF_SECONDS,
    until: Callable[[], bool] | None = None,
    envelope: Envelope = EMPTY_ENVELOPE,
) -> None:
    """Sync the store continuously, stopping if ``until`` returns true. Failed polls are retried after a backoff."""
    sync_job = SessionFollower(spark, store, warehouse, state, envelope)
    sync_job.backoff_seconds = backoff_seconds
    serve([[sync_job]], until, poll_seconds=poll_seconds)


def warehouse_session_follow_stream(spark: SparkSession, data: str) -> DataFrame:
    """Sync the exported store until caught up and return the warehouse rows for the current session.

    Laps and messages are unioned, with one row per ``table_name`` and ``id``.
    """
    return SessionFollower.run_once(spark, data)


def _ensure_feed_id(df: DataFrame) -> DataFrame:
    return (
        df if "feed_id" in df.columns else df.withColumn("feed_id", lit(0).cast(BIGINT))
    )
