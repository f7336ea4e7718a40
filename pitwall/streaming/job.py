"""Base class for streaming jobs, with helpers to run them until caught up or continuously."""

from __future__ import annotations

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pitwall.files import Location
from pitwall.session import RETRYABLE_ERRORS
from pitwall.sinks.table import CHECKPOINT_FOLDER, ParquetTable, require_all_writes
from pitwall.streaming.arrivals import split_batch
from pitwall.workspace import materialise, new_folder

log = logging.getLogger(__name__)

# Most jobs never evict keys, so Spark's state must be kept off-heap. The caller's settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MONITOR_INTERVAL_SECONDS = 0.05
_SETTINGS_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that reads ``source``, writes tables under ``output`` and checkpoints under ``state``.

    Spark replays failed or interrupted batches. To stay idempotent, a job passes the batch token to
    every write and reads its own tables as they were ``before`` that token.
    """

    name: str
    poll_seconds: float = 5
    backoff_seconds: float = 10

    # Output mode for streams that use Spark's built-in stateful aggregations or joins; None otherwise.
    stateful_mode: str | None = None

    # Arrival-order column used to split a backlog into smaller batches; None disables splitting.
    arrival: str | None = None

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        self.spark = spark
        self.source = source
        self.output = output
        self.state = f"{state}/{self.name}"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch: DataFrame, token: str) -> None:
        """Apply one batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def followed_tables(self) -> list[str]:
        """Return the locations of the upstream job tables whose writes this stream consumes."""
        return []

    def start(self, poll_seconds: float | None = None) -> StreamingQuery:
        """Start or resume the job. Without ``poll_seconds``, it stops after processing all available input."""
        if not Location(
            self.spark, f"{self.state}/{CHECKPOINT_FOLDER}/offsets"
        ).children():
            for location in self.followed_tables():
                require_all_writes(self.spark, location)
        trigger = (
            {"processingTime": f"{poll_seconds:.3f} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = (
            self.stream()
            .writeStream.outputMode(self.stateful_mode or "append")
            .option("checkpointLocation", f"{self.state}/{CHECKPOINT_FOLDER}")
            .trigger(**trigger)
            .foreachBatch(self._process_batch)
        )
        with _SETTINGS_LOCK, _temporary_default_settings(self.spark, _STATE_DEFAULTS):
            return writer.start()

    @classmethod
    def run_once(cls, spark: SparkSession, source: str) -> DataFrame:
        """Process all of ``source`` into a new folder under ``spark.checkpoint.dir``, and return the result."""
        folder = new_folder(spark, cls.name)
        job = cls(spark, source, f"{folder}/output", f"{folder}/state")
        run_until_caught_up(job)
        return job.result()

    def output_table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> ParquetTable:
        """Return an output table for downstream consumers."""
        return ParquetTable(self.spark, f"{self.output}/{name}", schema, key)

    def state_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Return a table that stores the job's state across batches."""
        return ParquetTable(self.spark, f"{self.state}/{name}", schema, key, sorted_by)

    def report(self, action: str, get_rows: Callable[[], DataFrame], by: str) -> None:
        """Log a batch's row counts by a low-cardinality column. Counts are computed only if INFO logging is enabled."""
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s %s %s",
                self.name,
                action,
                dict(sorted(get_rows().groupBy(by).count().collect())),
            )

    def _process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a job with a new checkpoint never reuses an old token.
        token = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        # Spark commits its state only if the batch is evaluated, which a skipped write would not trigger.
        batch = materialise(batch) if self.stateful_mode else batch
        for batch_args in (
            split_batch(batch, token, self.arrival, self.state, self.output)
            if self.arrival
            else [(batch, token)]
        ):
            self.process(*batch_args)


def run_until_caught_up(*jobs: StreamJob) -> None:
    """Run jobs concurrently until all have caught up. If one fails, stop the others and raise its error."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_MONITOR_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def serve(
    stages: Sequence[Sequence[StreamJob]],
    until: Callable[[], bool] | None = None,
    max_failures: int | None = None,
    poll_seconds: float | None = None,
) -> None:
    """Run jobs continuously at their own interval or every ``poll_seconds``, restarting failed jobs after a backoff.

    Each stage starts once the previous one has completed its first poll. After all stages have polled, ``until``
    is checked as the stop condition. If a job fails more than ``max_failures`` times, its error aborts the run.
    """
    pending_stages = [
        [
            _SupervisedJob(job, poll_seconds or job.poll_seconds, max_failures)
            for job in stage
        ]
        for stage in stages
    ]
    services: list[_SupervisedJob] = []
    try:
        while True:
            if all(service.has_polled for service in services):
                if pending_stages:
                    services += pending_stages.pop(0)
                elif until and until():
                    return
            for service in services:
                service.tend()
            time.sleep(_MONITOR_INTERVAL_SECONDS)
    finally:
        for service in services:
            service.stop()


class _SupervisedJob:
    """Monitors a streaming job and restarts it after a backoff if it fails or stops."""

    def __init__(self, job: StreamJob, poll_seconds: float, max_failures: int | None):
        self.has_polled = False
        self._job = job
        self._poll_seconds = poll_seconds
        self._max_failures = max_failures
        self._failures = 0
        self._query: StreamingQuery | None = None
        self._start_at = time.monotonic()

    def tend(self) -> None:
        if self._query is None:
            if time.monotonic() >= self._start_at:
                self._start()
        elif not self._query.isActive:
            self._back_off(
                self._query.exception() or RuntimeError(f"{self._job.name} was stopped")
            )
        elif not self.has_polled:
            self.has_polled = self._query.lastProgress is not None

    def stop(self) -> None:
        if self._query is not None:
            self._query.stop()

    def _start(self) -> None:
        try:
            self._query = self._job.start(self._poll_seconds)
        except RETRYABLE_ERRORS as error:
            self._back_off(error)

    def _back_off(self, error: Exception) -> None:
        self._failures += 1
        if self._max_failures is not None and self._failures > self._max_failures:
            raise error
        log.error(
            "%s failed and restarts in %s seconds: %s",
            self._job.name,
            self._job.backoff_seconds,
            error,
        )
        self._query, self._start_at = None, time.monotonic() + self._job.backoff_seconds


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings that are not already set. A streaming query copies them at startup."""
    applied_defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in applied_defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in applied_defaults:
            spark.conf.unset(name)
