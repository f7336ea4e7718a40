"""End-to-end pipeline: extract snapshots to topics, process topics into the store, and sync the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from pitwall.files import Location
from pitwall.functions.times import millis_between
from pitwall.operators.joins import union_by_name
from pitwall.schemas import EXTRACTOR_ENVELOPE, LANDED_SCHEMAS
from pitwall.sinks.warehouse import UNION_VALUE_COLUMNS
from pitwall.sources.tables import table_path
from pitwall.sources.topics import DATA_TOPICS
from pitwall.streaming.extractor import Extractor
from pitwall.streaming.follower import SessionFollower
from pitwall.streaming.job import run_until_caught_up, serve
from pitwall.streaming.processor import Processor
from pitwall.workspace import new_folder


class Services:
    """Runs the extractor, processor and warehouse sync, treating each feed as an independent deployment.

    The services read snapshots from ``source`` and write to ``topics``, ``store`` and ``warehouse`` under
    ``output``. Each stage reads only the previous stage's output, so it can stop and resume independently.
    """

    def __init__(self, spark: SparkSession, source: str, output: str, state: str):
        self._spark = spark
        self._store = f"{output}/store"
        self.extractor = Extractor(spark, source, output, state)
        self.processor = Processor(
            spark,
            self.extractor.topics.location,
            self._store,
            state,
            EXTRACTOR_ENVELOPE,
        )
        self.follower = SessionFollower(
            spark, self._store, f"{output}/warehouse", state, EXTRACTOR_ENVELOPE
        )
        self.stages = [[self.extractor], self.processor.jobs, [self.follower]]
        Location(spark, self._store).make_folder()

    def run(self) -> None:
        """Process all landed data through each stage in order, then stop."""
        for stage in self.stages:
            run_until_caught_up(*stage)

    def serve(
        self, until: Callable[[], bool] | None = None, max_failures: int | None = None
    ) -> None:
        """Run all stages concurrently and continuously: extraction and processing every 5 seconds, sync every 10."""
        serve(self.stages, until, max_failures)

    def result(self) -> DataFrame:
        """Return the warehouse rows, with lineage columns identifying each row's source topic record."""
        return self.follower.result().select(
            *EXTRACTOR_ENVELOPE.arrival, "feed_id", "table_name", *UNION_VALUE_COLUMNS
        )

    def freshness(self, now: datetime | None = None) -> DataFrame:
        """Return the warehouse lag for each feed as of ``now``, which defaults to the current time.

        The backlog covers snapshots pending extraction, topic records pending processing and stored rows pending sync.
        ``waiting_since`` is the poll time of the oldest pending item, and ``lag_ms`` is its age, or 0 with no backlog.
        Lag for an updated lap is measured from the poll that fetched its lap record.
        """
        snapshots = self._spark.read.schema(LANDED_SCHEMAS["api_snapshots"]).parquet(
            self.extractor.source
        )
        records = self.extractor.topics.read()
        pending_dfs = {
            "pending_snapshots": self.extractor.consumed.waiting(
                snapshots.filter(col("endpoint").isin(*DATA_TOPICS))
            ),
            "pending_records": union_by_name(
                job.consumed.waiting(
                    records.filter(col("topic").isin(*job.topics)).select(
                        *EXTRACTOR_ENVELOPE.columns
                    )
                )
                for job in self.processor.jobs
            ).distinct(),
            "pending_rows": self.follower.waiting(),
        }
        backlog = union_by_name(
            df.select("snapshot_id", lit(name).alias("stage"))
            for name, df in pending_dfs.items()
        )
        count_exprs = [
            count_if(col("stage") == name).alias(name) for name in pending_dfs
        ]
        backlog_counts = backlog.groupBy("snapshot_id").agg(
            count("*").alias("waiting"), *count_exprs
        )
        snapshot_metrics = snapshots.join(backlog_counts, "snapshot_id", "left")
        feed_metrics = snapshot_metrics.groupBy("feed_id").agg(
            F.max("fetched_at").alias("last_polled_at"),
            F.min(when(isnotnull("waiting"), col("fetched_at"))).alias("waiting_since"),
            *(zeroifnull(F.sum(name)).alias(name) for name in pending_dfs),
        )
        current_sessions = self.follower.progress.read().select(
            "feed_id", "session_key"
        )
        warehouse_metrics = self.follower.result().groupBy("feed_id")
        warehouse_metrics = warehouse_metrics.agg(
            count("*").alias("served_rows"),
            F.max("event_time").alias("newest_event_at"),
        )
        feed_metrics = feed_metrics.join(current_sessions, "feed_id", "left").join(
            warehouse_metrics, "feed_id", "left"
        )
        return feed_metrics.withColumn(
            "now", lit(now) if now else current_timestamp()
        ).select(
            *(
                "feed_id",
                "session_key",
                "last_polled_at",
                "newest_event_at",
                "waiting_since",
            ),
            zeroifnull(millis_between("waiting_since", "now")).alias("lag_ms"),
            zeroifnull("served_rows").alias("served_rows"),
            *pending_dfs,
        )


def snapshots_to_warehouse(spark: SparkSession, data: str) -> DataFrame:
    """Run all services end to end over the landed snapshots, and return each feed's current session.

    Returns one row per lap or message in the warehouse, identified by its source snapshot element.
    """
    services = _create_services_in_new_folder(spark, data)
    services.run()
    return services.result()


def live_service_freshness(spark: SparkSession, data: str) -> DataFrame:
    """Run the live services until all landed snapshots are processed, and return the lag per feed.

    A failed service is restarted at most twice. To run indefinitely, use :meth:`Services.serve`.
    """
    services = _create_services_in_new_folder(spark, data)
    services.serve(until=lambda: True, max_failures=2)
    return services.freshness()


def _create_services_in_new_folder(spark: SparkSession, data: str) -> Services:
    run_dir = new_folder(spark, "services")
    return Services(
        spark,
        table_path(data, "api_snapshots"),
        f"{run_dir}/output",
        f"{run_dir}/state",
    )
