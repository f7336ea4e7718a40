"""Registry of jobs that run on a data folder, grouped by area. Each takes ``(spark, data)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.models import categories, lap_time, place_gain
from pitwall.plans.dashboard import control, pace, refresh, standings, story
from pitwall.plans.ingest import changelog, drift, snapshots, topics
from pitwall.plans.monitoring import gaps, lateness, volume
from pitwall.plans.season import lineage, ratings, rollup
from pitwall.plans.store import archive, loading
from pitwall.plans.timing import enrichment, laps, positions
from pitwall.plans.warehouse import audit, export, repair, sessions, sync
from pitwall.streaming import (
    cars,
    existing_store,
    extractor,
    follower,
    messages,
    processor,
    services,
)
from pitwall.streaming import changelog as changelog_streams
from pitwall.streaming import laps as lap_streams
from pitwall.streaming import topics as topic_streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "services": [
        extractor.extract_snapshots_to_topics,
        processor.position_changelog_job,
        processor.lap_enrichment_job,
        processor.race_control_store_job,
        processor.stream_processor_job,
        existing_store.existing_store_processor_job,
        changelog_streams.changelog_follow_job,
        follower.warehouse_session_follow_stream,
        services.snapshots_to_warehouse,
        services.live_service_freshness,
    ],
    "live views": [
        topic_streams.decode_topics_stream,
        topic_streams.topic_throughput_stream,
        lap_streams.lap_changes_stream,
        lap_streams.laps_asof_position_stream,
        lap_streams.laps_driver_revision_stream,
        messages.control_replay_dedup_stream,
        messages.session_end_stream,
        messages.laps_control_messages_stream,
        cars.live_leaderboard_stream,
        cars.position_timeline_stream,
        cars.position_silence_stream,
    ],
    "ingest": [
        snapshots.snapshot_records,
        snapshots.snapshot_poll_counts,
        snapshots.new_session_events,
        snapshots.snapshot_time_normalisation,
        snapshots.snapshot_lap_changes,
        snapshots.laps_missed_by_tail,
        snapshots.snapshot_archive_backfill,
        topics.decode_topics_coerced,
        topics.topic_field_quality,
        drift.source_schema_drift,
        topics.encode_topic_records,
        changelog.changelog_current_state,
        changelog.laps_asof_changelog,
    ],
    "timing": [
        positions.position_latest,
        positions.position_history,
        positions.position_changelog_entries,
        laps.lap_changes,
        laps.lap_completeness_split,
        enrichment.laps_asof_position,
        enrichment.laps_with_drivers,
        enrichment.enriched_laps,
        enrichment.lap_enrichment_coverage,
    ],
    "store": [
        loading.store_constraint_violations,
        loading.lap_store_upsert,
        loading.control_store_append,
        loading.driver_correction_backfill,
        archive.session_archive_job,
    ],
    "warehouse": [
        sessions.current_session,
        sessions.session_switch_history,
        sync.warehouse_cold_start_sync,
        sync.warehouse_incremental_sync,
        export.warehouse_json_export,
        audit.sync_high_water_marks,
        audit.warehouse_reconciliation,
        repair.warehouse_dedup_insert,
        repair.warehouse_merge_revisions,
        repair.warehouse_session_backfill,
    ],
    "dashboard": [
        refresh.dashboard_refresh,
        standings.session_leaderboard,
        standings.race_trace,
        standings.overtakes,
        pace.fastest_lap_ranking,
        pace.speed_trap_ranking,
        pace.lap_time_trend,
        pace.team_pace_comparison,
        pace.lap_time_outliers,
        pace.pace_trend_fit,
        pace.lap_time_quantiles_approx,
        story.lead_spells,
        story.close_battles,
        story.stint_summary,
        control.flag_periods,
        control.laps_track_status,
        control.car_mentions,
        control.race_control_summary,
    ],
    "monitoring": [
        lateness.late_record_audit,
        lateness.arrival_delay_quantiles_approx,
        volume.active_keys_approx,
        volume.chatty_cars_approx,
        gaps.feed_outages,
        gaps.stored_lap_gaps,
        gaps.position_source_agreement,
    ],
    "season": [
        rollup.season_rollup,
        ratings.driver_strength_ratings,
        lineage.team_lineage,
    ],
    "models": [
        lap_time.next_lap_time_forecast,
        place_gain.place_gain_forecast,
        categories.control_category_classifier,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
