"""Batch ingestion of snapshots, raw topics and changelogs."""
