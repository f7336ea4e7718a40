"""Readers and decoders for landed tables, snapshots, topics, changelogs and the store."""
