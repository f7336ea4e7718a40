"""Sinks with exactly-once batch writes: the store, the warehouse, topics and job state."""
