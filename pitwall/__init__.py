"""Spark pipelines for motor-racing timing data: from polled snapshots to topics, a store, a warehouse and charts."""

__version__ = "0.1.0"
