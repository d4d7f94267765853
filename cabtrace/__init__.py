"""Spark pipelines that turn taxi trip records into per-second positions, JSON events and serving tables."""

__version__ = "0.1.0"
