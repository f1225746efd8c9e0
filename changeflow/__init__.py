"""Ingestion, real-time counters and analytics for wiki change event feeds on Apache Spark."""

__version__ = "0.1.0"
