"""Ingest partitioned event logs into analytics tables with PySpark."""
