"""Batch jobs that connect a source, operators and a sink, then exit."""
