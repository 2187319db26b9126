"""Sinks for directories, catalog tables, committed tables, topic logs, the quarantine and the console."""
