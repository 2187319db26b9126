"""Structured Streaming jobs. Each keeps a checkpoint and can be stopped and restarted."""
