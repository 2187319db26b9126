"""Data sources: topics, text line feeds, file-based tables and the schema registry."""
