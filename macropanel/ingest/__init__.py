"""Ingest landed pages into the append-only raw tables."""
