"""Structured Streaming jobs and the incremental, restartable delivery ingest."""
