"""Structured Streaming jobs: ingest, incremental history and stateful aggregates."""
