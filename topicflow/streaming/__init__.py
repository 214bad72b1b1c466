"""Structured Streaming jobs: ingest, monitor, archive, group reads and rate counters."""
