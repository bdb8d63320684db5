"""Structured Streaming versions of the ingest and incremental reports."""
