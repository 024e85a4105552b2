"""Continuous ingest jobs built on Structured Streaming."""
