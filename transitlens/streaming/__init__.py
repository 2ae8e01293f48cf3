"""Structured Streaming ingest and running aggregates of route batch rows."""
