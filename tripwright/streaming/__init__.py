"""Streaming ingestion, scoring and aggregation with Structured Streaming."""
