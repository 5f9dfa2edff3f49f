"""Restartable topic ingestion with Structured Streaming."""
