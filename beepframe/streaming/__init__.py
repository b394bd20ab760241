"""Incremental ingestion and live counts with Structured Streaming."""
