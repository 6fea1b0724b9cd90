"""Structured Streaming jobs for bronze ingestion and the live operational tables."""
