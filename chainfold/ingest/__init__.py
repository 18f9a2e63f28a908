"""Ingest nested contract outputs into raw logs and typed events."""
