"""Readers for chain node exports and indexer configuration."""
