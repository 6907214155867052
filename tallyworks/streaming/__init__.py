"""Structured Streaming utilities for query execution, upserts, deduplication and replay."""
