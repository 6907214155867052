"""Catalog loading and column profiling for the desk and sales tables."""
