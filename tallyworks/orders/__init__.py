"""Takeaway orders: topic publishing and consumption, streaming aggregations and market basket analysis."""
