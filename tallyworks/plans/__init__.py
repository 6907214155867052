"""Query execution helpers: lineage truncation, optimizer barriers and concurrent actions."""
