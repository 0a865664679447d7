"""Reusable DataFrame operators: bounded lookups, summing merge, quality
checks, distribution statistics and lineage-graph traversal."""
