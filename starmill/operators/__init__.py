"""Reusable DataFrame operators: keyed loads, surrogate keys, ranking,
skew-safe running counts, lookups and data-quality checks."""
