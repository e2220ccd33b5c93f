"""Reusable DataFrame operators: joins, lookups, aggregates, dedupes and ids."""
