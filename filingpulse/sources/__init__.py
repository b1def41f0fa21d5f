"""Data sources and sinks: input tables, lookups and lake tables."""
