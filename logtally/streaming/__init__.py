"""Structured Streaming jobs: per-batch word counts, running totals, stream dedup."""
