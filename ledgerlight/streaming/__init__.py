"""Structured Streaming jobs: the price log and price alerts over arriving
product page snapshots (``prices``), exactly once across restarts."""
