"""Structured Streaming jobs: ingestion, live tables and feed monitors."""
