"""Structured Streaming jobs: continuous ingest, summaries, windows, dedup, clone and state tracking."""
