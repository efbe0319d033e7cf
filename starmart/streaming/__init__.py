"""Structured Streaming jobs: continuous landing-zone ingest and an incrementally maintained cleaned table."""
