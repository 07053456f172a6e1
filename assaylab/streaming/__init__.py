"""Structured Streaming jobs: measurement ingest, label updates and scoring."""
