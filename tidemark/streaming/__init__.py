"""Structured Streaming jobs: alert services, signal tracking, ingestion and word-count streams."""
