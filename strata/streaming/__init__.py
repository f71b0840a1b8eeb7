"""Structured Streaming jobs: counting, ingest and live activity views."""
