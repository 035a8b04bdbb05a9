"""Structured Streaming jobs: ingest, dedupe, running counts and sessions."""
