"""Structured Streaming jobs: running wave statistics, delivery counts and ingest."""
