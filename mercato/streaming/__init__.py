"""Structured Streaming jobs: ingest and maintain results as extracts arrive."""
