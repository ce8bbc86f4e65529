"""Structured Streaming jobs: ingest, live KPIs and stream maintenance."""
