"""Structured Streaming queries: ingest and per-minute approval metrics."""
