"""Structured Streaming versions of the ingest, early-warning, monitoring and scoring jobs."""
