"""Structured Streaming versions of the ingest, traffic, means, scoring and extraction jobs."""
