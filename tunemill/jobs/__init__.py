"""Batch jobs that ingest landed files or update stored tables."""
