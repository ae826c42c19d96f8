"""Structured Streaming jobs: deduplicating ingest, windowed counts, audits, file ingest."""
