"""Batch ingest, build and export jobs composed from sources, operators and storage."""
