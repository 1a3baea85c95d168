"""Structured Streaming jobs: landed-file ingest and running views of the source cycles."""
