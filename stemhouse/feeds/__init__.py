"""Ingest files from the drop folders into tables."""
