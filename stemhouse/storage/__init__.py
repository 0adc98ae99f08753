"""Parquet target tables that support repeated refreshes, and scratch storage."""
