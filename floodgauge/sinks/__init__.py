"""Idempotent writers for Parquet tables, CSV exports and label files."""
