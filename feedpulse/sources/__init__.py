"""Declared schemas, table loaders and validated ingest of the raw logs."""
