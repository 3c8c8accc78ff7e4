"""Structured Streaming versions of the live jobs (ingest, buckets, alerts, KPIs)."""
