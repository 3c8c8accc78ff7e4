"""Partitioned table writes, the idempotent outbox and the shared storage root."""
