"""Idempotent sinks that are written batch by batch and ignore replayed batches."""
