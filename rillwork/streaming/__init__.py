"""Streaming query execution and operators that keep state across micro-batches."""
