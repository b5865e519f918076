"""Idempotent sinks: repeating a write does not create duplicates."""
