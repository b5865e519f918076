"""Batch and streaming readers for tables and topics, always with an explicit schema."""
