"""Structured Streaming versions of the monthly counts."""
