"""Structured Streaming versions of the count reports."""
