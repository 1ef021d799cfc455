"""Structured Streaming versions of the recurring store jobs."""
