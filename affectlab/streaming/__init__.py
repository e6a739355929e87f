"""Structured Streaming versions of the message jobs."""
