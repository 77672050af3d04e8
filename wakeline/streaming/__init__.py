"""Structured Streaming versions of the cleaning and monitoring jobs."""
