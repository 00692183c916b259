"""Structured Streaming versions of the cleaning, counting, reporting and loading jobs."""
