"""Structured Streaming jobs built from the batch transforms."""
