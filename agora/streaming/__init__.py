"""Structured Streaming jobs over the raw event feed."""
