"""Structured Streaming jobs over the article topic, reusing the batch transforms."""
