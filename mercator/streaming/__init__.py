"""Structured Streaming jobs over topics and landed tables."""
