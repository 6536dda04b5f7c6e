"""Structured Streaming jobs over arriving JSON request bodies."""
