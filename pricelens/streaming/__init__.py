"""Structured Streaming jobs over arriving elements and fetch attempts."""
