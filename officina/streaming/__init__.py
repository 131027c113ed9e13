"""Continuous jobs over Structured Streaming."""
