"""Structured Streaming jobs over delivered raw files."""
