"""Structured Streaming jobs that incrementally update stored tables without dropping late data."""
