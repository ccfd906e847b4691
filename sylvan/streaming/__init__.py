"""Structured Streaming jobs over arriving sighting files."""
