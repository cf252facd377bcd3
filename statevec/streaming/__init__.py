"""Structured Streaming jobs over a folder of landed snapshot files."""
