"""Structured Streaming jobs over a landing folder of dropped flight files."""
