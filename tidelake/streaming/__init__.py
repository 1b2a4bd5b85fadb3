"""Structured Streaming jobs over raw load folders as they arrive."""
