"""Structured Streaming loaders: dumps, link notes and pages processed as they arrive."""
