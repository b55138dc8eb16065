"""Structured Streaming jobs: scoring, validation and running counts over arriving files."""
